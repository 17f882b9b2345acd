"""Build a training corpus: language filtering, line and document deduplication, decontamination and mixing.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages except the last return the ``documents`` schema; extra input columns are dropped. Every stage
returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import with_leaks
from tillhouse.llm.language_id import LanguageModel
from tillhouse.llm.line_dedup import dedup_lines
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.queries import read_table, read_texts
from tillhouse.llm.scratch import ScratchSpace, stored

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5
MIN_LANGUAGE_COVERAGE = 0.5


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a confident language prediction and at least half their text in labelled languages.

    This drops encoded data and unknown scripts but keeps texts that mix known languages. Null texts and texts
    without letters are dropped, as is every row if none is labelled. A null ``lang`` is filled with the
    prediction. Document IDs are ignored, and duplicate rows are kept or dropped together.
    """
    predictions_df = LanguageModel.fit(docs).predict(docs.select(*DOCUMENT_COLUMNS))
    filtered_df = predictions_df.filter(
        (F.col("score") >= MIN_LANGUAGE_SCORE)
        & (F.col("coverage") >= MIN_LANGUAGE_COVERAGE)
    )
    return filtered_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within one word edit of an earlier line, and drop documents whose lines are all removed.

    ``n_chars`` is recomputed. Null and blank texts have no lines and are kept. Duplicate rows are treated
    as a single document here and are deduplicated in the next stage.
    """
    deduped_df = dedup_lines(docs.select(*DOCUMENT_COLUMNS))
    filtered_df = deduped_df.filter(
        (F.col("n_removed") < F.col("n_lines")) | (F.col("n_lines") == 0)
    )
    return filtered_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical rows and keep the row with the smallest ID in each near-duplicate cluster.

    Null IDs sort last. Texts without words never match as near duplicates and are kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the ``benchmark`` table. Null and empty texts are kept."""
    flagged_df = with_leaks(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(F.size("leaks") == 0).select(*DOCUMENT_COLUMNS)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample and shuffle so that each source's share is proportional to the square root of its size.

    Adds the ``copy`` and ``shuffle_key`` columns. Null is treated as a separate source.
    """
    return mix_sources(docs.select(*DOCUMENT_COLUMNS))


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory.

    Each intermediate output is deleted once the next is written, so at most two corpus versions are stored at once.
    """
    docs = read_texts(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.successor(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
