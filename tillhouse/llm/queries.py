"""Queries that apply each corpus operator to a full table stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import with_leaks
from tillhouse.llm.language_id import LanguageModel
from tillhouse.llm.line_dedup import dedup_lines
from tillhouse.llm.main_text import extract_main_text
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.near_duplicates import near_duplicate_groups
from tillhouse.llm.repeated_spans import remove_repeated_spans
from tillhouse.llm.scratch import stored
from tillhouse.llm.secret_scan import RANDOM, SECRET_PATTERNS, scan_secrets
from tillhouse.llm.tasks import configure_llm_session
from tillhouse.llm.warc import (
    PAGE_ID_FIELD,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tillhouse.session import new_scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table."""
    return configure_llm_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with ``read_table``, repartitioning it if it has fewer partitions than there are cores."""
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of the pattern-matched spans, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scan_secrets(read_texts(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind(RANDOM)).cast("long").alias("n_random"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC archives and summarize each record. A corrupt record fails the query."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(
        read_texts(spark, data_dir, "pages"), archive_dir, datetime.now(timezone.utc)
    )
    corrupt_record_error = F.raise_error(
        F.concat_ws(": ", "archive", "offset", "error")
    )
    revisit_headers = F.map_filter(
        "headers",
        lambda name, _: name.isin("warc-type", "warc-record-id", "warc-refers-to"),
    )
    records = read_archives(spark, archive_dir).select(
        F.when(F.col("error").isNull(), revisit_headers)
        .otherwise(corrupt_record_error)
        .alias("headers"),
        F.col("headers")[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    record_type = F.col("headers")["warc-type"]
    return resolve_revisits(
        stored(records), original=F.struct("page_id", "payload_bytes", "payload_digest")
    ).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        record_type.alias("record_type"),
        F.when(record_type == "revisit", F.col("original.page_id")).alias("refers_to"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, based on five-word shingles, and whether the document is kept."""
    return near_duplicate_groups(read_texts(spark, data_dir, "documents"))


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count in repeated spans of 400 bytes or more, and a digest of the remainder.

    ``shares_passage`` is true if it shares over 50 consecutive words with another document, removed or not.
    """
    return remove_repeated_spans(read_texts(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "shares_passage",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum word edit distance to them."""
    docs = read_texts(spark, data_dir, "documents").select("doc_id", "text")
    return with_leaks(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.concat_ws(",", F.col("leaks.item_id").cast("array<string>")).alias("items"),
        F.array_min("leaks.distance").alias("min_distance"),
    )


def unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines that differ from an earlier line by at most one word."""
    return dedup_lines(
        read_texts(spark, data_dir, "documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled, corpus-sized mix with each source weighted by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the 25% split marked ``held_out``."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_texts(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    model = LanguageModel.fit(docs.filter(~F.col("held_out")))
    return model.predict(docs.drop("lang")).select(
        "doc_id", "held_out", "lang_pred", "score", "coverage"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing site boilerplate."""
    pages = extract_main_text(read_texts(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
