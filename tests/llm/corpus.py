"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            **dict.fromkeys(("text", "lang", "source"), pa.string()),
            "n_chars": pa.int64(),
        }
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}

SYLLABLES = {
    "en": "th er on an re he in ed nd ha wh ing tion ly".split(),
    "de": "sch ein ung keit lich ver ge pf tz ä ö ü ß ach".split(),
    "fr": "eau aux ment elle que tre é è ê ç oi ai eux ier".split(),
    "ru": "ст но то на ен ов ни ра во ко пр щи я ы".split(),
}

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = """row doc key digest size node count line number host wrapper sketch scan best draw identity data
    spans string first place new numbers original target payload a.b""".split()


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate random words from the syllables of a synthetic language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def apply_word_edits(
    rng: random.Random,
    text: str,
    num_edits: int,
    vocabulary: Sequence[str] | None = None,
) -> str:
    """Apply random word insertions, deletions and substitutions to ``text``."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        new_word = rng.choice(vocabulary or [f"x{rng.getrandbits(40)}"])
        words[index : index + 1] = rng.choice(
            [[new_word], [], [new_word, *words[index : index + 1]]]
        )
    return " ".join(words)


def reference_edit_distance(
    pattern: Sequence, text: Sequence, anywhere: bool = False
) -> int:
    """Compute Levenshtein distance by dynamic programming. With ``anywhere``, match any substring of ``text``."""
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_token in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def make_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples using the named schema. Omitted trailing columns are null."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], name: str = "documents"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns whose names collide with internal columns."""
    df = spark.createDataFrame(make_arrow_table(name, rows)).coalesce(3)
    return df.select(
        "*", *(F.lit("extra").alias(column) for column in CLASHING_COLUMNS)
    )


def extra_columns_preserved(df: DataFrame) -> bool:
    """Return whether the extra columns added by ``make_df`` are unchanged in the first row."""
    row = df.first()
    return all(row[column] == "extra" for column in CLASHING_COLUMNS)


def write_tables(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write each table as Parquet and return the directory path for queries to read."""
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)
