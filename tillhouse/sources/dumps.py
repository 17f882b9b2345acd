"""Parse customer records from the INSERT statements in SQL dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.ordering import with_row_number

# The only supported statement format: an id followed by four quoted, non-empty values.
_INSERT_PATTERN = (
    r"INSERT INTO customers \(customer_id, first_name, last_name, email, created_at\) "
    r"VALUES \(([0-9]+, '[^']+', '[^']+', '[^']+', '[^']+')\);"
)
_CREATED_AT_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z"

DUMP_POSITION_COLUMNS = ["file_key", "line_number", "match_number"]


def extract_dump_lines(files_df: DataFrame) -> DataFrame:
    """Split the ``*.sql`` files in a DataFrame of ``file_key`` and ``content`` into numbered lines."""
    text = F.make_valid_utf8(F.col("content").cast("string"))
    return (
        files_df.filter(F.col("file_key").endswith(".sql"))
        .select(
            "file_key", F.posexplode_outer(F.split(text, "\n")).alias("index", "line")
        )
        .select("file_key", (F.col("index") + 1).alias("line_number"), "line")
    )


def read_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as numbered lines. Large dumps are split across multiple tasks."""
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_key"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("index"),
        F.make_valid_utf8("value").alias("line"),
    )
    numbered_df = with_row_number(
        lines_df, "line_number", ["block", "index"], partition_by=["file_key"]
    )
    return numbered_df.select("file_key", "line_number", "line")


def read_sql_dump(lines_df: DataFrame) -> DataFrame:
    """Parse one customer per INSERT statement, with its position in the file. All other text is skipped.

    Ids that overflow a long and invalid ``created_at`` timestamps become null.
    """
    matches = F.regexp_extract_all("line", F.lit(_INSERT_PATTERN), 1)
    parts = F.split("values", "'")
    return lines_df.select(
        "file_key", "line_number", F.posexplode(matches).alias("index", "values")
    ).select(
        "file_key",
        "line_number",
        (F.col("index") + 1).alias("match_number"),
        F.substring_index("values", ",", 1).try_cast("long").alias("customer_id"),
        parts[1].alias("first_name"),
        parts[3].alias("last_name"),
        parts[5].alias("email"),
        F.when(
            parts[7].rlike(_CREATED_AT_PATTERN), parts[7].try_cast("timestamp")
        ).alias("created_at"),
    )
