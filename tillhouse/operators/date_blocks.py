"""Partition rows by date into blocks of bounded size, co-locating rows from the same day."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 500_000

_PLACES = pa.schema(dict.fromkeys(("_day", "_first", "_ways"), pa.int32()))


def with_date_blocks(df: DataFrame, time: str, name: str) -> tuple[DataFrame, int]:
    """Add each row's block id as column ``name``, and return the DataFrame and the number of blocks.

    A block is a contiguous date range, with null dates treated as one day. A day with more than ``BLOCK_ROWS``
    rows is split across blocks by row hash. Only daily counts are collected, so the date range bounds driver memory.
    """
    spark = df.sparkSession
    day = F.unix_date(F.to_date(time))
    daily_counts = sorted(
        df.groupBy(day).count().collect(), key=lambda row: (row[0] is None, row[0])
    )
    total = sum(count for _, count in daily_counts)
    num_blocks = max(spark.sparkContext.defaultParallelism, -(-total // BLOCK_ROWS))
    assignments, offset = [], 0
    for epoch_day, count in daily_counts:
        assignments.append(
            {
                "_day": epoch_day,
                "_first": offset * num_blocks // total,
                "_ways": -(-count // BLOCK_ROWS),
            }
        )
        offset += count
    lookup = F.broadcast(
        spark.createDataFrame(pa.Table.from_pylist(assignments, _PLACES))
    )
    has_oversized_day = any(count > BLOCK_ROWS for _, count in daily_counts)
    # Skip the hash when possible, so a scan that only needs block ids can prune the other columns.
    block_id = F.col("_first") + (
        F.pmod(F.hash(*df.columns), "_ways") if has_oversized_day else 0
    )
    return (
        df.join(lookup, day.eqNullSafe(F.col("_day"))).select(
            *df.columns, block_id.alias(name)
        ),
        num_blocks,
    )
