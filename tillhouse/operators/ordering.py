"""Order-dependent operations that avoid moving an entire table or group into one task.

An unpartitioned window runs in a single task, as does the window for a hot key. These operators
range-partition the rows into slices instead. Each slice is processed independently, and only one
summary row per slice is needed to propagate results to later slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.session import checkpointed

SortOrder = Sequence[Column | str]


class RunningAggregate(NamedTuple):
    """An aggregate over ``value`` whose partial results are merged with ``combine``. Nulls are ignored."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column | str) -> RunningAggregate:
    """Define a running sum over preceding rows, 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def max_before(value: Column | str) -> RunningAggregate:
    """Define a running maximum over preceding rows, null if there are none."""
    return RunningAggregate(value, F.max, F.greatest)


def min_before(value: Column | str) -> RunningAggregate:
    """Define a running minimum over preceding rows, null if there are none."""
    return RunningAggregate(value, F.min, F.least)


def with_running_aggregates(
    df: DataFrame,
    order_by: SortOrder,
    partition_by: Sequence[str] = (),
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group. The sort order must have no ties."""
    partitioned = checkpointed(_range_partition_and_sort(df, order_by, partition_by))
    prefix_aggregates = (
        partitioned.groupBy("_slice")
        .agg(
            *(
                spec.aggregate(spec.value).alias(name)
                for name, spec in aggregates.items()
            )
        )
        .select(
            "_slice",
            *(
                spec.aggregate(name)
                .over(_preceding_partitions_window(partition_by))
                .alias(f"_{name}")
                for name, spec in aggregates.items()
            ),
        )
    )
    preceding_rows = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return partitioned.join(prefix_aggregates, "_slice").select(
        *df.columns,
        *(
            spec.combine(
                F.col(f"_{name}"), spec.aggregate(spec.value).over(preceding_rows)
            ).alias(name)
            for name, spec in aggregates.items()
        ),
    )


def with_row_number(
    df: DataFrame, name: str, order_by: SortOrder, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add a 64-bit row number, starting at 1 within each group."""
    # These ids are consecutive within a slice, which avoids a second sort.
    partitioned = checkpointed(
        _range_partition_and_sort(df, order_by, partition_by).withColumn(
            "_id", F.monotonically_increasing_id()
        )
    )
    preceding_count = F.coalesce(
        F.sum("size").over(_preceding_partitions_window(partition_by)), F.lit(0)
    )
    offsets = (
        partitioned.groupBy("_slice")
        .agg(F.count("*").alias("size"), F.min("_id").alias("first_id"))
        .select("_slice", (preceding_count - F.col("first_id") + 1).alias("_shift"))
    )
    if not partition_by:
        # Safe to broadcast: there is one row per partition regardless of input size.
        offsets = F.broadcast(offsets)
    return partitioned.join(offsets, "_slice").select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias(name)
    )


def top_per_group(
    df: DataFrame, name: str, k: int, order_by: SortOrder, partition_by: Sequence[str]
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based row number in column ``name``.

    For ``k`` up to 1,000 Spark applies the limit in every task before the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn(name, row_number).filter(F.col(name) <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``version_cols`` values.

    Ties are broken by the greatest values of the remaining columns, in column order with nulls lowest,
    so the result is independent of input order. Each task partially aggregates before the shuffle.
    """
    sort_cols = [
        *version_cols,
        *(name for name in df.columns if name not in (*keys, *version_cols)),
    ]
    latest = df.groupBy(*keys).agg(F.max(F.struct(*sort_cols)).alias("_newest"))
    return latest.select(*keys, "_newest.*").select(*df.columns)


def _range_partition_and_sort(
    df: DataFrame, order_by: SortOrder, partition_by: Sequence[str]
) -> DataFrame:
    # Range boundaries are sampled, so callers checkpoint the result to keep them stable.
    sort_cols = [*partition_by, *order_by]
    slice_id = F.struct(*partition_by, F.spark_partition_id().alias("_number"))
    return (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_slice", slice_id)
    )


def _preceding_partitions_window(partition_by: Sequence[str]) -> WindowSpec:
    group_window = Window.partitionBy(*(f"_slice.{name}" for name in partition_by))
    return group_window.orderBy("_slice._number").rowsBetween(
        Window.unboundedPreceding, -1
    )
