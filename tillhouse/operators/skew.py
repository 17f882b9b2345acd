"""Join helpers for skewed data, where one key, such as a best seller or null, may dominate."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HotKeys = Mapping[str, Sequence]

MAX_BROADCAST_KEYS = 100_000


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split the skewed partitions of ``left``.

    AQE only splits them if both sides come directly from a shuffle. A side that was just aggregated by
    the join key would keep its partitioning, and the hot key would end up in a single task. Wrapping
    the join keys of ``right`` in a no-op expression forces a new shuffle, and costs nothing if that
    side is small enough to be broadcast.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return left.join(
        right.withColumns({key: F.greatest(key, key) for key in join_keys}),
        join_keys,
        how,
    )


def broadcast_if_small(df: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``count``, an upper bound on its row count, is within the limit."""
    return F.broadcast(df) if count <= MAX_BROADCAST_KEYS else df


def hint_join_by_row_count(df: DataFrame) -> DataFrame:
    """Count a narrow table's rows, and hint a broadcast join if it is small or a sort-merge join otherwise.

    Spark's size estimate can be far too low, as it is for parsed JSON, causing it to broadcast millions of rows.
    """
    return F.broadcast(df) if is_broadcastable(df) else df.hint("merge")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a narrow table is small enough to broadcast. Triggers a count."""
    return df.count() <= MAX_BROADCAST_KEYS


def is_evenly_distributed(df: DataFrame, key: str) -> bool:
    """Return whether shuffling by ``key`` keeps every partition within twice the mean row count. Triggers a count."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_sizes = df.groupBy(F.pmod(F.hash(key), F.lit(num_partitions))).count()
    return bool(
        partition_sizes.select(
            F.max("count") <= 2 * F.sum("count") / num_partitions
        ).first()[0]
    )


def find_hot_keys(df: DataFrame, share: float = 0.01) -> HotKeys:
    """Return up to ``1 / share`` candidate hot keys per column, including all values with that share of the rows."""
    return dict(zip(df.columns, df.freqItems(df.columns, share).first()))


def salted_left_join(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    hot_keys: Sequence,
    num_salts: int = 64,
) -> DataFrame:
    """Left-join a dimension, salting hot and null keys to spread each over ``num_salts`` buckets.

    Intended for stateful streams, which run without adaptive query execution. Only the dimension rows
    for hot keys are replicated.
    """
    is_hot = F.col(key).isNull() | F.col(key).isin(
        [value for value in hot_keys if value is not None]
    )
    salts_per_key = F.when(is_hot, num_salts).otherwise(1)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*df.columns), salts_per_key))
    salted_dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return salted_df.join(salted_dimension, [key, "_salt"], "left").drop("_salt")
