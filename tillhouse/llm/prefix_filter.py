"""Lossless candidate generation for set similarity joins, using prefix, positional and bitmap filters.

Prefix and positional filtering (Xiao et al., 2008) sort every set in one global order, rarest member
first, so two similar sets must share a member in their prefixes. Frequent members sort last and stay
out of the join. Variants of one text still match on any edit they share, so the join also compares
bitmaps (Sandes et al., 2020): each differing bit implies a member in the symmetric difference.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.scratch import ScratchSpace
from tillhouse.llm.tasks import row_udf
from tillhouse.operators.skew import skew_join

_BITMAP_WORDS = 32
_PREFIX_SCHEMA = "struct<bitmap: array<long>, keys: array<long>, rests: array<long>>"


def find_cross_component_pairs(
    sets: DataFrame, percent: int, scratch: ScratchSpace
) -> DataFrame:
    """Return all candidate pairs (``low``, ``high``) of potentially similar ``sets`` in different components.

    ``sets`` has columns ``node``, ``component`` and the array ``members``. Sets in the same component are
    never paired, and those in a key's most frequent component are not even compared with each other.
    """
    prefixes = scratch.table(_build_prefixes(sets, percent))

    def passes_positional_filter(
        remaining_col: str, smaller_size_col: str, larger_size_col: str
    ) -> Column:
        return (100 + percent) * F.col(remaining_col) >= percent * (
            F.col(smaller_size_col) + F.col(larger_size_col)
        )

    key_stats = (
        prefixes.filter(passes_positional_filter("rest", "size", "size"))
        .groupBy("key", "component")
        .agg(F.count("*").alias("count"), F.min("size").alias("size"))
        .groupBy("key")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("main"),
            F.min("size").alias("least_size"),
        )
    )
    columns = ["node", "component", "size", "rest", "unshared", "bitmap"]
    probe_prefixes = (
        skew_join(prefixes, key_stats, "key")
        .filter(passes_positional_filter("rest", "least_size", "size"))
        .select("key", (F.col("component") == F.col("main")).alias("in_main"), *columns)
    )
    join_flags = F.when(F.col("in_main"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    index_prefixes = probe_prefixes.filter(
        passes_positional_filter("rest", "size", "size")
    ).select(
        "key",
        F.explode(join_flags).alias("in_main"),
        *(F.col(name).alias(f"their_{name}") for name in columns),
    )
    xor_words = (
        F.get("bitmap", word).bitwiseXOR(F.get("their_bitmap", word))
        for word in range(_BITMAP_WORDS)
    )
    min_symmetric_diff = sum(
        map(F.bit_count, xor_words), F.col("unshared") + F.col("their_unshared")
    )
    pairs = skew_join(index_prefixes, probe_prefixes, ["key", "in_main"]).filter(
        (F.col("their_component") != F.col("component"))
        & (F.struct("their_size", "their_node") < F.struct("size", "node"))
        & passes_positional_filter("rest", "their_size", "size")
        & passes_positional_filter("their_rest", "their_size", "size")
        & (
            (100 + percent) * min_symmetric_diff
            <= (100 - percent) * (F.col("size") + F.col("their_size"))
        )
    )
    node_cols = "node", "their_node"
    return pairs.select(
        F.least(*node_cols).alias("low"), F.greatest(*node_cols).alias("high")
    ).distinct()


def _build_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return one row per prefix ``key`` of each set, with ``rest``, the number of members from that key onward.

    Members that occur in exactly the same sets, such as the shingles around one word, share a key and join only once.
    """
    set_cols = ["node", "component", "size"]
    set_members = sets.withColumn("size", F.size("members").cast("long")).select(
        *set_cols, F.explode("members").alias("member")
    )
    member_stats = set_members.groupBy("member").agg(
        F.count("*").alias("count"), F.bit_xor(F.xxhash64("node")).alias("key")
    )
    # A member unique to one set cannot match. It would sort first, so dropping it leaves other ``rest`` values unchanged.
    shared_members = member_stats.filter(F.col("count") > 1)
    prefix = row_udf(_compute_bitmap_and_prefix, _PREFIX_SCHEMA)(
        "shared.member", "shared.key", F.ceil(percent * F.col("size") / 100)
    )
    prefix_entries = F.inline(F.arrays_zip("front.keys", "front.rests")).alias(
        "key", "rest"
    )
    return (
        skew_join(set_members, shared_members, "member")
        .groupBy(*set_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "key", "member"))).alias(
                "shared"
            )
        )
        .select(
            *set_cols,
            (F.col("size") - F.size("shared")).alias("unshared"),
            prefix.alias("front"),
        )
        .select(*set_cols, "unshared", "front.bitmap", prefix_entries)
    )


def _compute_bitmap_and_prefix(
    members: Sequence[int], keys: Sequence[int], least_rest: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the members' XOR bitmap, the distinct keys with at least ``least_rest`` members remaining, and those counts."""
    num_bits = 64 * _BITMAP_WORDS
    parity_bits = (
        np.bincount(np.array(members, np.int64) % num_bits, minlength=num_bits) % 2
    )
    prefix_keys, positions = np.unique(
        np.array(keys[: max(len(keys) - least_rest + 1, 0)], np.int64),
        return_index=True,
    )
    return np.packbits(parity_bits).view(np.int64), prefix_keys, len(keys) - positions
