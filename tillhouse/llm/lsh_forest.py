"""An LSH forest (Bawa et al., 2005) over MinHash signatures, with each tree represented as sorted labels.

A label consists of eight MinHash values. Sets that share the first four fall into the same bucket
(``region``). A small bucket is a single leaf. An oversized bucket is split on each subsequent value until
its parts are small enough, so the sets in a leaf are always neighbours by longest common prefix.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.hashing import odd_multipliers
from tillhouse.llm.scratch import ScratchSpace
from tillhouse.llm.tasks import Batches
from tillhouse.operators.skew import skew_join

# Each half of a label packs four truncated values into one integer. The first half also stores the tree index.
_HALF_LABEL_LENGTH = 4
_VALUE_BITS = 14
_SHIFTS = np.arange(_HALF_LABEL_LENGTH - 1, -1, -1) * _VALUE_BITS
MAX_TREES = 128

_BLOCK_SHINGLES = 512
_CANDIDATE_SCHEMA = "node long, mate long, region long, crowd long"


class Neighbours(NamedTuple):
    """Candidate ``pairs`` (``node``, ``mate``) and oversized bucket members in ``crowds`` (``region``, ``node``).

    Oversized buckets are not paired exhaustively. A set is the ``node`` of at most one leaf's worth of pairs
    per tree, but can be the ``mate`` of every member of an oversized bucket.
    """

    pairs: DataFrame
    crowds: DataFrame


class Labeller:
    """Computes a set's MinHash label for each tree."""

    def __init__(self, num_trees: int) -> None:
        if not 1 <= num_trees <= MAX_TREES:
            raise ValueError(f"A forest has 1 to {MAX_TREES} trees")
        self._permutations = odd_multipliers(num_trees * 2 * _HALF_LABEL_LENGTH).astype(
            np.uint32
        )
        self._tree_numbers = np.arange(num_trees) << _HALF_LABEL_LENGTH * _VALUE_BITS

    def __call__(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and second halves of the labels for a non-empty set."""
        shingles = hashes.astype(np.uint32)[:, None]
        blocks = (
            shingles[start : start + _BLOCK_SHINGLES]
            for start in range(0, len(shingles), _BLOCK_SHINGLES)
        )
        minhashes = np.minimum.reduce(
            [(block * self._permutations).min(axis=0) for block in blocks]
        )
        values = (
            (minhashes & (1 << _VALUE_BITS) - 1)
            .astype(np.int64)
            .reshape(2, -1, _HALF_LABEL_LENGTH)
        )
        prefixes, suffixes = (values << _SHIFTS).sum(axis=2)
        return prefixes | self._tree_numbers, suffixes


def find_neighbours(
    sets: DataFrame, percent: int, leaf_size: int, scratch: ScratchSpace
) -> Neighbours:
    """Generate candidate pairs among ``sets`` (``node``, ``size``, ``regions``, ``tails``) with compatible sizes.

    In a small bucket, all pairs within the leaf are candidates. A set in oversized buckets gets two
    candidates: the set it shares the most leaves with, and the most central set of those buckets, which
    links variants of a text to their original. The pair count is therefore linear in the number of sets,
    regardless of bucket size.
    """
    entries = sets.select(
        F.inline(F.arrays_zip("regions", "tails")).alias("region", "tail"),
        "size",
        "node",
    )
    emit_candidates = partial(_emit_candidates, percent=percent, leaf_size=leaf_size)
    candidates = scratch.table(
        entries.orderBy(*entries.columns).mapInArrow(emit_candidates, _CANDIDATE_SCHEMA)
    )
    leaf_pairs = candidates.filter(F.col("mate").isNotNull())
    oversized_members = candidates.filter(F.col("mate").isNull())

    pair_counts = leaf_pairs.filter(F.col("crowd") > 0).groupBy("node", "mate").count()
    nearest_pairs = pair_counts.groupBy("node").agg(
        F.max(F.struct("count", "mate"))["mate"].alias("mate")
    )
    centrality = oversized_members.groupBy("node").agg(
        F.sum("crowd").alias("centrality")
    )
    hubs = (
        oversized_members.join(centrality, "node")
        .groupBy("region")
        .agg(F.max(F.struct("centrality", "node")).alias("hub"))
    )
    hub_pairs = (
        skew_join(oversized_members, hubs, "region")
        .groupBy("node")
        .agg(F.max("hub")["node"].alias("mate"))
    )

    all_pairs = (
        leaf_pairs.filter(F.col("crowd") == 0)
        .select("node", "mate")
        .union(nearest_pairs)
        .union(hub_pairs)
    )
    by_unordered_pair = all_pairs.filter("node != mate").groupBy(
        F.least("node", "mate"), F.greatest("node", "mate")
    )
    pairs = by_unordered_pair.agg(
        F.min("node").alias("node"), F.max("mate").alias("mate")
    ).select("node", "mate")
    return Neighbours(scratch.table(pairs), oversized_members.select("region", "node"))


def _emit_candidates(batches: Batches, percent: int, leaf_size: int) -> Batches:
    """Emit a row per size-compatible leaf pair, and a row with a null ``mate`` per member of an oversized bucket."""
    for batch in batches:
        buckets, suffixes, sizes, nodes = (
            column.to_numpy() for column in batch.columns
        )
        match_lengths = ((suffixes[1:] ^ suffixes[:-1])[:, None] >> _SHIFTS == 0).sum(
            axis=1
        )
        depths = np.where(buckets[1:] == buckets[:-1], match_lengths, -1)
        groups = _assign_prefix_groups(depths, 0)
        bucket_sizes = np.bincount(groups)[groups]
        # The first and last buckets may span a batch boundary, so treat them as oversized too.
        oversized_counts = np.where(
            (bucket_sizes > leaf_size) | (groups == 0) | (groups == groups[-1]),
            bucket_sizes,
            0,
        )
        left, right = map(np.concatenate, zip(*_iter_leaf_pairs(depths, leaf_size)))
        size_mask = 100 * np.minimum(sizes[left], sizes[right]) >= percent * np.maximum(
            sizes[left], sizes[right]
        )
        left = left[size_mask]
        right = right[size_mask]
        oversized_rows = np.flatnonzero(oversized_counts)
        for rows, neighbours in (
            (right, nodes[left]),
            (oversized_rows, pa.nulls(len(oversized_rows), pa.int64())),
        ):
            yield pa.record_batch(
                {
                    "node": nodes[rows],
                    "mate": neighbours,
                    "region": buckets[rows],
                    "crowd": oversized_counts[rows],
                }
            )


def _iter_leaf_pairs(
    depths: np.ndarray, leaf_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs for rows in the same leaf and for adjacent rows in the same bucket.

    ``depths`` holds the common prefix length of adjacent labels' second halves, or -1 at a bucket boundary.
    """
    leaf_ids = -1 - np.arange(len(depths) + 1)
    for depth in range(_HALF_LABEL_LENGTH + 1):
        groups = _assign_prefix_groups(depths, depth)
        is_new_leaf = (leaf_ids < 0) & (np.bincount(groups)[groups] <= leaf_size)
        leaf_ids[is_new_leaf] = groups[is_new_leaf] * (_HALF_LABEL_LENGTH + 1) + depth
    for offset in range(1, max(leaf_size, 2)):
        left = np.flatnonzero(
            depths >= 0 if offset == 1 else leaf_ids[offset:] == leaf_ids[:-offset]
        )
        yield left, left + offset


def _assign_prefix_groups(depths: np.ndarray, depth: int) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(depths < depth)))
