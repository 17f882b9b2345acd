"""Near-duplicate document detection by Jaccard similarity of word shingles."""

from __future__ import annotations

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillhouse.llm.documents import document_key, packed, unpack_rows, utf8
from tillhouse.llm.lsh_forest import Labeller, Neighbours, find_neighbours
from tillhouse.llm.prefix_filter import find_cross_component_pairs
from tillhouse.llm.scratch import ScratchSpace, stored
from tillhouse.llm.shingles import meets_jaccard_threshold, shingle_hashes, shingle_set
from tillhouse.llm.tasks import batch_udf, configure_llm_session, row_udf
from tillhouse.operators.identity import connected_components
from tillhouse.operators.skew import skew_join

_SKETCH_SCHEMA = (
    "struct<size: long, digest: binary, regions: array<long>, tails: array<long>>"
)


def near_duplicate_groups(
    docs: DataFrame,
    percent: int = 75,
    shingle_words: int = 5,
    num_trees: int = 32,
    leaf_size: int = 8,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's minimum id) and ``kept`` for each row.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least ``percent``,
    and each connected component is a group. An LSH forest generates candidate pairs, which are verified
    against the full sets. If an oversized LSH bucket still spans several components, an exact search finds
    the remaining pairs. An edge is therefore missed only if no tree puts both documents in the same bucket.
    At similarity ``s`` that probability is ``(1 - s**4) ** num_trees``, which is 5 in a million at the
    default threshold and falls steeply above it.

    A text that is null or has no words has no shingles and forms its own group. Texts are never truncated.
    Every input row produces a result, and duplicate rows get the same one. Null ids sort last, so
    ``component_id`` is null only if every id in the group is null. Other columns are ignored.
    """
    return _assign_duplicate_groups(
        docs, percent, shingle_words, num_trees, leaf_size
    ).select(
        F.col("doc.id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.col("first.id").alias("component_id"),
        F.col("doc.id").eqNullSafe(F.col("first.id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    percent: int = 75,
    shingle_words: int = 5,
    num_trees: int = 32,
    leaf_size: int = 8,
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept. Ties are broken by the smallest text hash, then the smallest row hash.
    """
    canonical_docs = _assign_duplicate_groups(
        docs, percent, shingle_words, num_trees, leaf_size
    ).filter(F.col("doc") == F.col("first"))
    canonical_rows = packed(docs, doc=document_key()).join(
        canonical_docs, "doc", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc").orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    return unpack_rows(
        canonical_rows.withColumn("place", row_number).filter(F.col("place") == 1)
    )


def _assign_duplicate_groups(
    docs: DataFrame, percent: int, width: int, num_trees: int, leaf_size: int
) -> DataFrame:
    """Return each row's document key (``doc``), shingle count (``size``) and its group's minimum key (``first``)."""
    keyed_docs = docs.select(document_key().alias("doc"), utf8().alias("text"))
    sketch_udf = row_udf(
        partial(_compute_sketch, width=width, labeller=Labeller(num_trees)),
        _SKETCH_SCHEMA,
    )
    with ScratchSpace(configure_llm_session(docs.sparkSession)) as scratch:
        sketches = scratch.table(
            keyed_docs.select("doc", sketch_udf("text").alias("sketch")).select(
                "doc", "sketch.*"
            )
        )
        # Collapse identical shingle sets into one node so exact duplicates add no downstream work.
        nodes = scratch.table(
            sketches.filter(F.col("size") > 0)
            .groupBy("digest")
            .agg(
                F.min("doc").alias("doc"),
                *(F.first(name).alias(name) for name in ("size", "regions", "tails")),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        neighbours = find_neighbours(nodes, percent, leaf_size, scratch)
        candidate_nodes = neighbours.crowds.select("node").union(
            neighbours.pairs.select(F.explode(F.array("node", "mate")))
        )
        candidate_docs = nodes.select("node", "doc").join(
            candidate_nodes.distinct(), "node"
        )
        texts = scratch.table(
            keyed_docs.join(candidate_docs, "doc")
            .dropDuplicates(["doc"])
            .select("node", "text")
        )
        assignments = _with_component(
            nodes.select("digest", "doc", "node"),
            _build_components(neighbours, texts, percent, width, scratch),
        )
        assignments = scratch.table(assignments)
        canonical_docs = assignments.groupBy("component").agg(
            F.min("doc").alias("first")
        )
        canonical_by_digest = skew_join(
            assignments, canonical_docs, "component"
        ).select("digest", "first")
        grouped_docs = skew_join(sketches, canonical_by_digest, "digest", "left")
        return stored(
            grouped_docs.select(
                "doc", "size", F.coalesce("first", "doc").alias("first")
            )
        )


def _build_components(
    neighbours: Neighbours,
    texts: DataFrame,
    percent: int,
    width: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Build connected components from verified LSH pairs and an exact search of disconnected oversized buckets."""
    is_similar_udf = batch_udf(
        lambda: partial(_verify_pairs, width=width, percent=percent), "boolean"
    )
    shingle_hashes_udf = row_udf(
        lambda text: shingle_hashes(text, width).view(np.int64), "array<long>"
    )

    def verify_candidates(pairs: DataFrame) -> DataFrame:
        # ``mate`` can be a hot key, so join it last: rows carrying text are large enough to be split across tasks.
        text_pairs = (
            pairs.toDF("node", "mate")
            .join(texts, "node")
            .join(texts.toDF("mate", "mate_text"), "mate")
        )
        return scratch.table(
            text_pairs.filter(is_similar_udf(F.struct("text", "mate_text"))).select(
                "node", "mate"
            )
        )

    components = connected_components(verify_candidates(neighbours.pairs))
    bucket_nodes = _with_component(neighbours.crowds, components)
    disconnected_buckets = (
        bucket_nodes.groupBy("region")
        .agg((F.min("component") < F.max("component")).alias("divided"))
        .filter("divided")
    )
    unresolved_nodes = (
        skew_join(bucket_nodes, disconnected_buckets, "region")
        .select("node", "component")
        .distinct()
    )
    shingle_sets = scratch.table(
        unresolved_nodes.join(texts, "node").select(
            "node", "component", shingle_hashes_udf("text").alias("members")
        )
    )
    if shingle_sets.isEmpty():
        return components
    missed_edges = verify_candidates(
        find_cross_component_pairs(shingle_sets, percent, scratch)
    )
    return (
        components
        if missed_edges.isEmpty()
        else connected_components(components.union(missed_edges))
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    roots = components.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )
    return nodes.join(roots, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _verify_pairs(pairs: pa.StructArray, width: int, percent: int) -> pa.Array:
    # Pairs with the same right-hand text are usually consecutive, so cache its shingle set.
    cached_shingle_set = lru_cache(1)(partial(shingle_set, width=width))
    text_pairs = zip(*(column.to_pylist() for column in pairs.flatten()))
    return pa.array(
        [
            meets_jaccard_threshold(
                shingle_set(left, width), cached_shingle_set(right), percent
            )
            for left, right in text_pairs
        ],
        pa.bool_(),
    )


def _compute_sketch(text: bytes, width: int, labeller: Labeller) -> tuple:
    hashes = shingle_hashes(text, width)
    return (
        (len(hashes), xxh3_128_digest(hashes), *labeller(hashes))
        if len(hashes)
        else (0, None, None, None)
    )
