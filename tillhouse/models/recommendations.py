"""Product recommendations based on the purchases of customers in the same cluster.

A cluster (the ``taste`` column) is a distribution over products, and each customer is assigned to the one that
best explains their full purchase history. Fitting alternates between updating the clusters and reassigning
customers. In each iteration, every block of customers receives one score vector per product it contains and
sums the vectors locally. This avoids generating product pairs or a row per purchase and cluster.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.cleaning import filter_valid_purchases
from tillhouse.operators.ordering import top_per_group, with_row_number
from tillhouse.operators.skew import hint_join_by_row_count, skew_join
from tillhouse.session import checkpointed

# Longer purchase histories are split into chunks of roughly this many products.
PIECE_PRODUCTS = 256
# Approximate number of purchased products that one task scores at a time.
BLOCK_PRODUCTS = 200_000

_PIECES_AT_ONCE = 64


@dataclass(frozen=True)
class RecommenderConfig:
    """Hyperparameters for the recommender.

    The model uses one cluster per ``customers_per_taste`` customers, up to ``max_tastes``. Each cluster is
    smoothed with ``prior`` pseudo-purchases from the global distribution. ``taste_odds`` is the odds that a
    purchase follows the customer's cluster rather than global popularity.
    """

    customers_per_taste: int = 10
    max_tastes: int = 256
    turns: int = 3
    prior: int = 50
    taste_odds: float = 0.5


def recommend_products(
    purchases: DataFrame,
    cutoff: datetime,
    k: int = 10,
    settings: RecommenderConfig = RecommenderConfig(),
) -> DataFrame:
    """Return the top ``k`` products for each customer, excluding those they bought before ``cutoff``.

    ``score`` is the product's probability in the customer's cluster. Products are ranked once per
    cluster, and a customer who has bought n products only needs the top n + ``k`` as candidates.
    """
    training = filter_valid_purchases(purchases).filter(
        F.col("purchased_at") < timestamp_literal(cutoff)
    )
    interactions = checkpointed(training.select("customer_id", "product_id").distinct())
    num_interactions = interactions.count()
    # Use each product's popularity rank as its ``item`` index.
    popularity = with_row_number(
        interactions.groupBy("product_id").count(),
        "item",
        [F.desc("count"), "product_id"],
    ).select(
        "product_id",
        "item",
        F.try_divide("count", F.lit(num_interactions)).alias("share"),
    )
    popularity = hint_join_by_row_count(checkpointed(popularity))
    num_blocks = max(
        purchases.sparkSession.sparkContext.defaultParallelism,
        -(-num_interactions // BLOCK_PRODUCTS),
    )
    members = _fit_clusters(
        _build_history_chunks(interactions, popularity, num_blocks),
        popularity,
        num_blocks,
        settings,
    )
    rankings = _rank_cluster_products(
        _count_cluster_items(members), popularity, k, settings
    )
    is_single_chunk = F.col("pieces") == 1
    return _recommend_for_short_histories(
        members.filter(is_single_chunk), rankings, k
    ).union(_recommend_by_rank_join(members.filter(~is_single_chunk), rankings, k))


def _build_history_chunks(
    interactions: DataFrame, popularity: DataFrame, num_blocks: int
) -> DataFrame:
    """Split each customer's ``items`` into ``pieces`` chunks, one per row, and hash each chunk to a block."""
    long_histories = (
        interactions.groupBy("customer_id")
        .agg(F.ceil(F.count("*") / PIECE_PRODUCTS).alias("pieces"))
        .filter("pieces > 1")
    )
    items = skew_join(interactions, popularity, "product_id").select(
        "customer_id", "item"
    )
    return checkpointed(
        skew_join(
            items,
            hint_join_by_row_count(checkpointed(long_histories)),
            "customer_id",
            "left",
        )
        .fillna({"pieces": 1})
        .withColumn("piece", F.pmod(F.xxhash64("item"), "pieces"))
        .repartition("customer_id", "piece")
        .groupBy("customer_id", "piece", "pieces")
        .agg(F.collect_list("item").alias("items"))
        .select(
            "customer_id",
            "pieces",
            "items",
            F.pmod(F.xxhash64("customer_id", "piece"), num_blocks).alias("block"),
        )
    )


def _fit_clusters(
    histories: DataFrame,
    popularity: DataFrame,
    num_blocks: int,
    settings: RecommenderConfig,
) -> DataFrame:
    """Add each customer's cluster as ``taste``, initialized from the least popular best seller they bought."""
    num_customers = histories.select("customer_id").distinct().count()
    num_clusters = min(
        settings.max_tastes, num_customers // settings.customers_per_taste
    )
    items = histories.select("customer_id", "block", F.explode("items").alias("item"))
    initial_cluster = F.when(F.col("item") <= num_clusters, F.col("item")).otherwise(1)
    item_blocks = items.select("item", "block").distinct().repartition("item")
    blocks_by_item = checkpointed(
        item_blocks.groupBy("item")
        .agg(F.collect_list("block").alias("blocks"))
        .join(popularity.drop("product_id"), "item")
    )

    def with_clusters(assignments: DataFrame) -> DataFrame:
        return checkpointed(
            skew_join(histories, assignments.hint("merge"), "customer_id")
        )

    members = with_clusters(
        items.groupBy("customer_id").agg(F.max(initial_cluster).alias("taste"))
    )
    score_schema = f"customer_id {histories.schema['customer_id'].dataType.simpleString()}, taste long, evidence long"
    for _ in range(settings.turns):
        cogroup_inputs = members, _build_item_score_vectors(
            _count_cluster_items(members), blocks_by_item, settings
        )
        chunks, vectors = (
            df.repartition(num_blocks, "block").groupBy("block")
            for df in cogroup_inputs
        )
        members = with_clusters(
            chunks.cogroup(vectors)
            .applyInArrow(_sum_cluster_scores, score_schema)
            .groupBy("customer_id", "taste")
            .agg(F.sum("evidence").alias("evidence"))
            .groupBy("customer_id")
            .agg(F.max(F.struct("evidence", "taste"))["taste"].alias("taste"))
        )
    return members


def _count_cluster_items(members: DataFrame) -> DataFrame:
    """Count ``buyers`` per cluster and item, and add the cluster's total purchased products as ``size``."""
    counts = (
        members.select("taste", F.explode("items").alias("item"))
        .groupBy("taste", "item")
        .count()
    )
    cluster_sizes = members.groupBy("taste").agg(F.sum(F.size("items")).alias("size"))
    # Safe to broadcast: there are at most max_tastes rows.
    return counts.withColumnRenamed("count", "buyers").join(
        F.broadcast(cluster_sizes), "taste"
    )


def _build_item_score_vectors(
    counts: DataFrame, blocks_by_item: DataFrame, settings: RecommenderConfig
) -> DataFrame:
    """Build each item's ``vector`` of scores for the clusters that bought it, replicated to each ``block`` it is in."""

    def compute_weight(buyer_count: Column) -> Column:
        lift = buyer_count / (F.col("size") + settings.prior) / F.col("share")
        # Integer sums are order-independent, which keeps tie-breaking deterministic.
        return (F.log1p(settings.taste_odds * lift) * 1e6).cast("int")

    # Leave-one-out weight: a customer's own purchase must not count toward their current cluster.
    entry = F.array(
        F.col("taste").cast("int"),
        compute_weight(F.col("buyers")),
        compute_weight(F.col("buyers") - 1),
    )
    return (
        counts.join(blocks_by_item.select("item", "share").hint("merge"), "item")
        .groupBy("item")
        .agg(F.flatten(F.collect_list(entry)).alias("vector"))
        .join(blocks_by_item.select("item", "blocks").hint("merge"), "item")
        .select(F.explode("blocks").alias("block"), "item", "vector")
    )


def _sum_cluster_scores(pieces: pa.Table, vectors: pa.Table) -> pa.Table:
    """Sum cluster scores for each chunk in a block, keeping only the best cluster for single-chunk histories."""
    items = vectors["item"].to_numpy()
    lengths = pc.list_value_length(vectors["vector"]).to_numpy() // 3
    sort_order = np.argsort(items)
    offsets = np.cumsum(lengths) - lengths
    entries = pc.list_flatten(vectors["vector"]).to_numpy().reshape(-1, 3)
    width, results = int(entries[:, 0].max()) + 1, []
    for batch in pieces.to_batches(_PIECES_AT_ONCE):
        vector_idx = sort_order[
            np.searchsorted(
                items, batch["items"].flatten().to_numpy(), sorter=sort_order
            )
        ]
        sizes = lengths[vector_idx]
        entry_idx = np.repeat(
            offsets[vector_idx] - np.cumsum(sizes) + sizes, sizes
        ) + np.arange(sizes.sum())
        cluster_ids, other_weights, own_weights = entries.take(entry_idx, axis=0).T
        chunk_idx = (
            np.arange(len(batch))
            .repeat(batch["items"].value_lengths().to_numpy())
            .repeat(sizes)
        )
        weights = np.where(
            cluster_ids == batch["taste"].to_numpy()[chunk_idx],
            own_weights,
            other_weights,
        )
        flat_idx = chunk_idx * width + cluster_ids
        shape = (len(batch), width)
        totals = np.bincount(flat_idx, weights, len(batch) * width).reshape(shape)
        has_score = np.bincount(flat_idx, minlength=totals.size).reshape(shape) > 0
        best_cluster = (
            width - 1 - np.where(has_score, totals, -np.inf)[:, ::-1].argmax(axis=1)
        )
        output_mask = (np.arange(width) == best_cluster[:, None]) | (
            batch["pieces"].to_numpy() > 1
        )[:, None]
        chunk_idx, cluster_ids = np.nonzero(has_score & output_mask)
        customer_ids = batch["customer_id"].take(chunk_idx)
        scores = totals[chunk_idx, cluster_ids].astype(np.int64)
        results.append(
            pa.table(
                {"customer_id": customer_ids, "taste": cluster_ids, "evidence": scores}
            )
        )
    return pa.concat_tables(results).combine_chunks()


def _rank_cluster_products(
    counts: DataFrame, popularity: DataFrame, k: int, settings: RecommenderConfig
) -> DataFrame:
    """Rank each cluster's purchased products along with at least the ``k`` most popular remaining products."""
    cluster_items = with_row_number(counts, "place", ["item"], ["taste"])
    popular_items = _pad_ranks(cluster_items, "taste", k).select(
        "taste", "size", F.col("place").alias("item")
    )
    candidates = (
        cluster_items.unionByName(popular_items, allowMissingColumns=True)
        .groupBy("taste", "item")
        .agg(
            F.coalesce(F.max("buyers"), F.lit(0)).alias("buyers"),
            F.max("size").alias("size"),
        )
    )
    score = (F.col("buyers") + settings.prior * F.col("share")) / (
        F.col("size") + settings.prior
    )
    scored = skew_join(candidates, popularity, "item").select(
        "taste", "item", "product_id", score.alias("score")
    )
    return with_row_number(scored, "place", [F.desc("score"), "product_id"], ["taste"])


def _recommend_for_short_histories(
    members: DataFrame, rankings: DataFrame, k: int
) -> DataFrame:
    """Recommend for single-chunk histories. Only the top ranks are needed, so broadcast them to avoid a shuffle."""
    top_ranked = checkpointed(rankings.filter(F.col("place") <= PIECE_PRODUCTS + k))
    top_items = top_ranked.groupBy("taste").agg(
        F.sort_array(F.collect_list(F.struct("place", "item")))["item"].alias("head")
    )
    new_items = F.slice(
        F.array_except(F.slice("head", 1, F.size("items") + k), "items"), 1, k
    )
    return (
        members.join(F.broadcast(top_items), "taste")
        .select("customer_id", "taste", F.posexplode(new_items).alias("index", "item"))
        .join(F.broadcast(top_ranked), ["taste", "item"])
        .select(
            "customer_id",
            (F.col("index") + 1).alias("suggestion_rank"),
            "product_id",
            "score",
        )
    )


def _recommend_by_rank_join(
    members: DataFrame, rankings: DataFrame, k: int
) -> DataFrame:
    """Recommend for histories of any length by joining one row per customer and candidate rank to the rankings."""
    candidate_ranks = (
        members.groupBy("customer_id", "taste", "pieces")
        .agg((F.sum(F.size("items")) + k).alias("last"))
        .withColumn("first", F.explode(F.sequence(F.lit(1), "pieces")))
        .repartition("customer_id", "first")
        .select(
            "customer_id",
            "taste",
            F.explode(F.sequence("first", "last", "pieces")).alias("place"),
        )
    )
    purchased_items = members.select("customer_id", F.explode("items").alias("item"))
    candidates = skew_join(candidate_ranks, rankings.hint("merge"), ["taste", "place"])
    new_items = candidates.join(
        purchased_items.hint("merge"), ["customer_id", "item"], "left_anti"
    )
    top_k = top_per_group(new_items, "suggestion_rank", k, ["place"], ["customer_id"])
    return top_k.select("customer_id", "suggestion_rank", "product_id", "score")


def _pad_ranks(df: DataFrame, group: str, extra: int) -> DataFrame:
    """Extend each group's ranks from 1..n to 1..n + ``extra`` by repeating its last row."""
    with_max_rank = skew_join(
        df, df.groupBy(group).agg(F.max("place").alias("last")), group
    )
    rank = F.col("place")
    end_rank = F.when(rank == F.col("last"), rank + extra).otherwise(rank)
    return with_max_rank.withColumn("place", F.explode(F.sequence(rank, end_rank)))
