"""Market basket analysis of products bought in the same checkout."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.cleaning import filter_valid_purchases
from tillhouse.operators.ordering import top_per_group
from tillhouse.operators.skew import MAX_BROADCAST_KEYS, skew_join
from tillhouse.session import checkpointed, with_settings

_CHECKOUT_KEY = ["customer_id", "purchased_at"]
_PAIR_KEY = ["product_a", "product_b"]


def find_frequent_product_pairs(
    purchases: DataFrame, min_support: int = 3, large_checkout: int = 64
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_support`` checkouts, with confidence and lift.

    A checkout is one customer's purchases at one timestamp. Checkouts of up to ``large_checkout`` rows
    are shuffled once into a basket array, which yields pairs without a join. Larger checkouts keep one
    row per product, distributed across tasks.

    The result is exact without expanding a very large checkout into all of its pairs. For each product,
    its ``min_support - 1`` largest checkouts with over ``large_checkout`` products are deferred. Every
    frequent pair still becomes a candidate through its smallest shared checkout, and the deferred
    checkouts are then probed for candidate pairs only.
    """
    line_items = filter_valid_purchases(purchases).select(*_CHECKOUT_KEY, "product_id")
    # Disable AQE partition coalescing: even small basket partitions explode into many pairs.
    with with_settings(
        purchases.sparkSession,
        {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        checkouts = checkpointed(_build_baskets(line_items, large_checkout))
    items = checkpointed(_get_oversized_checkout_items(line_items, checkouts))
    checkout_sizes = items.groupBy(*_CHECKOUT_KEY).agg(F.count("*").alias("size"))
    all_items = checkouts.select(F.explode("basket").alias("product_id")).union(
        items.select("product_id")
    )
    frequent_products = checkpointed(
        all_items.groupBy("product_id").count().filter(F.col("count") >= min_support)
    )
    multi_product_items = skew_join(
        items, checkout_sizes.filter(F.col("size") > 1), _CHECKOUT_KEY
    )
    candidate_items = checkpointed(
        skew_join(multi_product_items, frequent_products, "product_id", "left_semi")
    )
    pairs = _count_pairs(
        checkouts, candidate_items, min_support, large_checkout
    ).filter(F.col("together") >= min_support)
    confidence = F.col("together") / F.col("checkouts_a")
    num_checkouts = checkouts.agg(F.count("*")).scalar()
    for side in "ab":
        pairs = skew_join(
            pairs,
            frequent_products.toDF(f"product_{side}", f"checkouts_{side}"),
            f"product_{side}",
        )
    return pairs.select(
        *_PAIR_KEY,
        "together",
        "checkouts_a",
        "checkouts_b",
        confidence.alias("confidence"),
        (confidence * num_checkouts / F.col("checkouts_b")).alias("lift"),
    )


def _build_baskets(line_items: DataFrame, max_rows: int) -> DataFrame:
    """Return one row per checkout with its distinct products in ``basket``, or null if it exceeds ``max_rows`` rows.

    Keeping ``max_rows + 1`` rows is enough to detect an oversized checkout without collecting it in one task.
    """
    checkout_window = Window.partitionBy(*_CHECKOUT_KEY)
    basket = F.when(
        F.count("*").over(checkout_window) <= max_rows,
        F.collect_set("product_id").over(checkout_window),
    )
    numbered = top_per_group(
        line_items, "position", max_rows + 1, ["product_id"], _CHECKOUT_KEY
    )
    return (
        numbered.withColumn("basket", basket)
        .filter(F.col("position") == 1)
        .select(*_CHECKOUT_KEY, "basket")
    )


def _get_oversized_checkout_items(
    line_items: DataFrame, checkouts: DataFrame
) -> DataFrame:
    """Return the distinct products of each checkout that exceeds the basket size limit.

    There may be too many such checkouts to broadcast. Their hash buckets are bounded in number, so
    those are broadcast instead to filter out most other purchases before the shuffles.
    """
    oversized = checkouts.filter(F.col("basket").isNull())
    bucket = F.pmod(F.xxhash64(*_CHECKOUT_KEY), F.lit(MAX_BROADCAST_KEYS))
    buckets = oversized.select(bucket.alias("bucket")).distinct()
    prefiltered = line_items.join(
        F.broadcast(buckets), bucket == F.col("bucket"), "left_semi"
    )
    return skew_join(prefiltered.distinct(), oversized, _CHECKOUT_KEY, "left_semi")


def _count_pairs(
    checkouts: DataFrame, items: DataFrame, min_support: int, large_checkout: int
) -> DataFrame:
    large_checkout_items = items.filter(F.col("size") > large_checkout)
    if large_checkout_items.isEmpty():
        return _count_pairs_in_blocks(checkouts, items, large_checkout)
    deferred = top_per_group(
        large_checkout_items,
        "rank",
        min_support - 1,
        [F.desc("size"), *_CHECKOUT_KEY],
        ["product_id"],
    )
    items_to_pair = items.join(deferred, [*_CHECKOUT_KEY, "product_id"], "left_anti")
    candidates = checkpointed(
        _count_pairs_in_blocks(checkouts, items_to_pair, large_checkout)
    )

    def probe(deferred_col: str, other_col: str) -> DataFrame:
        pair_checkouts = candidates.select(*_PAIR_KEY).join(
            deferred.select(*_CHECKOUT_KEY, F.col("product_id").alias(deferred_col)),
            deferred_col,
        )
        return pair_checkouts.join(
            large_checkout_items.withColumnRenamed("product_id", other_col),
            [*_CHECKOUT_KEY, other_col],
            "left_semi",
        )

    deferred_counts = (
        probe(*_PAIR_KEY)
        .unionByName(probe(*reversed(_PAIR_KEY)))
        .distinct()
        .groupBy(*_PAIR_KEY)
        .count()
    )
    support = F.col("together") + F.coalesce("count", F.lit(0))
    return candidates.join(deferred_counts, _PAIR_KEY, "left").select(
        *_PAIR_KEY, support.alias("together")
    )


def _count_pairs_in_blocks(
    checkouts: DataFrame, items: DataFrame, block_size: int
) -> DataFrame:
    """Count product pairs in the baskets of ``checkouts`` and in the ``items`` of oversized checkouts.

    Items are hashed into blocks so that each self-join key has at most roughly ``block_size`` rows.
    """
    basket_pairs = checkouts.withColumn("product_a", F.explode("basket")).withColumn(
        "product_b", F.explode("basket")
    )
    num_blocks = F.ceil(F.col("size") / block_size)
    item_block = F.pmod(F.xxhash64("product_id"), num_blocks)
    all_blocks = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    join_keys = [*_CHECKOUT_KEY, "block_a", "block_b"]
    left = items.select(*_CHECKOUT_KEY, item_block, all_blocks, "product_id").toDF(
        *join_keys, "product_a"
    )
    right = items.select(*_CHECKOUT_KEY, all_blocks, item_block, "product_id").toDF(
        *join_keys, "product_b"
    )
    block_pairs = left.join(right, join_keys)
    ordered_pairs = (
        basket_pairs.select(*_PAIR_KEY)
        .union(block_pairs.select(*_PAIR_KEY))
        .filter(F.col("product_a") < F.col("product_b"))
    )
    return ordered_pairs.groupBy(*_PAIR_KEY).agg(F.count("*").alias("together"))
