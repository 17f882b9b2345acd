"""Approximate aggregations that use fixed-size sketches to avoid a full shuffle for low-latency dashboards."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label
from tillhouse.functions.money import line_total


def buyer_sketches(purchases: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of buyers for each category and month.

    At the default precision a sketch takes at most 16 KiB and has a standard error of about 0.8%.
    """
    sketches = purchases.groupBy(
        "category", F.trunc("purchased_at", "month").alias("period")
    ).agg(F.hll_sketch_agg("customer_id", precision).alias("sketch"))
    return sketches.withColumn("period", month_label("period"))


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category and month, and for the period 'all' by merging the monthly sketches."""
    all_time = sketches.groupBy("category").agg(
        F.lit("all").alias("period"), F.hll_union_agg("sketch").alias("sketch")
    )
    return sketches.unionByName(all_time).select(
        "category", "period", F.hll_sketch_estimate("sketch").alias("buyers")
    )


def estimate_spend_quantiles(
    purchases: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles of the amount paid per purchase in each category, to within ``rank_error``."""
    amounts = purchases.select("category", line_total().alias("paid")).filter(
        F.col("paid").isNotNull()
    )
    estimates = F.percentile_approx(
        "paid", [p / 100 for p in percentiles], ceil(1 / rank_error)
    )
    return (
        amounts.groupBy("category")
        .agg(
            F.count("*").alias("purchases"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("amounts"),
        )
        .select(
            "category", "purchases", F.explode("amounts").alias("percentile", "amount")
        )
        .select("category", "percentile", "purchases", "amount")
    )


def estimate_best_sellers(
    purchases: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Return products that account for at least ``min_share`` of a month's purchases, with estimated counts.

    There are no false negatives. The count error is at most ``max_error`` of the monthly total, and
    products less than that margin below ``min_share`` may appear as false positives.
    """
    # The frequent-items sketch's error is below 3.5 / max_items_tracked of the row count, or half of max_error.
    max_items_tracked = ceil(7 / max_error)
    threshold = min_share - max_error / 2
    top_products = F.call_function(
        "approx_top_k",
        F.col("product_id"),
        F.lit(ceil(2 / min_share)),
        F.lit(max_items_tracked),
    )
    return (
        purchases.filter(
            F.col("product_id").isNotNull() & F.col("purchased_at").isNotNull()
        )
        .groupBy(F.trunc("purchased_at", "month").alias("month"))
        .agg(F.count("*").alias("month_purchases"), top_products.alias("leaders"))
        .select(
            "month",
            "month_purchases",
            F.inline("leaders").alias("product_id", "purchases"),
        )
        .filter(F.col("purchases") >= F.col("month_purchases") * threshold)
        .select(
            month_label("month").alias("purchase_month"),
            "product_id",
            "purchases",
            "month_purchases",
        )
    )
