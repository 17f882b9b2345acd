"""Product name, category and price history as a type 2 slowly changing dimension (SCD)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label
from tillhouse.functions.money import line_total
from tillhouse.operators.joins import UNKNOWN_CATEGORY
from tillhouse.operators.skew import skew_join, is_evenly_distributed
from tillhouse.session import checkpointed


def build_product_history(snapshots: DataFrame) -> DataFrame:
    """Build one row per version of a product's name, category and price, valid until the next version starts.

    Each snapshot file is first deduplicated by product, so a product has at most one row per file.
    This step shares a shuffle with the window functions, unless a hot product would cause skew.
    """
    valid_snapshots = snapshots.filter(F.col("product_id").isNotNull())
    if is_evenly_distributed(valid_snapshots, "product_id"):
        valid_snapshots = valid_snapshots.repartition("product_id")
    listings = valid_snapshots.groupBy("product_id", "snapshot_ts").agg(
        F.max(F.struct("product_name", "category", "price")).alias("listing")
    )
    product_window = Window.partitionBy("product_id").orderBy("snapshot_ts")
    return (
        listings.withColumn("previous", F.lag("listing").over(product_window))
        .filter(~F.col("listing").eqNullSafe(F.col("previous")))
        .select(
            "product_id",
            F.row_number().over(product_window).alias("version"),
            "listing.*",
            F.col("snapshot_ts").alias("valid_from"),
            F.lead("snapshot_ts").over(product_window).alias("valid_to"),
        )
    )


def join_product_version(purchases: DataFrame, history: DataFrame) -> DataFrame:
    """Join each purchase to the product version valid at purchase time, dropping unmatched purchases.

    Versions are exploded by month, so this point-in-time join only compares versions from the purchase month.
    Timestamps after the latest change are clamped to the month of that change.
    """
    purchased_at = F.col("purchased_at")
    # Checkpoint the history: it is expensive to build and is read by both the last-month query and the join.
    history = checkpointed(history)
    last_month = (
        history.select(F.max(_month_number(F.col("valid_from")))).first()[0] or 0
    )

    def month_bin(timestamp: Column) -> Column:
        return F.least(_month_number(timestamp), F.lit(last_month))

    spans = history.withColumn(
        "_months",
        F.sequence(month_bin(F.col("valid_from")), month_bin(F.col("valid_to"))),
    )
    versions_by_month = spans.withColumn("_month", F.explode("_months")).drop("_months")
    is_effective = (F.col("valid_from") <= purchased_at) & (
        F.col("valid_to").isNull() | (purchased_at < F.col("valid_to"))
    )
    joined = skew_join(
        purchases.withColumn("_month", month_bin(purchased_at)),
        versions_by_month,
        ["product_id", "_month"],
    )
    return joined.filter(is_effective).drop("_month")


def discount_by_category(purchases: DataFrame, history: DataFrame) -> DataFrame:
    """Compare prices paid with list prices at purchase time, by category and month."""
    priced_purchases = join_product_version(
        purchases.filter((F.col("quantity") > 0) & (F.col("price_at_time") > 0)),
        history.drop("version", "product_name")
        .filter(F.col("price") > 0)
        .fillna({"category": UNKNOWN_CATEGORY}),
    )
    return (
        priced_purchases.groupBy(
            "category", month_label("purchased_at").alias("purchase_month")
        )
        .agg(
            F.count("*").alias("purchases"),
            F.count_if(F.col("price_at_time") < F.col("price")).alias("discounted"),
            F.sum(line_total()).alias("paid_revenue"),
            F.sum(F.col("price") * F.col("quantity")).alias("list_revenue"),
        )
        .withColumn("paid_share", F.try_divide("paid_revenue", "list_revenue"))
    )


def _month_number(timestamp: Column) -> Column:
    return F.year(timestamp) * 12 + F.month(timestamp)
