"""Sales metrics by category, seller and product over time, computed from cleaned purchases."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label
from tillhouse.functions.money import line_total, to_cents
from tillhouse.operators.joins import join_known_products, with_category
from tillhouse.operators.ordering import top_per_group

_GRAINS = ["category_month", "category", "month", "total"]


def category_month_totals(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales and distinct buyers by category and month, with all subtotals and the grand total.

    Rows (at most one per customer, category and month) are repartitioned by customer before being
    exploded by grain, so each task counts distinct buyers locally and shuffles only partial aggregates.
    ``cube`` would lose that partitioning and shuffle each buyer once per grain.
    """
    buyer_totals = _aggregate_by_buyer_month(
        with_category(purchases, products), "category"
    )
    # An explicit count stops adaptive query execution from coalescing partitions just before the explode.
    num_partitions = int(
        purchases.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    group_keys = [
        F.when(F.col("grain").isin("category_month", key), F.col(key)).alias(key)
        for key in ("category", "month")
    ]
    return (
        buyer_totals.repartition(num_partitions, "customer_id")
        .withColumn("grain", F.explode(F.lit(_GRAINS)))
        .groupBy("grain", *group_keys)
        .agg(
            F.count_distinct("customer_id").alias("buyers"),
            *(
                F.sum(name).alias(name)
                for name in ("purchases", "items", "unit_revenue", "revenue")
            ),
        )
        .withColumn("purchase_month", month_label("month"))
        .select(
            "grain",
            "category",
            "purchase_month",
            "purchases",
            "buyers",
            "items",
            "unit_revenue",
            "revenue",
        )
    )


def seller_monthly_sales(purchases: DataFrame, sellers: DataFrame) -> DataFrame:
    """Aggregate sales by seller and month, and add the previous calendar month's revenue."""
    monthly_sales = (
        _aggregate_by_buyer_month(
            purchases.filter(F.col("seller_id").isNotNull()), "seller_id"
        )
        .groupBy("seller_id", "month")
        .agg(
            F.count("*").alias("buyers"),
            *(F.sum(name).alias(name) for name in ("purchases", "items", "revenue")),
        )
    )
    seller_window = Window.partitionBy("seller_id").orderBy("month")
    is_consecutive_month = F.lag("month").over(seller_window) == F.add_months(
        "month", -1
    )
    return monthly_sales.join(
        sellers.select("seller_id", "name"), "seller_id", "left"
    ).select(
        "seller_id",
        month_label("month").alias("purchase_month"),
        F.col("name").alias("seller_name"),
        "purchases",
        "buyers",
        "items",
        "revenue",
        F.when(is_consecutive_month, F.lag("revenue").over(seller_window)).alias(
            "previous_revenue"
        ),
    )


def top_products_per_category(
    purchases: DataFrame, products: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` products by revenue for each category and month."""
    sales = purchases.groupBy(
        "product_id", month_label("purchase_date").alias("purchase_month")
    ).agg(F.count("*").alias("purchase_count"), F.sum(line_total()).alias("revenue"))
    enriched_sales = join_known_products(sales, products, "product_name", "category")
    order_by = [to_cents("revenue").desc_nulls_last(), "product_id"]
    return top_per_group(
        enriched_sales, "revenue_rank", k, order_by, ["category", "purchase_month"]
    ).select(
        "category",
        "purchase_month",
        "revenue_rank",
        "product_id",
        "product_name",
        "purchase_count",
        "revenue",
    )


def stock_cover(
    purchases: DataFrame, catalogue: DataFrame, end_date: date
) -> DataFrame:
    """Compute each product's days of stock cover from its sales rate in the 28 days ending on ``end_date``."""
    lookback_days = 28
    is_recent = F.col("purchase_date").between(
        end_date - timedelta(days=lookback_days - 1), end_date
    )
    sales = (
        purchases.filter(F.col("quantity") > 0)
        .groupBy("product_id")
        .agg(
            F.sum(F.when(is_recent, F.col("quantity"))).alias("units_28d"),
            F.max("purchased_at").alias("last_sold"),
        )
    )
    return (
        catalogue.select("product_id", "stock")
        .join(sales, "product_id", "left")
        .fillna({"units_28d": 0})
        .withColumn(
            "days_of_cover",
            F.try_divide(F.col("stock") * float(lookback_days), "units_28d"),
        )
    )


def daily_category_counts(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Count purchases by category and date. Dates with no purchases are omitted."""
    product_counts = with_category(
        purchases.groupBy("product_id", "purchase_date").count(), products
    )
    return product_counts.groupBy("category", "purchase_date").agg(
        F.sum("count").alias("purchases")
    )


def daily_sales_anomalies(
    daily_counts: DataFrame, lookback_days: int = 28, threshold: float = 3.0
) -> DataFrame:
    """Flag daily anomalies per category by z-score against the preceding ``lookback_days``, zero-filling date gaps."""
    category_window = Window.partitionBy("category").orderBy("purchase_date")
    gap_end_date = F.coalesce(
        F.date_sub(F.lead("purchase_date").over(category_window), 1), "purchase_date"
    )
    filled_counts = (
        daily_counts.withColumn("dates", F.sequence("purchase_date", gap_end_date))
        .select(
            "category",
            "purchases",
            F.posexplode("dates").alias("days_later", "purchase_date"),
        )
        .withColumn(
            "purchases",
            F.when(F.col("days_later") == 0, F.col("purchases")).otherwise(0),
        )
    )
    lookback_window = category_window.rowsBetween(-lookback_days, -1)
    rolling_stats = filled_counts.withColumns(
        {
            "history": F.count("*").over(lookback_window),
            "expected": F.avg("purchases").over(lookback_window),
            "spread": F.stddev_samp("purchases").over(lookback_window),
        }
    )
    z_score = F.try_divide(F.col("purchases") - F.col("expected"), "spread")
    return rolling_stats.filter(F.col("history") == lookback_days).select(
        "category",
        "purchase_date",
        "purchases",
        "expected",
        "spread",
        z_score.alias("z_score"),
        F.coalesce(F.round(F.abs(z_score), 6) >= threshold, F.lit(False)).alias(
            "is_anomaly"
        ),
    )


def _aggregate_by_buyer_month(purchases: DataFrame, group_key: str) -> DataFrame:
    return purchases.groupBy(
        group_key, F.trunc("purchase_date", "month").alias("month"), "customer_id"
    ).agg(
        F.count("*").alias("purchases"),
        F.sum("quantity").alias("items"),
        F.sum("price_at_time").alias("unit_revenue"),
        F.sum(line_total()).alias("revenue"),
    )
