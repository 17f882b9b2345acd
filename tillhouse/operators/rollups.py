"""Dashboard rollups and monitoring metrics over stored sales windows.

The rollups are built from additive *measures* (sums and counts). ``window_measures`` computes them
per window and ``hourly_measures`` pre-aggregates them, so a rollup can be rebuilt from one
row per category and hour long after the windows themselves have expired. Each rollup row has the
``updated_at`` of its most recently processed window.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal, month_label
from tillhouse.functions.money import to_cents
from tillhouse.operators.ordering import with_row_number
from tillhouse.schemas import DOUBLE, LONG, STRING, TIMESTAMP, schema

HOUR_KEY = ("product_category", "hour_start")
MEASURES_SCHEMA = schema(
    product_category=STRING,
    hour_start=TIMESTAMP,
    windows=LONG,
    priced_windows=LONG,
    cnt=LONG,
    amount=DOUBLE,
    aligned_cnt=LONG,
    aligned_amount=DOUBLE,
    updated_at=TIMESTAMP,
)


def window_measures(windows: DataFrame, aligned_only: bool = False) -> DataFrame:
    """Compute the additive measures for each window.

    Sliding windows overlap, so their sums count every purchase several times. ``aligned_only``
    keeps the one-hour windows that start on the hour, which count each purchase once.
    """
    hour_start = F.date_trunc("hour", "window_start")
    is_aligned = F.col("window_start") == hour_start
    return (windows.filter(is_aligned) if aligned_only else windows).select(
        "product_category",
        hour_start.alias("hour_start"),
        F.lit(1).cast("long").alias("windows"),
        F.col("total_amount").isNotNull().cast("long").alias("priced_windows"),
        "cnt",
        F.col("total_amount").alias("amount"),
        F.when(is_aligned, F.col("cnt")).otherwise(0).alias("aligned_cnt"),
        F.when(is_aligned, F.col("total_amount")).alias("aligned_amount"),
        F.col("processed_at").alias("updated_at"),
    )


def hourly_measures(measures: DataFrame) -> DataFrame:
    """Sum measures by category and hour."""
    sums = (
        F.sum(name).alias(name)
        for name in MEASURES_SCHEMA.names
        if name not in (*HOUR_KEY, "updated_at")
    )
    return measures.groupBy(*HOUR_KEY).agg(*sums, _max_updated_at())


def top_categories(measures: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` categories by purchase count, with their ``category_rank``."""
    order_by = [F.desc("total_cnt"), "product_category"]
    totals = measures.groupBy("product_category").agg(
        F.sum("cnt").alias("total_cnt"), _max_updated_at()
    )
    return (
        totals.orderBy(*order_by)
        .limit(k)
        .withColumn("category_rank", F.row_number().over(Window.orderBy(*order_by)))
    )


def hourly_sales_patterns(measures: DataFrame) -> DataFrame:
    """Compute the purchase count and mean amount per window, by category and hour of day."""
    return _aggregate_sales_patterns(
        measures, F.hour("hour_start").alias("hour_of_day")
    )


def weekly_sales_patterns(measures: DataFrame) -> DataFrame:
    """Compute the purchase count and mean amount per window, by category and day of week (Monday is 1)."""
    return _aggregate_sales_patterns(
        measures, (F.weekday("hour_start") + 1).alias("day_of_week")
    )


def monthly_sales_trends(measures: DataFrame) -> DataFrame:
    """Sum amounts and purchase counts by category and month, for all windows and for hour-aligned windows."""
    return measures.groupBy(
        month_label("hour_start").alias("year_month"), "product_category"
    ).agg(
        F.sum("amount").alias("total_amount"),
        F.sum("cnt").alias("total_cnt"),
        F.sum("aligned_amount").alias("aligned_amount"),
        F.sum("aligned_cnt").alias("aligned_cnt"),
        _max_updated_at(),
    )


def category_activity(measures: DataFrame) -> DataFrame:
    """Return the stored window count, purchase count and total amount per category, ranked by amount."""
    totals = measures.groupBy("product_category").agg(
        F.sum("windows").alias("records"),
        F.sum("cnt").alias("total_purchases"),
        F.sum("amount").alias("total_amount"),
    )
    ranked = with_row_number(
        totals,
        "amount_rank",
        [to_cents("total_amount").desc_nulls_last(), "product_category"],
    )
    return ranked.withColumn("amount_rank", F.col("amount_rank").cast("int"))


def recent_activity(
    windows: DataFrame, now: datetime, hours: int = 24, last: int = 5
) -> DataFrame:
    """Sum hourly purchases and amounts over the past ``hours``. ``is_latest`` flags the ``last`` most recent rows."""
    recent_windows = windows.filter(
        F.col("window_start") >= timestamp_literal(now - timedelta(hours=hours))
    )
    totals = (
        window_measures(recent_windows)
        .groupBy("hour_start")
        .agg(F.sum("cnt").alias("purchases"), F.sum("amount").alias("amount"))
    )
    # An unpartitioned window is safe here because there is only one row per hour.
    return totals.withColumn(
        "is_latest", F.row_number().over(Window.orderBy(F.desc("hour_start"))) <= last
    )


def _aggregate_sales_patterns(measures: DataFrame, time_bucket: Column) -> DataFrame:
    return measures.groupBy(time_bucket, "product_category").agg(
        F.try_divide(F.sum("amount"), F.sum("priced_windows")).alias("avg_sales"),
        F.sum("cnt").alias("total_cnt"),
        _max_updated_at(),
    )


def _max_updated_at() -> Column:
    return F.max("updated_at").alias("updated_at")


# Maps each dashboard table to the function that builds it.
ROLLUPS = {
    "top_categories": top_categories,
    "hourly_sales_patterns": hourly_sales_patterns,
    "weekly_sales_patterns": weekly_sales_patterns,
    "monthly_sales_trends": monthly_sales_trends,
}
