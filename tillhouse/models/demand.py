"""Forecast daily purchases per category from a recent baseline and weekly seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import checkpointed

_BASELINE_WINDOW_DAYS = 28
# Seasonality uses the full history. Each day's weight decays hyperbolically and reaches one half at this age.
_HALF_LIFE_DAYS = 91
# Purchase count on a weekday at which a category's own seasonality and the global seasonality have equal weight.
_SEASONALITY_PRIOR_WEIGHT = 200


def forecast_category_demand(
    daily_counts_df: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast ``horizon_days`` days starting at ``cutoff`` for every category with earlier purchases.

    ``baseline`` is the category's daily mean over the last four weeks. ``forecast`` multiplies it by a global
    weekday factor, which is robust to peak days and outages, and by a factor for how the category's weekly
    seasonality differs from the global one. Both factors are estimated from all days before ``cutoff``.
    Counts on or after ``cutoff`` are only used to populate ``actual``.
    """
    counts_df = checkpointed(daily_counts_df)
    date_features = {
        "age": F.datediff(F.lit(cutoff), "purchase_date"),
        "weekday": F.weekday("purchase_date"),
    }
    history_df = counts_df.filter(F.col("purchase_date") < cutoff).withColumns(
        date_features
    )
    baselines_df = history_df.groupBy("category").agg(
        (
            F.sum(
                F.when(
                    F.col("age") <= _BASELINE_WINDOW_DAYS, F.col("purchases")
                ).otherwise(0)
            )
            / _BASELINE_WINDOW_DAYS
        ).alias("baseline")
    )
    weighted_df = history_df.withColumn(
        "weight", 1 / (1 + F.col("age") / _HALF_LIFE_DAYS)
    )
    forecast_dates = F.explode(
        F.sequence(F.lit(cutoff), F.lit(cutoff + timedelta(days=horizon_days - 1)))
    )
    return (
        baselines_df.withColumn("purchase_date", forecast_dates)
        .withColumn("weekday", F.weekday("purchase_date"))
        .join(_compute_global_weekday_factors(weighted_df), "weekday", "left")
        .join(
            _compute_category_weekday_factors(weighted_df),
            ["category", "weekday"],
            "left",
        )
        .join(counts_df, ["category", "purchase_date"], "left")
        .fillna({"shop_factor": 1.0, "category_factor": 1.0, "purchases": 0})
        .select(
            "category",
            F.col("purchase_date").alias("forecast_date"),
            F.col("purchases").alias("actual"),
            "baseline",
            (F.col("baseline") * F.col("shop_factor") * F.col("category_factor")).alias(
                "forecast"
            ),
        )
    )


def _compute_global_weekday_factors(history_df: DataFrame) -> DataFrame:
    """Compute each weekday's typical purchases across all categories as a multiple of the recent daily mean."""
    daily_totals_df = history_df.groupBy("age", "weekday", "weight").agg(
        F.sum("purchases").alias("purchases")
    )
    weighted_median = F.percentile("purchases", 0.5, F.ceil(1000 * F.col("weight")))
    medians_df = daily_totals_df.withColumn(
        "usual", weighted_median.over(Window.partitionBy("weekday"))
    )
    scale_expr = F.median(F.col("purchases") / F.col("usual")) / F.avg("purchases")
    scale = (
        medians_df.filter(F.col("age") <= _BASELINE_WINDOW_DAYS)
        .agg(scale_expr)
        .scalar()
    )
    return medians_df.select(
        "weekday", (F.col("usual") * scale).alias("shop_factor")
    ).distinct()


def _compute_category_weekday_factors(history_df: DataFrame) -> DataFrame:
    """Compute the smoothed ratio of purchases to those expected under global seasonality, per category and weekday."""
    category_weekday_df = history_df.groupBy("category", "weekday").agg(
        F.sum(F.col("purchases") * F.col("weight")).alias("purchases")
    )
    weekday_totals_df = category_weekday_df.groupBy("weekday").agg(
        F.sum("purchases").alias("on_weekday")
    )
    weekday_share = (
        F.col("on_weekday") / category_weekday_df.agg(F.sum("purchases")).scalar()
    )
    expected = F.sum("purchases").over(Window.partitionBy("category")) * weekday_share
    factor = (F.col("purchases") + _SEASONALITY_PRIOR_WEIGHT) / (
        expected + _SEASONALITY_PRIOR_WEIGHT
    )
    return category_weekday_df.join(weekday_totals_df, "weekday").select(
        "category", "weekday", factor.alias("category_factor")
    )
