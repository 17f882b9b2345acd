"""Approximate aggregations and model predictions. Results have error bounds rather than exact expected values."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import clusters, demand, recommendations, repeat_purchase
from tillhouse.operators import sketches
from tillhouse.operators.cleaning import filter_valid_purchases
from tillhouse.operators.joins import with_category
from tillhouse.operators.reports import customer_rfm
from tillhouse.operators.sales_insights import daily_category_counts
from tillhouse.queries.workspace import (
    get_curated_purchases,
    get_curated_products,
    round_trip_report,
)
from tillhouse.sources.extract import TODAY, Extract

# Default cutoffs. The end of the extract's history is held out to evaluate predictions.
LAST_MONTH = date(2025, 2, 1)
LAST_TWO_MONTHS = datetime(2025, 1, 1, tzinfo=timezone.utc)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a buyer sketch per category and month, then estimate monthly and overall distinct buyers."""
    extract = Extract(spark, data_dir)
    purchases = with_category(
        filter_valid_purchases(extract.table("stage_purchases")),
        get_curated_products(extract),
    )
    return sketches.estimate_distinct_buyers(
        round_trip_report("buyer_sketches", sketches.buyer_sketches(purchases))
    )


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate purchase amount percentiles for each category."""
    extract = Extract(spark, data_dir)
    return sketches.estimate_spend_quantiles(
        with_category(get_curated_purchases(extract), get_curated_products(extract))
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products account for at least 0.5% of a month's purchases."""
    return sketches.estimate_best_sellers(
        Extract(spark, data_dir).table("stage_purchases")
    )


def customer_clusters(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Segment buyers into five clusters by recency, frequency and monetary value (RFM)."""
    extract = Extract(spark, data_dir)
    rfm = customer_rfm(
        get_curated_purchases(extract), get_curated_products(extract), today
    )
    return clusters.cluster_customers(
        rfm.select("customer_id", "recency", "frequency", "monetary")
    )


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_MONTH
) -> DataFrame:
    """Return each customer's purchase probability and actual outcome for the four weeks from ``cutoff``."""
    return repeat_purchase.predict_repeat_purchases(
        get_curated_purchases(Extract(spark, data_dir)), cutoff
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_TWO_MONTHS
) -> DataFrame:
    """Recommend ten products per customer, excluding those they had purchased by ``cutoff``."""
    return recommendations.recommend_products(
        Extract(spark, data_dir).table("stage_purchases"), cutoff
    )


def category_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_MONTH
) -> DataFrame:
    """Return forecast and actual daily purchases per category for the four weeks from ``cutoff``."""
    extract = Extract(spark, data_dir)
    return demand.forecast_category_demand(
        daily_category_counts(
            get_curated_purchases(extract), get_curated_products(extract)
        ),
        cutoff,
    )
