"""Customer analytics: purchase frequency, cohort retention and recency-frequency-monetary (RFM) scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label
from tillhouse.functions.money import line_total, to_cents
from tillhouse.operators.ordering import sum_before, with_running_aggregates
from tillhouse.session import checkpointed


def monthly_purchase_frequency(purchases: DataFrame) -> DataFrame:
    """Return the number and share of customers by purchase count for each month."""
    histogram = (
        _aggregate_by_customer_month(purchases)
        .groupBy("month", F.col("purchases").alias("purchases_per_customer"))
        .agg(F.count("*").alias("customers"))
    )
    return histogram.select(
        month_label("month").alias("purchase_month"),
        "purchases_per_customer",
        "customers",
        (
            F.col("customers") / F.sum("customers").over(Window.partitionBy("month"))
        ).alias("customer_share"),
    )


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    activity = (
        _aggregate_by_customer_month(purchases)
        .withColumn("cohort", cohort)
        .groupBy(
            "cohort",
            F.months_between("month", "cohort").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return activity.select(
        month_label("cohort").alias("cohort_month"),
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        (F.col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def rfm_segments(rfm: DataFrame, levels: int = 5) -> DataFrame:
    """Score each customer from 1 to ``levels`` on recency, frequency and monetary value.

    Scores are based on the exact fraction of customers with a strictly worse value, so ties get the
    same score. Only distinct values are ranked, producing a small set of score thresholds that each
    customer is then compared against.
    """
    metrics = {
        "r_score": -F.col("recency"),
        "f_score": F.col("frequency"),
        "m_score": F.coalesce(to_cents("monetary"), F.lit(0.0)),
    }
    metric_cols = (
        metric.cast("double").alias(name) for name, metric in metrics.items()
    )
    customers = checkpointed(rfm.select("customer_id", *metric_cols))
    scores = dict.fromkeys(metrics, F.lit(1))
    for name, score, threshold in _compute_score_thresholds(
        customers.select(*metrics), levels
    ):
        scores[name] = F.when(F.col(name) >= threshold, score).otherwise(scores[name])
    return customers.withColumns(scores).withColumn(
        "segment", F.concat_ws("", *metrics)
    )


def _compute_score_thresholds(metrics: DataFrame, levels: int) -> list[Row]:
    """Return each column's minimum value per score, in ascending score order (at most ``levels`` per column)."""
    histogram = (
        metrics.unpivot([], metrics.columns, "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    ranked = with_running_aggregates(
        histogram, ["merit"], ["measure"], worse=sum_before("count")
    )
    score = F.floor(F.try_divide(F.col("worse") * levels, F.lit(metrics.count()))) + 1
    return sorted(ranked.groupBy("measure", score).agg(F.min("merit")).collect())


def _aggregate_by_customer_month(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy(
        "customer_id", F.trunc("purchase_date", "month").alias("month")
    ).agg(F.count("*").alias("purchases"), F.sum(line_total()).alias("revenue"))
