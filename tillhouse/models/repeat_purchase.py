"""Logistic regression model for the probability that a customer makes a repeat purchase."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import checkpointed

_FEATURES = (
    "recency",
    "tenure",
    "active_days",
    "active_days_in_quarter",
    "active_days_in_month",
)


def predict_repeat_purchases(
    purchases: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Score how likely each customer who bought before ``cutoff`` is to buy in the next ``horizon_days``.

    The model is trained on features from one horizon earlier, whose labels are known by the cutoff.
    Later purchases only populate ``bought_again``, the label for evaluating the scores.
    """
    horizon = timedelta(days=horizon_days)
    daily_counts = checkpointed(
        purchases.groupBy("customer_id", "purchase_date").agg(
            F.count("*").alias("purchases")
        )
    )
    score = _fit_model(
        checkpointed(
            _build_features_and_labels(daily_counts, cutoff - horizon, horizon)
        )
    )
    return _build_features_and_labels(daily_counts, cutoff, horizon).select(
        "customer_id", "frequency", "recency", "bought_again", score.alias("score")
    )


def _build_features_and_labels(
    daily_counts: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Compute each customer's features as of ``cutoff`` and label whether they bought within the horizon."""
    is_before_cutoff = F.col("purchase_date") < cutoff
    age_days = F.when(is_before_cutoff, F.datediff(F.lit(cutoff), "purchase_date"))
    return (
        daily_counts.filter(F.col("purchase_date") < cutoff + horizon)
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(is_before_cutoff, F.col("purchases"))).alias("frequency"),
            F.min(age_days).alias("recency"),
            F.max(age_days).alias("tenure"),
            F.count_if(is_before_cutoff).alias("active_days"),
            F.count_if(age_days <= 91).alias("active_days_in_quarter"),
            F.count_if(age_days <= 28).alias("active_days_in_month"),
            F.max(~is_before_cutoff).alias("bought_again"),
        )
        .filter(F.col("active_days") > 0)
    )


def _fit_model(examples: DataFrame) -> Column:
    """Fit the model and return its predicted probability as a column expression."""
    num_examples, num_positive = examples.agg(
        F.count("*"), F.count_if("bought_again")
    ).first()
    if num_positive in (0, num_examples):
        return F.lit((num_positive + 1) / (num_examples + 2))
    feature_cols = [F.log1p(name) for name in _FEATURES]
    features = array_to_vector(F.array(*feature_cols))
    training = examples.select(
        features.alias("features"), F.col("bought_again").cast("double")
    )
    model = LogisticRegression(labelCol="bought_again", regParam=0.01, maxIter=50).fit(
        training
    )
    # Round to remove floating-point noise caused by task completion order.
    weights = model.coefficients.toArray().round(6).tolist()
    log_odds = sum(
        (x * weight for x, weight in zip(feature_cols, weights)),
        F.lit(round(model.intercept, 6)),
    )
    return 1 / (1 + F.exp(-log_odds))
