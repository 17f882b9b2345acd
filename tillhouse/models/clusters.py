"""Customer segmentation with k-means on recency, frequency and monetary (RFM) features."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import to_cents
from tillhouse.session import checkpointed, run_concurrently

_RFM_COLUMNS = ("recency", "frequency", "monetary")
_POINTS_PER_TASK = 500_000


def cluster_customers(rfm_df: DataFrame, k: int = 5, n_init: int = 4) -> DataFrame:
    """Assign each customer a ``cluster`` from 0 to ``k - 1``, numbered in ascending order of spend.

    The RFM features are log-transformed and standardised. k-means runs ``n_init`` times with different seeds
    on the distinct points, weighted by customer count, and the model with the lowest training cost is used.
    """
    customers_df = checkpointed(rfm_df)
    features = _standardise_features(customers_df)
    centroids = _fit_centroids(
        _build_weighted_points(customers_df, features), k, n_init
    )
    distances = [
        F.struct(
            sum((x - c) * (x - c) for x, c in zip(features, centroid)).alias(
                "distance"
            ),
            F.lit(label).alias("label"),
        )
        for label, centroid in enumerate(centroids)
    ]
    return customers_df.withColumn("cluster", F.array_min(F.array(*distances))["label"])


def _standardise_features(customers_df: DataFrame) -> list[Column]:
    log_features = [
        F.log1p(F.greatest(to_cents(name), F.lit(0))) for name in _RFM_COLUMNS
    ]
    stats = customers_df.agg(
        *(
            F.struct(F.round(F.avg(x), 9), F.round(F.stddev_pop(x), 9))
            for x in log_features
        )
    ).first()
    return [
        (x - mean) / stddev if stddev else F.lit(0.0)
        for x, (mean, stddev) in zip(log_features, stats)
    ]


def _build_weighted_points(
    customers_df: DataFrame, features: list[Column]
) -> DataFrame:
    points_df = customers_df.groupBy(F.array(*features).alias("point")).agg(
        F.count("*").alias("weight")
    )
    # k-means initialisation samples by row position, so partition and sort by point to make it reproducible.
    partitioned_df = points_df.repartition(
        customers_df.count() // _POINTS_PER_TASK + 2, "point"
    ).sortWithinPartitions("point")
    return checkpointed(
        partitioned_df.select(array_to_vector("point").alias("features"), "weight")
    )


def _fit_centroids(points_df: DataFrame, k: int, n_init: int) -> list[list[float]]:
    centroids = [row.features.toArray() for row in points_df.take(k + 1)] or [
        np.zeros(len(_RFM_COLUMNS))
    ]
    if len(centroids) > k:
        estimators = [
            KMeans(k=k, seed=seed, weightCol="weight", maxIter=60, tol=0.005)
            for seed in range(n_init)
        ]
        models = run_concurrently(
            points_df.sparkSession,
            *(partial(estimator.fit, points_df) for estimator in estimators),
        )
        centroids = min(
            models, key=lambda model: round(model.summary.trainingCost, 3)
        ).clusterCenters()
    return sorted(
        (centroid.round(6).tolist() for centroid in centroids),
        key=lambda centroid: centroid[::-1],
    )
