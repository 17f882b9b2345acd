"""Test sketches against exact results and evaluate models on held-out purchases."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    connect_duckdb,
    extract_dir,
    collect_sorted_rows,
    table,
)
from tillhouse import schemas
from tillhouse.models.clusters import cluster_customers
from tillhouse.models.demand import forecast_category_demand
from tillhouse.models.recommendations import recommend_products
from tillhouse.models.repeat_purchase import predict_repeat_purchases
from tillhouse.operators import sketches
from tillhouse.operators.cleaning import clean_purchases
from tillhouse.operators.sales_insights import daily_category_counts
from tillhouse.queries import estimates
from tillhouse.queries.common_sql import CATEGORISED_CTE
from tillhouse.queries.sales_sql import CUSTOMER_RFM
from tillhouse.queries.workspace import get_curated_purchases, get_curated_products
from tillhouse.sources.extract import Extract


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def data_dir(request):
    return extract_dir(request.param)


def run_exact_query(data_dir, select_sql):
    return (
        connect_duckdb(data_dir).sql(f"WITH {CATEGORISED_CTE} {select_sql}").fetchall()
    )


def roc_auc(scores, labels):
    negatives = np.sort(scores[~labels])
    doubled_ranks = np.searchsorted(
        negatives, scores[labels], "left"
    ) + np.searchsorted(negatives, scores[labels], "right")
    return doubled_ranks.mean() / 2 / len(negatives)


def squared_distances_to_centroids(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_approx_distinct_buyers_within_five_percent(spark, data_dir):
    exact_rows = run_exact_query(
        data_dir,
        """SELECT category, coalesce(purchase_month, 'all'), count(DISTINCT customer_id)
           FROM categorised GROUP BY category, ROLLUP (purchase_month)""",
    )
    for estimated, exact in zip(
        collect_sorted_rows(estimates.approx_distinct_buyers(spark, data_dir)),
        sorted(exact_rows),
        strict=True,
    ):
        assert estimated[:2] == exact[:2]
        assert abs(estimated[2] - exact[2]) <= max(2, 0.05 * exact[2])


def test_approx_quantile_rank_error_within_half_percent(spark, data_dir):
    amounts = dict(
        run_exact_query(
            data_dir,
            "SELECT category, list(paid ORDER BY paid) FROM categorised WHERE paid NOTNULL GROUP BY 1",
        )
    )
    quantiles = collect_sorted_rows(estimates.approx_spend_quantiles(spark, data_dir))
    assert [row[:2] for row in quantiles] == [
        (category, p) for category in sorted(amounts) for p in (25, 50, 75, 90, 99)
    ]
    for category, percentile, count, amount in quantiles:
        min_rank = bisect_left(amounts[category], amount) + 1
        max_rank = bisect_right(amounts[category], amount)
        tolerance = 0.005 * count + 1
        assert count == len(amounts[category]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def assert_best_sellers_within_bounds(best_sellers_df, purchases_df):
    valid_df = purchases_df.dropna(subset=["product_id", "purchased_at"])
    exact_counts = Counter(
        collect_sorted_rows(
            valid_df.select(F.date_format("purchased_at", "yyyy-MM"), "product_id")
        )
    )
    monthly_totals = Counter(month for month, _ in exact_counts.elements())
    best_sellers = collect_sorted_rows(best_sellers_df)
    assert {row[:2] for row in best_sellers} >= {
        key
        for key, count in exact_counts.items()
        if count >= 0.005 * monthly_totals[key[0]]
    }
    for month, product, estimate, total in best_sellers:
        assert total == monthly_totals[month]
        assert exact_counts[month, product] >= 0.004 * total
        assert abs(estimate - exact_counts[month, product]) <= 0.001 * total


def test_approx_best_sellers_within_bounds_on_extract(spark, awkward_extract):
    purchases_df = Extract(spark, awkward_extract).table("stage_purchases")
    assert_best_sellers_within_bounds(
        estimates.approx_best_sellers(spark, awkward_extract), purchases_df
    )


def test_approx_best_sellers_within_bounds_when_cardinality_exceeds_sketch_size(spark):
    product_id = (
        F.when(F.col("id") % 3 == 0, F.floor(F.sqrt("id") / 5))
        .otherwise(-F.col("id"))
        .cast("string")
    )
    purchases_df = spark.range(200_000).select(
        product_id.alias("product_id"), F.lit(at("10:00")).alias("purchased_at")
    )
    assert_best_sellers_within_bounds(
        sketches.estimate_best_sellers(purchases_df), purchases_df
    )


def test_clustering_cost_is_close_to_best_kmeans_restart(spark, data_dir):
    clustered_df = estimates.customer_clusters(spark, data_dir)
    assert_matches_sql(
        clustered_df.drop("cluster"),
        f"SELECT customer_id, recency, frequency, monetary FROM ({CUSTOMER_RFM})",
        data_dir,
    )
    customers_pdf = clustered_df.toPandas()
    log_features = np.log1p(
        customers_pdf[["recency", "frequency", "monetary"]]
        .fillna(0)
        .clip(lower=0)
        .to_numpy(float)
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    labels = customers_pdf["cluster"].to_numpy()
    rng, costs = np.random.default_rng(0), []
    for _ in range(15):
        distances = ((points[:, None] - rng.choice(points, 5, replace=False)) ** 2).sum(
            axis=2
        )
        for _ in range(60):
            distances = squared_distances_to_centroids(points, distances.argmin(axis=1))
        costs.append(distances.min(axis=1).sum())
    distances = squared_distances_to_centroids(points, labels)
    assert set(labels) == {0, 1, 2, 3, 4}
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[np.arange(len(labels)), labels].sum() <= 1.15 * min(costs)


def test_repeat_purchase_scores_meet_baseline_auc_and_match_observed_rate(
    spark, data_dir
):
    scored_df = estimates.repeat_purchase_scores(spark, data_dir)
    expected_sql = f"""
        WITH {CATEGORISED_CTE}
        SELECT customer_id, count(*) FILTER (purchase_month < '2025-02') AS frequency,
               (DATE '2025-02-01' - max(purchase_date) FILTER (purchase_month < '2025-02'))::INTEGER AS recency,
               bool_or(purchase_month = '2025-02') AS bought_again
        FROM purchases GROUP BY 1 HAVING frequency > 0
    """
    assert_matches_sql(scored_df.drop("score"), expected_sql, data_dir)
    scores, recency, labels = map(
        np.array,
        zip(*collect_sorted_rows(scored_df, "score", "recency", "bought_again")),
    )
    assert roc_auc(scores, labels) >= roc_auc(-recency, labels)
    assert abs(scores.mean() - labels.mean()) <= 0.1


def test_recommendations_outperform_popularity_baseline(spark, data_dir):
    history_sql = "SELECT customer_id, list(product_id) FROM purchases WHERE purchase_month < '2025' GROUP BY 1"
    products_by_customer = {
        customer: set(products)
        for customer, products in run_exact_query(data_dir, history_sql)
    }
    holdout_pairs = set(
        run_exact_query(
            data_dir,
            "SELECT customer_id, product_id FROM purchases WHERE purchase_month >= '2025'",
        )
    )
    buyer_counts = Counter(
        product for products in products_by_customer.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_pairs = {
        (customer, product)
        for customer, products in products_by_customer.items()
        for product in islice(
            (product for product in popular_products if product not in products), 10
        )
    }
    recommendations = collect_sorted_rows(
        estimates.product_recommendations(spark, data_dir)
    )
    recommended_pairs = {
        (customer, product) for customer, _, product, _ in recommendations
    }
    assert [row[:2] for row in recommendations] == [
        (customer, rank)
        for customer in sorted(products_by_customer)
        for rank in range(1, 11)
    ]
    assert len(recommended_pairs) == len(recommendations)
    assert all(
        product in buyer_counts and product not in products_by_customer[customer]
        for customer, product in recommended_pairs
    )
    assert all(
        a[3] >= b[3]
        for a, b in zip(recommendations, recommendations[1:])
        if a[0] == b[0]
    )
    assert len(recommended_pairs & holdout_pairs) > len(baseline_pairs & holdout_pairs)


def test_forecast_outperforms_trailing_mean(spark, data_dir):
    forecast_df = estimates.category_demand_forecast(spark, data_dir)
    expected_sql = f"""
        WITH {CATEGORISED_CTE}
        SELECT category, DATE '2025-02-01' + step::INTEGER AS forecast_date,
               count(*) FILTER (purchase_date = DATE '2025-02-01' + step::INTEGER) AS actual,
               count(*) FILTER (purchase_date BETWEEN '2025-01-04' AND '2025-01-31') / 28 AS baseline
        FROM categorised, range(28) steps(step) GROUP BY 1, 2 HAVING min(purchase_month) < '2025-02'
    """
    assert_matches_sql(forecast_df.drop("forecast"), expected_sql, data_dir)
    actual, baseline, predicted = map(
        np.array,
        zip(*collect_sorted_rows(forecast_df, "actual", "baseline", "forecast")),
    )
    max_error_ratio = 0.9 if actual.sum() >= 10_000 else 1.0
    assert (
        np.abs(predicted - actual).sum()
        <= max_error_ratio * np.abs(baseline - actual).sum()
    )


@pytest.mark.parametrize("cutoff", [date(2024, 7, 1), date(2024, 10, 1)])
def test_forecast_outperforms_trailing_mean_at_earlier_cutoffs(spark, data_dir, cutoff):
    extract = Extract(spark, data_dir)
    forecast_df = forecast_category_demand(
        daily_category_counts(
            get_curated_purchases(extract), get_curated_products(extract)
        ),
        cutoff,
    )
    actual, baseline, predicted = map(
        np.array,
        zip(*collect_sorted_rows(forecast_df, "actual", "baseline", "forecast")),
    )
    max_error_ratio = 0.9 if actual.sum() >= 10_000 else 1.0
    assert (
        np.abs(predicted - actual).sum()
        <= max_error_ratio * np.abs(baseline - actual).sum()
    )


def test_forecast_learns_weekly_seasonality_from_oldest_history(spark):
    days_df = spark.range(400).selectExpr(
        "'Toys' AS category",
        "date_add(date'2024-01-01', int(id)) AS purchase_date",
        "id",
    )
    monday_peaks_df = days_df.withColumn(
        "purchases", F.expr("if(id < 100 AND id % 7 = 0, 90L, 10L)")
    )
    counts_df = monday_peaks_df.union(
        days_df.withColumns({"category": F.lit("Books"), "purchases": F.lit(10)})
    ).drop("id")
    forecast_df = forecast_category_demand(counts_df, date(2025, 2, 4)).where(
        "category = 'Toys'"
    )
    assert (
        max(collect_sorted_rows(forecast_df, "forecast", "forecast_date"))[1].weekday()
        == 0
    )


def test_models_are_independent_of_post_cutoff_data_and_partitioning(spark):
    extract = Extract(spark, extract_dir("sf0.01"))
    cutoff = at("2025-01-01T00:00")

    def build_forecast(df):
        return forecast_category_demand(
            daily_category_counts(df, get_curated_products(extract)), cutoff.date()
        )

    models = [
        lambda df: predict_repeat_purchases(df, cutoff.date()).drop("bought_again"),
        lambda df: recommend_products(df, cutoff),
        lambda df: build_forecast(df).drop("actual"),
    ]
    pre_cutoff_df = (
        get_curated_purchases(extract)
        .where(F.col("purchased_at") < cutoff)
        .repartition(5)
    )
    for model in models:
        assert_same_rows(
            collect_sorted_rows(model(pre_cutoff_df)),
            collect_sorted_rows(model(get_curated_purchases(extract))),
        )
    clustered_df = estimates.customer_clusters(spark, extract.folder)
    assert collect_sorted_rows(
        cluster_customers(clustered_df.drop("cluster").repartition(5))
    ) == collect_sorted_rows(clustered_df)


def test_models_handle_minimal_input(spark):
    purchase_pairs = [(1, "a"), (1, "b"), (1, "b"), (2, "a"), (None, "c"), (3, None)]
    rows = [
        {"customer_id": customer, "product_id": product}
        for customer, product in purchase_pairs
    ]
    purchases_df = clean_purchases(
        table(spark, schemas.PURCHASE, rows, purchased_at=at("10:00"))
    )
    assert collect_sorted_rows(
        recommend_products(purchases_df, at("11:00")), "customer_id", "product_id"
    ) == [(2, "b")]
    assert collect_sorted_rows(
        predict_repeat_purchases(purchases_df, date(2025, 3, 2)), "score"
    ) == [(0.5,), (0.5,)]
    inactive_forecast_df = forecast_category_demand(
        daily_category_counts(purchases_df, table(spark, schemas.PRODUCT, [])),
        date(2026, 1, 1),
    )
    assert (
        collect_sorted_rows(inactive_forecast_df, "category", "forecast")
        == [("Unknown", 0.0)] * 28
    )
    equivalent_rfm_df = spark.createDataFrame(
        [(-1, 1, None), (0, 1, -5.0)], "recency int, frequency long, monetary double"
    )
    assert collect_sorted_rows(cluster_customers(equivalent_rfm_df), "cluster") == [
        (0,),
        (0,),
    ]
