"""Test session helpers and the physical plan properties that matter on a large cluster."""

import re
from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, extract_dir, collect_sorted_rows
from tillhouse.operators import arrival_order, skew
from tillhouse.operators.cleaning import clean_products, with_purchase_date
from tillhouse.operators.inventory import allocate_stock
from tillhouse.operators.joins import not_stored, with_category
from tillhouse.operators.windows import (
    WindowConfig,
    sliding_category_sales,
    watermarked_category_sales,
)
from tillhouse.queries import dashboard, operations, sales
from tillhouse.session import (
    checkpointed,
    run_concurrently,
    new_scratch_path,
    with_settings,
)
from tillhouse.sources.extract import Extract
from tillhouse.sources.files import list_files
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import date_filter
from tillhouse.streaming.customers import CustomerRfm


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_skewed_partition_is_split_when_broadcast_is_disabled(spark):
    snapshots_df = Extract(spark, extract_dir("sf0.01")).table("product_snapshots")
    purchases_df = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "id", "string(if(id % 2 = 0, 1, id)) AS product_id"
    )
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
    }
    with with_settings(spark, large_table_conf):
        joined_df = with_category(purchases_df, clean_products(snapshots_df))
        partition_stats = collect_sorted_rows(
            joined_df.groupBy(F.spark_partition_id()).agg(
                F.count("*"), F.max("category"), F.max("id")
            )
        )
    assert max(row[1] for row in partition_stats) < 60_000


def test_customer_rfm_batch_pushes_down_history_filter_and_splits_hot_key(
    spark, tmp_path
):
    extract = Extract(spark, extract_dir("sf0.001"))
    products_df = spark.range(30_000).select(
        F.col("id").cast("string").alias("product_id")
    )
    job = CustomerRfm(
        extract.purchase_topic(),
        with_purchase_date(extract.table("stage_purchases")),
        products_df,
        str(tmp_path),
    )
    batch_df = spark.range(30_000).selectExpr(
        "id AS customer_id",
        "string(if(id % 3 = 0, 0, id)) AS product_id",
        "timestamp'2025-03-01' AS purchased_at",
    )
    stateful_streaming_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with with_settings(spark, stateful_streaming_conf):
        countable_df = job.countable(batch_df)
        assert re.search(
            r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(purchased_at",
            get_executed_plan(countable_df),
        )
        assert (
            max(
                count
                for _, count in collect_sorted_rows(
                    countable_df.groupBy(F.spark_partition_id()).count()
                )
            )
            < 6000
        )


def test_orders_within_stock_bypass_python_udf(spark):
    def assert_batches_empty(batches, queue):
        assert not any(len(batch) for batch in batches)
        yield from ()

    orders_df = spark.range(100).selectExpr(
        "id AS seq",
        "string(id % 5) AS product_id",
        "30 AS stock",
        "2 AS quantity",
        "true AS takes_stock",
    )
    with patch.object(arrival_order, "serve_orders", assert_batches_empty):
        assert allocate_stock(orders_df).filter("stock_after >= 0").count() == 75


def test_scan_uses_predicate_pushdown_and_column_pruning(spark):
    recent_activity_plan = get_executed_plan(
        dashboard.recent_activity(spark, extract_dir("sf0.001"))
    )
    assert re.search(
        r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(window_start", recent_activity_plan
    )
    daily_stats_plan = get_executed_plan(
        sales.daily_purchase_stats(spark, extract_dir("sf0.001"))
    )
    assert (
        "ReadSchema: struct<quantity:int,price_at_time:double,purchased_at:timestamp>"
        in daily_stats_plan
    )


def test_date_filter_prunes_partitions(spark, tmp_path):
    purchases_df = Lake(spark, str(tmp_path)).curated("purchases").read()
    plan = get_executed_plan(
        purchases_df.filter(date_filter("purchase_date", {"2025-03-01", "2025-03-02"}))
    )
    assert re.search(r"PartitionFilters: \[purchase_date#\d+ IN", plan)


def test_page_limit_is_applied_before_shuffle(spark):
    plan = get_executed_plan(operations.list_purchases(spark, extract_dir("sf0.001")))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_file_listing_is_not_broadcast(spark, tmp_path):
    keys_df = spark.range(10**9).select(F.col("id").cast("string").alias("file_key"))
    assert "Broadcast" not in get_executed_plan(
        keys_df.join(list_files(spark, str(tmp_path)), "file_key", "left")
    )


def test_broadcast_row_limit_overrides_small_size_estimate(spark):
    incoming_df, stored_df = (
        spark.range(start, 60).selectExpr("id", "nullif(id % 2, 0) AS odd")
        for start in (0, 3)
    )
    assert "Broadcast" in get_executed_plan(not_stored(incoming_df, stored_df))
    assert collect_sorted_rows(not_stored(incoming_df, stored_df)) == [
        (0, None),
        (1, 1),
        (2, None),
    ]
    with patch.object(skew, "MAX_BROADCAST_KEYS", 50):
        assert "Broadcast" not in get_executed_plan(not_stored(incoming_df, stored_df))
        assert "Broadcast" not in get_executed_plan(
            skew.skew_join(
                stored_df, skew.hint_join_by_row_count(incoming_df), "id", "left_anti"
            )
        )
        assert collect_sorted_rows(not_stored(incoming_df, stored_df)) == [
            (0, None),
            (1, 1),
            (2, None),
        ]


def test_pane_aggregation_matches_direct_windows_when_slide_does_not_divide_size(
    spark, awkward_extract
):
    staged_df = Extract(spark, awkward_extract).table("stage_purchases")
    purchases_df = staged_df.filter("quantity < 1000").withColumn(
        "product_category", F.lit("all")
    )
    window_config = WindowConfig(
        size=timedelta(minutes=50), slide=timedelta(minutes=15)
    )
    expected_df = watermarked_category_sales(purchases_df, window_config, weighted=True)
    assert_same_rows(
        collect_sorted_rows(
            sliding_category_sales(purchases_df, window_config, weighted=True)
        ),
        collect_sorted_rows(expected_df),
    )


def test_scratch_paths_and_checkpoints_use_shared_directory(spark):
    assert checkpointed(spark.range(3)).count() == 3
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert shared_dir in spark.sparkContext.getCheckpointDir()
    first_path = new_scratch_path(spark, "job")
    second_path = new_scratch_path(spark, "job")
    assert first_path.startswith(shared_dir) and first_path != second_path


def test_run_concurrently_raises_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
