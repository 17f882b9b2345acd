"""Data lake batch jobs, each run against a newly created lake."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label
from tillhouse.functions.money import line_total
from tillhouse.operators import audits
from tillhouse.operators.cleaning import clean_products, get_latest_snapshot
from tillhouse.plans import curation, landing, maintenance, reporting, scheduled
from tillhouse.queries.workspace import (
    create_lake,
    create_operational_tables,
    create_store,
)
from tillhouse.schemas import (
    CUSTOMER_SNAPSHOT,
    DATASETS,
    DATE,
    INT,
    PRODUCT,
    STRING,
    schema,
)
from tillhouse.session import run_concurrently, new_scratch_path
from tillhouse.sources.extract import EXTRACTED_AT, TABLES, TODAY, Extract
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import FolderTable

NIGHTLY_RUN = EXTRACTED_AT + timedelta(hours=2)


def daily_etl_job(
    spark: SparkSession, data_dir: str, run_time: datetime = NIGHTLY_RUN
) -> DataFrame:
    """Run the daily ETL on a lake seeded with staged purchases. Return the daily report with ``fact_rows`` per day."""
    extract = Extract(spark, data_dir)
    lake = create_lake(extract, "purchases")
    sources = scheduled.Sources(
        extract.table("db_customers"),
        extract.table("product_snapshots"),
        extract.purchase_topic(),
    )
    scheduled.run_daily(lake, sources, run_time)
    fact_counts = (
        lake.facts()
        .read()
        .groupBy(F.col("purchase_date").alias("day"))
        .agg(F.count("*").alias("fact_rows"))
    )
    report = lake.reports.read("latest_daily_purchase_stats")
    return report.join(
        fact_counts, F.col("purchase_date").eqNullSafe(F.col("day")), "left"
    ).drop("day")


def requests_to_reports_job(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = NIGHTLY_RUN + timedelta(days=1),
    table_format: str = "parquet",
) -> DataFrame:
    """Process the day's orders and uploads end to end into reports. Return control totals for the output tables."""
    extract = Extract(spark, data_dir)
    lake = Lake(spark, new_scratch_path(spark, "lake"), table_format=table_format)
    inputs = map(
        extract.table, ("purchase_requests", "api_requests", "product_snapshots")
    )
    scheduled.run_requests_to_reports(
        create_operational_tables(extract), lake, *inputs, run_time
    )
    aggregation_specs = {
        "products": (F.col("category"), F.col("price")),
        "customers": (month_label("created_at"), F.lit(None).cast("double")),
        "purchases": (F.date_format("purchased_at", "yyyy-MM-dd"), line_total()),
    }
    totals = lake.reports.read("category_sales").select(
        F.lit("category_sales"), "category", "total_sales", "total_revenue"
    )
    for name, (bucket, amount) in aggregation_specs.items():
        totals = totals.union(
            lake.curated(name)
            .read()
            .groupBy(F.lit(name), bucket)
            .agg(F.count("*"), F.sum(amount))
        )
    return totals.toDF("table_name", "bucket", "row_count", "amount")


def initial_load_job(
    spark: SparkSession, data_dir: str, run_time: datetime = NIGHTLY_RUN
) -> DataFrame:
    """Load an empty lake from the latest product snapshot, customers and purchase topic. Return category sales."""
    extract = Extract(spark, data_dir)
    lake = create_lake(extract)
    latest_snapshot = get_latest_snapshot(extract.table("product_snapshots"))
    sources = scheduled.Sources(
        extract.table("db_customers"), latest_snapshot, extract.purchase_topic()
    )
    scheduled.run_initial_load(lake, sources, run_time)
    return lake.reports.read("category_sales").select(
        "category", "total_sales", "total_revenue"
    )


def daily_curation_job(
    spark: SparkSession, data_dir: str, run_date: date = TODAY
) -> DataFrame:
    """Run the nightly curation job and return the row count and control total for each output table."""
    lake = create_lake(Extract(spark, data_dir), *DATASETS)
    curation.run_curation(lake, run_date)
    amount_columns = {
        "products": F.col("price"),
        "customers": F.lit(None).cast("double"),
        "purchases": F.col("price_at_time"),
        "category_sales": F.col("total_revenue"),
        "customer_rfm": F.col("monetary"),
        "top_products": F.col("revenue"),
    }
    totals = (
        (
            lake.curated(name).read() if name in DATASETS else lake.reports.read(name)
        ).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.sum(amount).alias("amount"),
        )
        for name, amount in amount_columns.items()
    )
    return reduce(DataFrame.union, totals)


def daily_reports_job(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = (TODAY - timedelta(days=1), TODAY, TODAY),
) -> DataFrame:
    """Run the report job for each date in order. A repeated date simulates a retry.

    Return control totals by table and run date for the data stored after the final run.
    """
    lake = create_lake(Extract(spark, data_dir), *DATASETS)
    for run_date in run_dates:
        reporting.run_reports(lake, run_date)
    output_dfs = [
        lake.facts()
        .read()
        .select(F.lit("purchase_product_facts"), "run_date", F.lit(1), line_total())
    ]
    output_dfs += [
        lake.reports.read(name).select(
            F.lit(name), "run_date", "total_purchases", "total_revenue"
        )
        for name in reporting.STATISTICS
    ]
    return (
        reduce(DataFrame.union, output_dfs)
        .toDF("table_name", "run_date", "purchases", "revenue")
        .groupBy("table_name", "run_date")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("purchases").alias("purchases"),
            F.sum("revenue").alias("revenue"),
        )
    )


def snapshot_customers(
    spark: SparkSession,
    data_dir: str,
    export_times: Sequence[datetime] = (
        NIGHTLY_RUN - timedelta(days=8),
        NIGHTLY_RUN - timedelta(days=1),
        NIGHTLY_RUN,
    ),
) -> DataFrame:
    """Snapshot customers at each export time. Return the RAW table, which retains the last snapshot per month."""
    extract = Extract(spark, data_dir)
    raw_table = create_lake(extract).raw("customers")
    for export_time in export_times:
        landing.snapshot_customers(
            extract.table("db_customers"), raw_table, export_time
        )
    snapshots = raw_table.read().withColumnsRenamed(
        {"year": "export_year", "month": "export_month"}
    )
    return snapshots.select("export_year", "export_month", *CUSTOMER_SNAPSHOT.names)


def land_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all product snapshots into RAW and return the row count, product count and total stock for each."""
    extract = Extract(spark, data_dir)
    raw_table = create_lake(extract).raw("products")
    landing.land_products(extract.table("product_snapshots"), raw_table)
    by_snapshot = raw_table.read().groupBy("snapshot_name")
    return by_snapshot.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.sum("stock_quantity").alias("stock_total"),
    )


def curate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate products, write them partitioned by category and return the table."""
    extract = Extract(spark, data_dir)
    table = create_lake(extract).curated("products")
    curation.curate_products(extract.table("product_snapshots"), table)
    return table.read().select(*PRODUCT.names)


def curate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate customers by email, write them partitioned by sign-up month and return the table."""
    extract = Extract(spark, data_dir)
    table = create_lake(extract).curated("customers")
    curation.curate_customers(extract.table("customer_snapshots"), table)
    return table.read()


def curate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid purchases, write them partitioned by date and return the table."""
    extract = Extract(spark, data_dir)
    table = create_lake(extract).curated("purchases")
    curation.curate_purchases(extract.table("stage_purchases"), table)
    return table.read()


def merge_new_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the purchase history, merge in the topic's new, late and cancelled purchases, and return the table."""
    extract = Extract(spark, data_dir)
    table = create_lake(extract).curated("purchases")
    curation.curate_purchases(extract.table("stage_purchases"), table)
    curation.merge_new_purchases(extract.table("purchase_messages"), table)
    return table.read()


def purchase_product_facts(
    spark: SparkSession, data_dir: str, run_date: date = TODAY
) -> DataFrame:
    """Rebuild the fact table and return it."""
    lake = create_lake(Extract(spark, data_dir), "purchases", "products")
    reporting.rebuild_facts(lake, run_date)
    return lake.facts().read().drop("run_date")


def overwrite_product_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the older product snapshots, then overwrite only the category partitions present in the latest one.

    Return the table, where ``load_number`` identifies which of the two loads wrote each row.
    """
    snapshots = Extract(spark, data_dir).table("product_snapshots")
    latest_snapshot = get_latest_snapshot(snapshots)
    older_snapshots = snapshots.join(
        latest_snapshot.select("snapshot_ts").distinct(), "snapshot_ts", "left_anti"
    )
    table_schema = schema(PRODUCT, load_number=INT, category_key=STRING)
    table = FolderTable(
        spark, new_scratch_path(spark, "products"), table_schema, ("category_key",)
    )
    for load_number, batch_df in enumerate((older_snapshots, latest_snapshot), start=1):
        curation.store_by_category(
            clean_products(batch_df).withColumn("load_number", F.lit(load_number)),
            table,
        )
    return table.read().select(
        "category",
        "product_id",
        "product_name",
        "price",
        "stock_quantity",
        "load_number",
    )


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the purchase history, window log and product snapshots partitioned by time, and return table statistics."""
    extract = Extract(spark, data_dir)
    partition_exprs = {
        "stage_purchases": F.trunc("purchased_at", "month"),
        "window_rows": F.to_date("window_start"),
        "product_snapshots": F.to_date("snapshot_ts"),
    }
    root = new_scratch_path(spark, "tables")

    def round_trip_table(name: str) -> DataFrame:
        table = FolderTable(
            spark, f"{root}/{name}", schema(TABLES[name], period=DATE), ("period",)
        )
        table.replace(extract.table(name).withColumn("period", partition_exprs[name]))
        return table.read()

    table_dfs = run_concurrently(
        spark, *(partial(round_trip_table, name) for name in partition_exprs)
    )
    return audits.table_stats(dict(zip(partition_exprs, table_dfs)))


def erase_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted customers from the snapshots and purchase history. Return an audit record per customer."""
    extract = Extract(spark, data_dir)
    return maintenance.erase_deleted_customers(
        extract.table("customer_snapshots"),
        extract.table("db_customers"),
        extract.table("stage_purchases"),
        create_store(spark),
    )
