"""Sales window queries and the rollups and monitoring metrics derived from them."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators import rollups, windows
from tillhouse.operators.joins import with_category
from tillhouse.plans import dashboard, maintenance
from tillhouse.queries.workspace import create_lake, create_store, get_curated_products
from tillhouse.schemas import (
    DATE,
    DATED_WINDOW,
    LONG,
    STRING,
    WINDOW,
    WINDOW_VERSION,
    schema,
)
from tillhouse.session import checkpointed, run_concurrently, new_scratch_path
from tillhouse.sources.extract import EXTRACTED_AT, Extract
from tillhouse.sources.tables import FolderTable
from tillhouse.streaming.rollups import RollupRefresh

logger = logging.getLogger(__name__)

# The extract time, then two later times by which some rows have exceeded the 90-day and 365-day retention periods.
_EXPIRY_CLOCKS = (EXTRACTED_AT, datetime(2025, 6, 5, 12), datetime(2026, 2, 15))


def sliding_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one-hour sliding sales windows per category over the full purchase history."""
    extract = Extract(spark, data_dir)
    purchases = with_category(
        extract.table("stage_purchases"), get_curated_products(extract)
    )
    return windows.sliding_category_sales(
        purchases.withColumnRenamed("category", "product_category")
    )


def latest_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the window log to the latest version of each window, write it partitioned by date and return it."""
    compacted = windows.compact_window_log(
        Extract(spark, data_dir).table("window_rows")
    )
    table_schema = schema(WINDOW_VERSION, versions=LONG, window_date=DATE)
    table = FolderTable(
        spark, new_scratch_path(spark, "windows"), table_schema, ("window_date",)
    )
    table.replace(windows.with_window_date(compacted))
    return table.read().drop("window_date")


def apply_retention(
    spark: SparkSession, data_dir: str, now: datetime = EXTRACTED_AT
) -> DataFrame:
    """Write the date-partitioned window log and its rollups, apply retention and return the remaining windows."""
    extract = Extract(spark, data_dir)
    lake = create_lake(extract)
    table = lake.catalog_table("window_rows", DATED_WINDOW, "window_date")

    def load_and_expire_windows() -> None:
        table.append(windows.with_window_date(extract.table("window_rows")))
        maintenance.apply_retention(
            table, "window_end", dashboard.WINDOW_RETENTION_DAYS, now
        )

    def load_and_expire_rollups() -> None:
        dashboard.reload_rollups(
            lake.reports,
            rollups.hourly_measures(_load_window_measures(spark, data_dir)),
        )
        dashboard.expire_rollups(lake.reports, now)

    run_concurrently(spark, load_and_expire_windows, load_and_expire_rollups)
    return table.read()


def expire_rollups(
    spark: SparkSession, data_dir: str, clocks: Sequence[datetime] = _EXPIRY_CLOCKS
) -> DataFrame:
    """Write the four rollups and return the rows remaining after applying retention at each time in ``clocks``."""
    store, snapshots = create_store(spark), []
    dashboard.reload_rollups(
        store, rollups.hourly_measures(_load_window_measures(spark, data_dir))
    )
    for now in clocks:
        dashboard.expire_rollups(store, now)
        snapshots.append(
            checkpointed(
                dashboard.read_combined_rollups(store).select(
                    timestamp_literal(now).alias("as_of"), "*"
                )
            )
        )
    return reduce(DataFrame.union, snapshots)


def load_windows_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the window log into a strictly typed table. Return each row with its destination and rejection reason."""
    window_log = Extract(spark, data_dir).table("window_rows")
    root = new_scratch_path(spark, "windows")
    table = FolderTable(spark, f"{root}/table", WINDOW)
    quarantine = FolderTable(spark, f"{root}/quarantine", schema(WINDOW, reason=STRING))
    inserted_count = maintenance.write_with_quarantine(
        window_log, windows.window_rejection_reason(), table.append, quarantine.append
    )
    logger.info("Inserted %d window rows", inserted_count)
    valid_df = table.read().withColumn("destination", F.lit("table"))
    quarantined_df = quarantine.read().withColumn("destination", F.lit("quarantine"))
    return valid_df.unionByName(quarantined_df, allowMissingColumns=True)


def refresh_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the window log into the four rollup tables and return their union."""
    store = create_store(spark)
    RollupRefresh(
        Extract(spark, data_dir).stream("window_rows"),
        store,
        new_scratch_path(spark, "rollups"),
    ).run()
    return dashboard.read_combined_rollups(store).drop("updated_at")


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five categories by purchase count in the stored windows."""
    return rollups.top_categories(_load_window_measures(spark, data_dir)).drop(
        "updated_at"
    )


def hourly_sales_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by category and hour of day."""
    return rollups.hourly_sales_patterns(_load_window_measures(spark, data_dir)).drop(
        "updated_at"
    )


def aligned_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``hourly_sales_patterns`` from hour-aligned windows only, so each purchase is counted once."""
    return rollups.hourly_sales_patterns(
        _load_window_measures(spark, data_dir, aligned_only=True)
    ).drop("updated_at")


def weekly_sales_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by category and day of week."""
    return rollups.weekly_sales_patterns(_load_window_measures(spark, data_dir)).drop(
        "updated_at"
    )


def monthly_sales_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales per category, both with and without window overlap."""
    return rollups.monthly_sales_trends(_load_window_measures(spark, data_dir)).drop(
        "updated_at"
    )


def category_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the streaming output by category and rank by total amount."""
    return rollups.category_activity(_load_window_measures(spark, data_dir))


def recent_activity(
    spark: SparkSession, data_dir: str, now: datetime = EXTRACTED_AT
) -> DataFrame:
    """Aggregate the last 24 hours of streaming output by hour."""
    latest_windows = windows.get_latest_windows(
        Extract(spark, data_dir).table("window_rows")
    )
    return rollups.recent_activity(
        latest_windows, now, hours=24, last=5
    ).withColumnRenamed("is_latest", "in_last_five")


def _load_window_measures(
    spark: SparkSession, data_dir: str, aligned_only: bool = False
) -> DataFrame:
    latest_windows = windows.get_latest_windows(
        Extract(spark, data_dir).table("window_rows")
    )
    return rollups.window_measures(latest_windows, aligned_only)
