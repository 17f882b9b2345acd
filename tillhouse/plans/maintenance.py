"""Table maintenance: retention, quarantine, compaction and erasure."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.changes import nullify_foreign_key
from tillhouse.plans.staging import skipped_files
from tillhouse.schemas import DATE, PURCHASE_DETAILS, STRING, schema
from tillhouse.session import checkpointed, run_concurrently
from tillhouse.sources.files import audit_files, read_raw_purchases, with_folder_date
from tillhouse.sources.stores import Store
from tillhouse.sources.tables import (
    CatalogTable,
    FolderTable,
    collect_distinct_dates,
    date_filter,
)

Sink = Callable[[DataFrame], None]

COMPACTED_PURCHASE_SCHEMA = schema(
    PURCHASE_DETAILS, file_key=STRING, purchase_date=DATE
)


def is_retained(timestamp_col: str, retention_days: int, now: datetime) -> Column:
    """Return a predicate that is true when ``timestamp_col`` is less than ``retention_days`` old."""
    return F.col(timestamp_col) > timestamp_literal(
        now - timedelta(days=retention_days)
    )


def apply_retention(
    table: CatalogTable, timestamp_col: str, retention_days: int, now: datetime
) -> None:
    """Delete rows whose ``timestamp_col`` is at least ``retention_days`` old from a date-partitioned table.

    Only partitions with expired rows are rewritten. Rows with a null timestamp count as expired.
    """
    existing = table.read_for_rewrite()
    is_unexpired = is_retained(timestamp_col, retention_days, now)
    affected_dates = collect_distinct_dates(
        existing.filter(~is_unexpired | F.col(timestamp_col).isNull()),
        table.partition_column,
    )
    table.rewrite_dates(
        affected_dates,
        existing.filter(
            date_filter(table.partition_column, affected_dates) & is_unexpired
        ),
    )


def write_with_quarantine(
    rows: DataFrame, defect: Column, insert: Sink, quarantine: Sink
) -> int:
    """Write the rows whose ``defect`` is null to the ``insert`` sink and return their count.

    All other rows go to ``quarantine`` with the defect as their ``reason``, so invalid rows never
    block valid rows in the same batch.
    """
    valid = rows.filter(defect.isNull())
    invalid = rows.filter(defect.isNotNull()).withColumn("reason", defect)
    inserted_count, *_ = run_concurrently(
        rows.sparkSession,
        valid.count,
        lambda: insert(valid),
        lambda: quarantine(invalid),
    )
    return inserted_count


def compact_purchase_files(
    raw_files: DataFrame,
    target: FolderTable,
    log_store: Store,
    bytes_per_file: int = 128 * 2**20,
) -> None:
    """Compact small purchase files, targeting one file per ``bytes_per_file`` of input for each date.

    Overwrites ``target``, keeping each record's source ``file_key``, and leaves the input unchanged.
    Files whose records are missing from the output are logged to the ``skipped_files`` table.
    """
    purchase_files = raw_files.filter(F.col("file_key").startswith("purchases/"))
    audited = checkpointed(audit_files(purchase_files).drop("content"))
    has_records = (F.col("verdict") == "ok") & (F.col("row_count") > 0)
    file_counts = (
        with_folder_date(audited.filter(has_records))
        .groupBy(F.col("purchase_date").alias("day"))
        .agg(F.ceil(F.sum("size_bytes") / bytes_per_file).alias("parts"))
    )
    records = read_raw_purchases(purchase_files).join(
        file_counts, F.col("purchase_date").eqNullSafe(F.col("day"))
    )
    target.replace(records, file_of=F.pmod(F.xxhash64("file_key"), "parts"))

    # A file with a valid Parquet footer can still contain corrupt data.
    written = target.read().select("file_key", F.lit(True).alias("written")).distinct()
    verdict = F.when(has_records & F.col("written").isNull(), "unreadable").otherwise(
        F.col("verdict")
    )
    log_store.reload(
        "skipped_files",
        skipped_files(
            audited.join(written, "file_key", "left").withColumn("verdict", verdict)
        ),
    )


def erase_deleted_customers(
    snapshots: DataFrame, customers: DataFrame, purchases: DataFrame, store: Store
) -> DataFrame:
    """Erase customers who appear in ``snapshots`` but are no longer in the operational table.

    Writes ``customer_snapshots`` without their rows and ``purchases`` with their IDs set to null, so
    sales totals do not change. Returns one audit record per erased customer, with ``references_left``
    counted from the written tables.
    """
    erased = checkpointed(
        snapshots.groupBy("customer_id")
        .agg(
            F.max("snapshot_ts").alias("last_exported"),
            F.count("*").alias("snapshot_rows_removed"),
        )
        .join(customers.select("customer_id"), "customer_id", "left_anti")
    )
    store.reload_all(
        customer_snapshots=snapshots.join(erased, "customer_id", "left_anti"),
        purchases=nullify_foreign_key(purchases, erased, "customer_id"),
    )
    written = store.read("customer_snapshots").unionByName(
        store.read("purchases"), allowMissingColumns=True
    )
    audit_records = erased
    for count_col, df in {
        "purchases_detached": purchases,
        "references_left": written,
    }.items():
        counts = df.groupBy("customer_id").agg(F.count("*").alias(count_col))
        audit_records = audit_records.join(counts, "customer_id", "left").fillna(
            {count_col: 0}
        )
    return audit_records
