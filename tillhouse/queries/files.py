"""Jobs that process the unvalidated files in the extract's RAW bucket."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import line_total
from tillhouse.plans import bulk, curation, maintenance, staging
from tillhouse.queries.workspace import create_lake, create_outputs, create_store
from tillhouse.schemas import DATASETS
from tillhouse.session import new_scratch_path
from tillhouse.sources import dumps, files
from tillhouse.sources.extract import EXTRACTED_AT, TODAY, Extract
from tillhouse.sources.tables import FolderTable


def audit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each Parquet file: empty, unreadable, missing_columns or ok."""
    audit_results = files.audit_files(_read_raw_files(spark, data_dir))
    return audit_results.select(
        "file_key", "entity", "size_bytes", "verdict", "missing_columns"
    )


def promote_to_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy valid files to STAGE and return the staged files with their row counts."""
    lake = create_lake(Extract(spark, data_dir))
    staging.promote_to_stage(
        _read_raw_files(spark, data_dir), lake.stage_root, lake.set_aside
    )
    staged_files = files.list_files(spark, lake.stage_root, list(DATASETS))
    return files.audit_files(staged_files).select("file_key", "entity", "row_count")


def read_raw_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid purchase files into a common schema."""
    return files.read_raw_purchases(_read_raw_files(spark, data_dir))


def compact_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the purchase files. Return before/after file counts and post-compaction control totals per date."""
    target = FolderTable(
        spark,
        new_scratch_path(spark, "compacted"),
        maintenance.COMPACTED_PURCHASE_SCHEMA,
        ("purchase_date",),
    )
    maintenance.compact_purchase_files(
        _read_raw_files(spark, data_dir), target, create_store(spark)
    )
    by_date = target.read().groupBy("purchase_date")
    return by_date.agg(
        F.count_distinct("file_key").alias("files_before"),
        F.count_distinct("_metadata.file_path").alias("files_after"),
        F.count("*").alias("row_count"),
        F.sum("quantity").alias("total_items"),
        F.sum(line_total()).alias("total_revenue"),
    )


def curate_raw_bucket(
    spark: SparkSession, data_dir: str, run_date: date = TODAY
) -> DataFrame:
    """Promote valid RAW files to STAGE, run curation and return the category sales report."""
    lake = create_lake(Extract(spark, data_dir))
    staging.promote_to_stage(
        _read_raw_files(spark, data_dir), lake.stage_root, lake.set_aside
    )
    curation.run_curation(lake, run_date)
    return lake.reports.read("category_sales")


def read_sql_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse customer records from the INSERT statements in the SQL dumps."""
    return dumps.read_sql_dump(
        dumps.extract_dump_lines(Extract(spark, data_dir).table("raw_files"))
    )


def import_customer_dump(
    spark: SparkSession, data_dir: str, now: datetime = EXTRACTED_AT
) -> DataFrame:
    """Import the SQL dumps into the customer table and return each record's status and assigned ID."""
    extract = Extract(spark, data_dir)
    lines = dumps.extract_dump_lines(extract.table("raw_files"))
    records = bulk.import_customer_dump(
        lines, create_outputs(spark), extract.table("db_customers"), now
    )
    return records.select(
        *dumps.DUMP_POSITION_COLUMNS, "email", "status", "customer_id"
    )


def _read_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.list_table_files(Extract(spark, data_dir).table("raw_files"))
