"""Data quality audits: ledger reconciliation, rows dropped during cleaning, and table statistics."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label
from tillhouse.functions.labels import first_matching_label
from tillhouse.functions.money import line_total
from tillhouse.operators.skew import skew_join
from tillhouse.schemas import PURCHASE, PURCHASE_DETAILS


def reconcile_ledger(ledger: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile each purchase in the ledger against its first message and its delete markers."""
    details = F.struct(*PURCHASE_DETAILS.names)
    is_purchase = F.col("kind") == "purchase"
    published = (
        messages.filter(F.col("purchase_id").isNotNull())
        .groupBy("purchase_id")
        .agg(
            F.count_if(is_purchase).alias("messages"),
            F.count_if(~is_purchase).alias("markers"),
            F.min_by(details, F.when(is_purchase, F.col("msg_offset"))).alias("sent"),
        )
    )
    joined = ledger.select("purchase_id", details.alias("stored")).join(
        published, "purchase_id", "full"
    )
    is_stored = F.col("stored").isNotNull()
    has_delete_marker = F.col("markers") > 0
    statuses = {
        "cancelled": has_delete_marker & ~is_stored,
        "cancelled_but_stored": has_delete_marker,
        "not_published": F.col("messages") == 0,
        "not_stored": ~is_stored,
        "differs": F.col("stored") != F.col("sent"),
    }
    return (
        joined.fillna({"messages": 0, "markers": 0})
        .filter(is_stored | (F.col("messages") > 0))
        .select(
            "purchase_id",
            first_matching_label(statuses, "matches").alias("status"),
            "messages",
            "markers",
        )
    )


def audit_curation_outcomes(staged: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate row counts and revenue by month and ``outcome``: reported, or the reason for exclusion."""
    deduplicated = staged.groupBy(*PURCHASE.names).agg(F.count("*").alias("copies"))
    joined = skew_join(
        deduplicated,
        products.select("product_id", F.lit(True).alias("known")),
        "product_id",
        "left",
    )
    drop_reasons = {
        "no_time": F.col("purchased_at").isNull(),
        "no_customer": F.col("customer_id").isNull(),
        "no_product": F.col("product_id").isNull(),
        "unknown_product": F.col("known").isNull(),
    }
    outcome_counts = F.stack(
        F.lit(2),
        first_matching_label(drop_reasons, "reported"),
        F.lit(1).cast("long"),
        F.lit("repeat"),
        F.col("copies") - 1,
    )
    return (
        joined.select(
            "purchased_at",
            line_total().alias("paid"),
            outcome_counts.alias("outcome", "rows"),
        )
        .filter(F.col("rows") > 0)
        .groupBy(month_label("purchased_at").alias("purchase_month"), "outcome")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.col("paid") * F.col("rows")).alias("revenue"),
        )
    )


def table_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, partition and file counts, size and last modified time per table. Inputs must be plain file scans."""
    return reduce(
        DataFrame.union,
        (_compute_table_stats(name, scan) for name, scan in tables.items()),
    )


def _compute_table_stats(name: str, scan: DataFrame) -> DataFrame:
    # No data columns are selected, so the scan only reads file footers.
    files = scan.groupBy(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).count()
    return files.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"),
        F.count_distinct(F.regexp_replace("file_path", "/[^/]*$", "")).alias(
            "partition_count"
        ),
        F.count("*").alias("file_count"),
        F.coalesce(F.sum("file_size"), F.lit(0)).alias("size_bytes"),
        F.max("file_modification_time").alias("last_modified"),
    )
