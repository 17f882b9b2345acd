"""Cleaning rules that turn STAGE rows into curated rows. Values are never trimmed, case-folded or corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordering import latest_per_key
from tillhouse.schemas import CUSTOMER, CUSTOMER_SNAPSHOT, PRODUCT_SNAPSHOT, PURCHASE


def clean_products(snapshots: DataFrame) -> DataFrame:
    """Return the latest row for each product, dropping it if its id, name or category is null.

    There is no fallback to an older, complete row: the latest snapshot is the source of truth.
    """
    non_null_ids = snapshots.select(*PRODUCT_SNAPSHOT.names).filter(
        F.col("product_id").isNotNull()
    )
    latest = latest_per_key(non_null_ids, ["product_id"], ["snapshot_ts"])
    return latest.filter(
        F.col("product_name").isNotNull() & F.col("category").isNotNull()
    )


def clean_customers(snapshots: DataFrame) -> DataFrame:
    """Return the latest row for each email address, with the sign-up month in ``created_month``."""
    if "phone" not in snapshots.columns:
        snapshots = snapshots.withColumn("phone", F.lit(None).cast("string"))
    latest = latest_per_key(
        snapshots.select(*CUSTOMER_SNAPSHOT.names),
        ["email"],
        ["snapshot_ts", "customer_id"],
    )
    return latest.select(
        *CUSTOMER.names, F.trunc("created_at", "month").alias("created_month")
    )


def get_latest_customers(snapshots: DataFrame) -> DataFrame:
    """Return the latest row for each customer id, so that joins to purchases do not duplicate rows."""
    return latest_per_key(snapshots, ["customer_id"], ["snapshot_ts"])


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the rows from the most recent file or export."""
    return snapshots.filter(
        F.col("snapshot_ts") == snapshots.agg(F.max("snapshot_ts")).scalar()
    )


def filter_valid_purchases(purchases: DataFrame) -> DataFrame:
    """Keep purchases with a non-null ``customer_id``, ``product_id`` and ``purchased_at``."""
    return purchases.filter(
        F.col("customer_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("purchased_at").isNotNull()
    )


def clean_purchases(purchases: DataFrame) -> DataFrame:
    """Deduplicate valid purchases and add ``purchase_date``."""
    return with_purchase_date(
        filter_valid_purchases(purchases).select(*PURCHASE.names).distinct()
    )


def with_purchase_date(purchases: DataFrame) -> DataFrame:
    """Add the UTC date of ``purchased_at``."""
    return purchases.withColumn("purchase_date", F.to_date("purchased_at"))
