"""Bulk upload processing. Uploads are atomic: one invalid record causes the whole upload to be rejected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import stable_uuid
from tillhouse.functions.labels import first_matching_label
from tillhouse.operators.skew import skew_join
from tillhouse.operators.validation import (
    is_invalid,
    parse_request_bodies,
    select_requests,
    extract_bulk_records,
)
from tillhouse.schemas import PURCHASE_DETAILS

UPLOAD_POSITION = ["seq", "record_index"]


def parse_upload_records(requests: DataFrame, entity: str) -> DataFrame:
    """Parse the entity's bulk uploads into one row per record, with typed fields and an ``error`` column.

    An upload without records keeps one row with a null ``record_index``, so that it is still reported.
    """
    records = extract_bulk_records(
        select_requests(requests, entity, "bulk"), entity
    ).select(
        "seq",
        "received_at",
        "entity",
        "oversized",
        F.col("records").isNull().alias("malformed"),
        F.posexplode_outer("records").alias("record_index", "body"),
    )
    parse_error = F.when(F.col("oversized"), "Oversized body").otherwise(
        "Malformed body"
    )
    error = F.when(F.col("malformed"), parse_error).when(
        is_invalid(),
        F.concat(F.lit("Error at index "), F.col("record_index").cast("string")),
    )
    # Rebalance so that a single very large upload is validated across many tasks.
    parsed = parse_request_bodies(records.hint("rebalance"), entity)
    return parsed.withColumn("error", error).drop(
        "oversized", "bad_fields", "sent_fields"
    )


def with_upload_status(records: DataFrame, upload_key: str = "seq") -> DataFrame:
    """Add the ``upload_status`` of each record's upload: malformed, refused or loaded."""
    failed_uploads = (
        records.filter(F.col("error").isNotNull())
        .select(upload_key, F.lit(True).alias("_failed"))
        .distinct()
    )
    status = first_matching_label(
        {"malformed": F.col("malformed"), "refused": F.col("_failed")}, "loaded"
    )
    flagged = skew_join(records, failed_uploads, upload_key, "left")
    return flagged.withColumn("upload_status", status).drop("_failed", "malformed")


def select_loaded_records(
    records: DataFrame, position: Sequence[str] = UPLOAD_POSITION
) -> DataFrame:
    """Return the records of accepted uploads."""
    return records.filter(
        (F.col("upload_status") == "loaded") & F.col(position[-1]).isNotNull()
    )


def load_counts(
    records: DataFrame, position: Sequence[str], *extra: Column
) -> DataFrame:
    """Count successes and errors per upload. ``position`` lists the upload key, then the record position columns."""
    has_error = F.col("error").isNotNull()
    is_success = (
        (F.col("upload_status") == "loaded")
        & F.col(position[-1]).isNotNull()
        & ~has_error
    )
    return records.groupBy(
        position[0], "entity", F.col("upload_status").alias("status")
    ).agg(
        F.count_if(is_success).alias("success_count"),
        F.count_if(has_error).alias("error_count"),
        *extra,
    )


def load_report(records: DataFrame) -> DataFrame:
    """Return each JSON upload's counts and its ``errors`` in record order (null if there are none).

    The collected error list is bounded by the size of the original request.
    """
    has_error = F.col("error").isNotNull()
    errors = F.sort_array(
        F.collect_list(F.when(has_error, F.struct("record_index", "error")))
    )["error"]
    return load_counts(
        records,
        UPLOAD_POSITION,
        F.when(F.count_if(has_error) > 0, errors).alias("errors"),
    )


def with_duplicate_errors(
    records: DataFrame, insert_results: DataFrame, position: Sequence[str]
) -> DataFrame:
    """Set ``error`` on the records that ``insert_results`` flags as having a duplicate email."""
    duplicates = insert_results.filter(F.col("status") == "duplicate_email").select(
        *position, F.concat(F.lit("Email already exists: "), "email").alias("_taken")
    )
    joined = records.join(duplicates, list(position), "left")
    return joined.withColumn("error", F.coalesce("error", "_taken")).drop("_taken")


def fill_bulk_purchase_defaults(records: DataFrame) -> DataFrame:
    """Default missing purchase prices to 0 and missing purchase timestamps to the upload time."""
    return records.withColumns(
        {
            "price_at_time": F.coalesce("price_at_time", F.lit(0.0)),
            "purchased_at": F.coalesce("purchased_at", "received_at"),
        }
    ).select(*PURCHASE_DETAILS.names)


def conform_bulk_products(records: DataFrame) -> DataFrame:
    """Assign new ids to uploaded products and rename their columns to match the STAGE schema."""
    return records.select(
        *UPLOAD_POSITION,
        stable_uuid("uploaded-product", "received_at", *UPLOAD_POSITION).alias(
            "product_id"
        ),
        F.col("name").alias("product_name"),
        "description",
        "category",
        "price",
        F.col("stock").alias("stock_quantity"),
        F.date_trunc("second", "received_at").alias("snapshot_ts"),
    )
