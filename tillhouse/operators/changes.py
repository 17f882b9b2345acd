"""Bulk inserts, updates and deletes.

Requests are ordered by ``seq`` and identify a row by ``record_key``, its id as a string. Multiple
requests for the same key are aggregated into one row before being joined to the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.labels import all_matching_labels, first_matching_label
from tillhouse.operators.ordering import with_row_number
from tillhouse.operators.skew import skew_join
from tillhouse.operators.validation import FIELD_SPECS, is_invalid
from tillhouse.schemas import REJECTION
from tillhouse.session import checkpointed


class DeleteResult(NamedTuple):
    """The remaining rows, the deleted rows, and the rejected delete requests."""

    kept: DataFrame
    removed: DataFrame
    rejected: DataFrame


def with_insert_status(
    existing: DataFrame, incoming: DataFrame, position: Sequence[str]
) -> DataFrame:
    """Add a ``status`` to new customers or sellers: inserted or duplicate_email.

    The first record per email, ordered by ``position``, is inserted unless that email already exists.
    """
    sort_key = F.struct(*position)
    first_per_email = (
        incoming.groupBy("email")
        .agg(F.min(sort_key).alias("_first"))
        .join(existing.select("email"), "email", "left_anti")
    )
    accepted = first_per_email.select("_first.*", F.lit("inserted").alias("status"))
    return incoming.join(accepted, list(position), "left").fillna(
        {"status": "duplicate_email"}
    )


def prepare_account_inserts(
    existing: DataFrame, incoming: DataFrame, key: str, position: Sequence[str]
) -> DataFrame:
    """Apply ``with_insert_status``, then assign an id and ``created_at`` to the inserted records."""
    classified = checkpointed(with_insert_status(existing, incoming, position))
    inserted = with_serial_ids(
        existing, classified.filter(F.col("status") == "inserted"), key, position
    )
    return inserted.unionByName(
        classified.filter(F.col("status") != "inserted"), allowMissingColumns=True
    )


def with_serial_ids(
    table: DataFrame, new_rows: DataFrame, key: str, position: Sequence[str]
) -> DataFrame:
    """Assign new rows consecutive ids after the table's maximum id, and set ``created_at`` to ``received_at``."""
    max_id = table.agg(F.coalesce(F.max(key), F.lit(0))).scalar()
    numbered = with_row_number(new_rows.drop(key), key, position)
    return numbered.withColumns(
        {key: F.col(key) + max_id, "created_at": F.col("received_at")}
    )


def insert_records(table: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Append new rows to the table, filling missing columns with null."""
    return table.unionByName(new_rows, allowMissingColumns=True).select(*table.columns)


def check_updates(table: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Add a rejection ``reason`` to validated updates, or null if the update is accepted."""
    existing_keys = table.select(_as_record_key(key), F.lit(True).alias("_known"))
    reason = first_matching_label(
        {"unknown_key": F.col("_known").isNull(), "invalid_body": is_invalid()}
    )
    return (
        updates.join(existing_keys, "record_key", "left")
        .withColumn("reason", reason)
        .drop("_known")
    )


def select_rejected_requests(checked_requests: DataFrame) -> DataFrame:
    """Return the requests that have a rejection ``reason``, projected to the ``REJECTION`` schema."""
    return checked_requests.filter(F.col("reason").isNotNull()).select(*REJECTION.names)


def patch_records(
    table: DataFrame,
    patches: DataFrame,
    key: str,
    fields: Sequence[str],
    null_clears: bool = False,
) -> DataFrame:
    """Merge partial updates, taking each field's value from the latest patch that sets it.

    Omitted fields are ignored, as are explicit nulls unless ``null_clears`` is set. Adds a
    ``patches_applied`` count to each row.
    """

    def get_latest_value(name: str) -> Column:
        is_set = (
            F.array_contains("sent_fields", name)
            if null_clears
            else F.col(name).isNotNull()
        )
        return F.max(F.when(is_set, F.struct("seq", name))).alias(f"_{name}")

    merged = patches.groupBy("record_key").agg(
        F.count("*").alias("_count"), *map(get_latest_value, fields)
    )
    return _apply(
        table, merged, key, {name: f"_{name}" for name in fields}, "patches_applied"
    )


def replace_products(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Overwrite all editable fields with each product's latest update, and add ``updates_applied``."""
    fields = list(FIELD_SPECS["products"])
    merged = updates.groupBy("record_key").agg(
        F.count("*").alias("_count"), F.max(F.struct("seq", *fields)).alias("_last")
    )
    return _apply(
        products,
        merged,
        "product_id",
        dict.fromkeys(fields, "_last"),
        "updates_applied",
    )


def with_duplicate_email_flag(accounts: DataFrame) -> DataFrame:
    """Add ``email_clash``, which is true if another row has exactly the same email."""
    email_counts = accounts.filter(F.col("email").isNotNull()).groupBy("email").count()
    duplicate_emails = email_counts.filter(F.col("count") > 1).select(
        "email", F.lit(True).alias("email_clash")
    )
    flagged = skew_join(accounts, duplicate_emails, "email", "left").fillna(
        {"email_clash": False}
    )
    return flagged.select(*accounts.columns, "email_clash")


def delete_records(table: DataFrame, deletes: DataFrame, key: str) -> DeleteResult:
    """Delete rows by key, rejecting duplicate requests and requests for unknown keys."""
    first_deletes = deletes.groupBy("record_key").agg(F.min("seq").alias("seq"))
    key_matches = F.col(key).cast("string") == F.col("record_key")
    applied_deletes = first_deletes.join(
        table.select(key), key_matches, "left_semi"
    ).withColumnRenamed("seq", "_first")
    reason = first_matching_label(
        {
            "unknown_key": F.col("_first").isNull(),
            "repeated_key": F.col("seq") > F.col("_first"),
        }
    )
    classified = skew_join(deletes, applied_deletes, "record_key", "left").withColumn(
        "reason", reason
    )
    return DeleteResult(
        kept=table.join(first_deletes, key_matches, "left_anti"),
        removed=table.join(first_deletes, key_matches, "left_semi"),
        rejected=classified.filter(F.col("reason").isNotNull()).select(
            "seq", "entity", "record_key", "reason"
        ),
    )


def nullify_foreign_key(
    child: DataFrame, deleted_parents: DataFrame, key: str
) -> DataFrame:
    """Set the foreign key ``key`` to null where it references a deleted row, like ON DELETE SET NULL."""
    joined = child.join(
        deleted_parents.select(key, F.lit(True).alias("_removed")), key, "left"
    )
    return joined.withColumn(
        key, F.when(F.col("_removed").isNull(), F.col(key))
    ).select(*child.columns)


def compute_change_events(
    before: DataFrame, after: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Return one change event per key that differs between two versions of a table.

    Each event has its ``operation``, the ``changed_fields`` of an update, and the new values.
    """
    old, new = F.col("_old"), F.col("_new")
    versions = before.select(key, F.struct(*fields).alias("_old")).join(
        after.select(key, F.struct(*fields).alias("_new")), key, "full"
    )
    in_both = old.isNotNull() & new.isNotNull()
    return versions.filter(~old.eqNullSafe(new)).select(
        _as_record_key(key),
        first_matching_label(
            {"create": old.isNull(), "delete": new.isNull()}, "update"
        ).alias("operation"),
        all_matching_labels(
            {name: in_both & ~old[name].eqNullSafe(new[name]) for name in fields}
        ).alias("changed_fields"),
        "_new.*",
    )


def _as_record_key(key: str) -> Column:
    return F.col(key).cast("string").alias("record_key")


def _apply(
    table: DataFrame,
    merged: DataFrame,
    key: str,
    source_cols: dict[str, str],
    count_col: str,
) -> DataFrame:
    joined = table.join(
        merged, F.col(key).cast("string") == F.col("record_key"), "left"
    )
    values = {
        name: F.when(F.col(source_col).isNull(), F.col(name)).otherwise(
            F.col(source_col)[name]
        )
        for name, source_col in source_cols.items()
    }
    return joined.withColumns(values).select(
        *table.columns, F.coalesce("_count", F.lit(0)).alias(count_col)
    )
