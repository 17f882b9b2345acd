"""Replay a change log of creates, updates and deletes with the same result as sequential processing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import stable_uuid
from tillhouse.functions.labels import first_matching_label
from tillhouse.operators.changes import (
    insert_records,
    patch_records,
    replace_products,
    with_serial_ids,
)
from tillhouse.operators.claims import MAX_CLAIMS_PER_TASK, find_rejected_claims
from tillhouse.operators.skew import skew_join
from tillhouse.operators.validation import (
    FIELD_SPECS,
    is_invalid,
    parse_request_bodies,
    select_requests,
)
from tillhouse.session import checkpointed

CHANGE_VERBS = ("create", "update", "delete")

_MIN_SEQ = -(2**63)


def check_changes(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Add a rejection ``reason`` and ``deleted_at`` (the ``seq`` of the record's first delete) to validated changes."""
    deletes = (
        changes.filter(F.col("verb") == "delete")
        .groupBy("record_key")
        .agg(F.min("seq").alias("deleted_at"))
    )
    existing_keys = table.select(
        F.col(key).cast("string").alias("record_key"), F.lit(True).alias("_known")
    )
    requires_existing_row = F.col("verb") != "create"
    reason = first_matching_label(
        {
            "unknown_key": requires_existing_row & F.col("_known").isNull(),
            "already_deleted": requires_existing_row
            & (F.col("seq") > F.col("deleted_at")),
            "invalid_body": (F.col("verb") != "delete") & is_invalid(),
        }
    )
    joined = skew_join(
        changes, existing_keys.join(deletes, "record_key", "left"), "record_key", "left"
    )
    return joined.withColumn("reason", reason).drop("_known")


def new_product_id() -> Column:
    """Return a deterministic product id for a create request."""
    return stable_uuid("product", "received_at", "seq")


def resolve_product_requests(
    products: DataFrame, requests: DataFrame, order_by: Column | None = None
) -> DataFrame:
    """Return product changes with their ``product_id`` and rejection ``reason`` (null if accepted).

    Changes are processed in ``seq`` order. If given, ``order_by`` replaces ``seq``, including in the result.
    """
    changes = parse_request_bodies(
        select_requests(requests, "products", *CHANGE_VERBS), "products"
    )
    product_id = F.when(F.col("verb") == "create", new_product_id()).otherwise(
        F.col("record_key")
    )
    sequenced = changes.withColumns(
        {
            "product_id": product_id,
            "seq": F.col("seq") if order_by is None else order_by,
        }
    )
    return check_changes(products, sequenced, "product_id")


def apply_product_changes(products: DataFrame, accepted: DataFrame) -> DataFrame:
    """Apply the accepted changes from ``resolve_product_requests`` to ``products``."""
    remaining = products.join(
        _filter_by_verb(accepted, "delete"), "product_id", "left_anti"
    )
    updated = replace_products(remaining, _filter_by_verb(accepted, "update")).select(
        *products.columns
    )
    return insert_records(
        updated,
        _filter_by_verb(accepted, "create").withColumn(
            "created_at", F.col("received_at")
        ),
    )


def resolve_customer_requests(
    customers: DataFrame,
    requests: DataFrame,
    max_claims_per_task: int = MAX_CLAIMS_PER_TASK,
) -> DataFrame:
    """Return customer changes with their rejection ``reason`` (null if accepted).

    A create or update is rejected entirely if its email belongs to another customer at that point in the log.
    """
    change_log = select_requests(requests, "customers", *CHANGE_VERBS)
    changes = parse_request_bodies(
        change_log, "customers", partial=F.col("verb") == "update"
    )
    checked = checkpointed(check_changes(customers, changes, "customer_id"))
    claims = _build_email_claims(customers, checked.filter(F.col("reason").isNull()))
    conflicts = find_rejected_claims(claims, max_claims_per_task).withColumn(
        "_taken", F.lit("duplicate_email")
    )
    return (
        checked.join(conflicts, "seq", "left")
        .withColumn("reason", F.coalesce("reason", "_taken"))
        .drop("_taken")
    )


def assign_customer_ids(customers: DataFrame, accepted: DataFrame) -> DataFrame:
    """Add ``customer_id`` to each accepted change, assigning the next serial ids to creates."""
    creates = with_serial_ids(
        customers, _filter_by_verb(accepted, "create"), "customer_id", ["seq"]
    )
    non_creates = accepted.filter(F.col("verb") != "create").withColumn(
        "customer_id", F.col("record_key").try_cast("long")
    )
    return creates.unionByName(non_creates, allowMissingColumns=True)


def apply_customer_changes(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the changes from ``assign_customer_ids`` to ``customers``."""
    remaining = customers.join(
        _filter_by_verb(changes, "delete"), "customer_id", "left_anti"
    )
    patched = patch_records(
        remaining,
        _filter_by_verb(changes, "update"),
        "customer_id",
        list(FIELD_SPECS["customers"]),
    )
    return insert_records(
        patched.select(*customers.columns), _filter_by_verb(changes, "create")
    )


def _filter_by_verb(changes: DataFrame, verb: str) -> DataFrame:
    return changes.filter(F.col("verb") == verb)


def _build_email_claims(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Build pending email claims from ``changes``, plus granted claims for requested emails already in use."""
    is_create = F.col("verb") == "create"
    pending_claims = changes.filter(
        (F.col("verb") != "delete") & F.col("email").isNotNull()
    ).select(
        "seq",
        F.when(is_create, F.concat_ws(":", F.lit("new"), "seq"))
        .otherwise(F.col("record_key"))
        .alias("owner"),
        "email",
        F.when(~is_create, F.col("deleted_at")).alias("deleted_at"),
        F.lit(False).alias("granted"),
    )
    deletes = _filter_by_verb(changes, "delete").select(
        F.col("record_key").alias("owner"), "deleted_at"
    )
    granted_claims = customers.join(
        pending_claims.select("email").distinct(), "email", "left_semi"
    ).select(
        F.lit(_MIN_SEQ).alias("seq"),
        F.col("customer_id").cast("string").alias("owner"),
        "email",
        F.lit(True).alias("granted"),
    )
    return pending_claims.unionByName(granted_claims.join(deletes, "owner", "left"))
