"""Create, update and delete customers, sellers and products from a request log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators import changes, replay
from tillhouse.operators.messages import build_change_messages
from tillhouse.operators.validation import (
    FIELD_SPECS,
    is_invalid,
    parse_request_bodies,
    select_requests,
)
from tillhouse.schemas import FOREIGN_KEYS, PRIMARY_KEYS
from tillhouse.session import checkpointed
from tillhouse.sources.outputs import Outputs


def register_accounts(
    requests: DataFrame, outputs: Outputs, entity: str, accounts: DataFrame
) -> DataFrame:
    """Create customers or sellers in arrival order and return each request's ``status`` and new row.

    The status is invalid, duplicate_email or inserted. Writes the entity's table and publishes one
    message per new account.
    """
    primary_key = PRIMARY_KEYS[entity]
    creates = checkpointed(
        parse_request_bodies(select_requests(requests, entity, "create"), entity)
    )
    candidates = changes.prepare_account_inserts(
        accounts, creates.filter(~is_invalid()), primary_key, ["seq"]
    )
    inserted = candidates.filter(F.col("status") == "inserted")
    outputs.commit(
        tables={entity: changes.insert_records(accounts, inserted)},
        messages={
            entity: build_change_messages(
                inserted, primary_key, F.lit("create"), accounts.columns
            )
        },
    )
    invalid = creates.filter(is_invalid()).select(
        "seq", F.lit("invalid").alias("status")
    )
    rejected = (
        candidates.filter(F.col("status") != "inserted")
        .select("seq", "status")
        .union(invalid)
    )
    return inserted.select("seq", "status", *accounts.columns).unionByName(
        rejected, allowMissingColumns=True
    )


def patch_accounts(
    requests: DataFrame, outputs: Outputs, entity: str, accounts: DataFrame
) -> DataFrame:
    """Merge partial updates of customers or sellers and return the table with ``patches_applied``.

    An explicit null clears a seller's field but is ignored for customers. Writes the entity's
    table and ``rejected_requests``.
    """
    primary_key = PRIMARY_KEYS[entity]
    validated = _validate_updates(requests, entity, accounts, partial=True)
    accepted = validated.filter(F.col("reason").isNull())
    patched = changes.patch_records(
        accounts,
        accepted,
        primary_key,
        list(FIELD_SPECS[entity]),
        null_clears=entity == "sellers",
    )
    outputs.commit(
        {
            entity: patched.select(*accounts.columns),
            "rejected_requests": changes.select_rejected_requests(validated),
        }
    )
    return patched


def update_products(
    requests: DataFrame, outputs: Outputs, products: DataFrame
) -> DataFrame:
    """Merge full product updates and return the catalogue with ``updates_applied``.

    The last valid update per product takes precedence; unmatched updates are not inserted. Writes
    ``products`` and ``rejected_requests``.
    """
    validated = _validate_updates(requests, "products", products, partial=False)
    updated = changes.replace_products(
        products, validated.filter(F.col("reason").isNull())
    )
    outputs.commit(
        {
            "products": updated.select(*products.columns),
            "rejected_requests": changes.select_rejected_requests(validated),
        }
    )
    return updated


def replay_customer_requests(
    requests: DataFrame, outputs: Outputs, customers: DataFrame
) -> None:
    """Apply customer creates, updates and deletes as if run sequentially, enforcing unique emails at each step.

    Writes ``customers`` and ``rejected_requests``, and publishes the accepted changes in order.
    """
    resolved = replay.resolve_customer_requests(customers, requests)
    accepted = checkpointed(
        replay.assign_customer_ids(customers, resolved.filter(F.col("reason").isNull()))
    )
    messages = build_change_messages(
        accepted.orderBy("seq"),
        "customer_id",
        F.col("verb"),
        list(FIELD_SPECS["customers"]),
    )
    outputs.commit(
        tables={
            "customers": replay.apply_customer_changes(customers, accepted),
            "rejected_requests": changes.select_rejected_requests(resolved),
        },
        messages={"customers": messages},
    )


def delete_records(
    requests: DataFrame, outputs: Outputs, tables: Mapping[str, DataFrame]
) -> None:
    """Delete customers, products and sellers, with ON DELETE SET NULL semantics for foreign keys.

    Writes all four tables and ``rejected_requests``, and publishes one message per deletion.
    """
    updated_tables = dict(tables)
    rejected = []
    messages = {}
    for entity in ("customers", "products", "sellers"):
        primary_key = PRIMARY_KEYS[entity]
        delete_result = changes.delete_records(
            updated_tables[entity],
            select_requests(requests, entity, "delete"),
            primary_key,
        )
        deleted_keys = checkpointed(delete_result.removed.select(primary_key))
        updated_tables[entity] = delete_result.kept
        for child, parent in FOREIGN_KEYS.values():
            if parent == entity:
                updated_tables[child] = changes.nullify_foreign_key(
                    updated_tables[child], deleted_keys, primary_key
                )
        rejected.append(delete_result.rejected)
        messages[entity] = build_change_messages(
            deleted_keys, primary_key, F.lit("delete"), [primary_key]
        )
    outputs.commit(
        {**updated_tables, "rejected_requests": reduce(DataFrame.union, rejected)},
        messages,
    )


def publish_changes(
    before: DataFrame,
    after: DataFrame,
    outputs: Outputs,
    entity: str,
    fields: Sequence[str],
) -> DataFrame:
    """Diff two versions of an entity's table, then publish and return the create, update and delete events."""
    events = checkpointed(
        changes.compute_change_events(before, after, PRIMARY_KEYS[entity], fields)
    )
    outputs.commit(
        tables={},
        messages={
            entity: build_change_messages(
                events, "record_key", F.col("operation"), fields
            )
        },
    )
    return events.select(
        F.lit(entity).alias("entity"), "record_key", "operation", "changed_fields"
    )


def _validate_updates(
    requests: DataFrame, entity: str, table: DataFrame, partial: bool
) -> DataFrame:
    updates = parse_request_bodies(
        select_requests(requests, entity, "update"), entity, partial
    )
    return checkpointed(changes.check_updates(table, updates, PRIMARY_KEYS[entity]))
