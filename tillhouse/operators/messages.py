"""Encode and decode the JSON messages on the shop's topics. All functions support batch and streaming input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.labels import first_matching_label
from tillhouse.functions.strict_json import JsonObject
from tillhouse.schemas import LEDGER, PURCHASE_DETAILS, SKIPPED_MESSAGE

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}


def decode_purchases(messages: DataFrame) -> DataFrame:
    """Parse each message into typed fields and add its ``kind`` (purchase, delete, corrupt or oversized).

    Missing or mistyped JSON fields become null without affecting other fields. Delete markers have only a
    ``purchase_id``. Bad payloads never fail the job. Payloads that exceed the parser's limits (16 MB, or
    1,000 nesting levels or digits) may still be valid, so they are classified as ``oversized``.
    """
    payload = JsonObject("payload", ["id", "deleted", *PURCHASE_DETAILS.names])
    parse_errors = {
        "oversized": payload.is_oversized(),
        "corrupt": payload.is_malformed(),
    }
    kind = first_matching_label(
        {**parse_errors, "delete": payload.as_boolean("deleted")}, "purchase"
    )
    field_parsers = {
        "customer_id": payload.as_long,
        "product_id": payload.as_identifier,
        "seller_id": payload.as_long,
        "quantity": payload.as_int,
        "price_at_time": payload.as_number,
        "purchased_at": payload.as_timestamp,
    }
    details = (
        F.when(F.col("kind") == "purchase", parse(name)).alias(name)
        for name, parse in field_parsers.items()
    )
    classified = payload.parse(messages).withColumn("kind", kind)
    return classified.select(
        *messages.columns,
        "kind",
        payload.as_identifier("id").alias("purchase_id"),
        *details,
    )


def select_purchases(decoded: DataFrame) -> DataFrame:
    """Filter decoded messages to purchases."""
    return decoded.filter(F.col("kind") == "purchase").drop("kind", "payload")


def select_delete_markers(decoded: DataFrame) -> DataFrame:
    """Return the non-null ``purchase_id`` values from delete markers."""
    return decoded.filter(
        (F.col("kind") == "delete") & F.col("purchase_id").isNotNull()
    ).select("purchase_id")


def select_non_purchases(decoded: DataFrame) -> DataFrame:
    """Return delete markers and unparseable messages with their raw payloads, to be recorded as skipped."""
    return decoded.filter(F.col("kind") != "purchase").select(*SKIPPED_MESSAGE.names)


def fill_event_time(purchases: DataFrame) -> DataFrame:
    """Fill null ``purchased_at`` values with the broker timestamp, and flag those rows in ``time_filled``."""
    flagged = purchases.withColumn("time_filled", F.col("purchased_at").isNull())
    return flagged.withColumn("purchased_at", F.coalesce("purchased_at", "broker_ts"))


def encode(records: DataFrame) -> DataFrame:
    """Serialize each row to a JSON ``payload``, preserving null fields and microsecond precision."""
    return records.select(F.to_json(F.struct("*"), _JSON_OPTIONS).alias("payload"))


def build_ledger_messages(ledger: DataFrame) -> DataFrame:
    """Build a purchase message for each ledger row."""
    return encode(ledger.select(*LEDGER.names).withColumnRenamed("purchase_id", "id"))


def build_delete_markers(purchases: DataFrame) -> DataFrame:
    """Build a delete marker for each purchase."""
    return encode(
        purchases.select(F.col("purchase_id").alias("id"), F.lit(True).alias("deleted"))
    )


def build_change_messages(
    changes: DataFrame, key: str, operation: Column, fields: Sequence[str]
) -> DataFrame:
    """Build one message per change with its ``key``, ``operation`` and ``record`` (null for deletes)."""
    record = F.when(operation != "delete", F.struct(*fields))
    return encode(
        changes.select(F.col(key).cast("string"), operation, record).toDF(
            "key", "operation", "record"
        )
    )
