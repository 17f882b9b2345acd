"""Daily sales net of cancellations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.money import line_total
from tillhouse.operators.messages import fill_event_time
from tillhouse.schemas import DATE, DOUBLE, LONG, schema
from tillhouse.sources.batch_tables import UpsertTable
from tillhouse.sources.topics import Topic
from tillhouse.streaming.job import (
    TriggerConfig,
    StreamJob,
    for_each_batch,
    read_message_stream,
    with_batch_id,
)

_TOTALS = {
    "purchases": LONG,
    "cancelled": LONG,
    "gross_revenue": DOUBLE,
    "net_revenue": DOUBLE,
}
_DAY = schema(purchase_date=DATE, **_TOTALS)


class NetSales(StreamJob):
    """Matches tombstones to their purchases, regardless of arrival order, and maintains daily totals.

    The state store holds the first purchase and first tombstone for each ID. Each batch converts its
    state changes into deltas for the affected dates, so the work per batch does not grow with history.
    """

    def __init__(self, topic: Topic, folder: str) -> None:
        self.topic = topic
        self.checkpoint = f"{folder}/checkpoint"
        self.days = UpsertTable(topic.spark, f"{folder}/days", _DAY, ("purchase_date",))

    def writers(self, trigger: TriggerConfig) -> dict[str, DataStreamWriter]:
        decoded = read_message_stream(self.topic, trigger)
        return {
            "days": for_each_batch(
                _compute_daily_deltas(_aggregate_purchase_states(decoded)), self._apply
            )
        }

    def _apply(self, deltas: DataFrame, batch_id: int) -> None:
        self.days.accumulate(deltas, batch_id, **dict.fromkeys(_TOTALS, F.sum))


def _aggregate_purchase_states(decoded: DataFrame) -> DataFrame:
    """Aggregate messages into one row per purchase ID. Purchases without an ID are grouped by date and batch."""
    is_purchase = F.col("kind") == "purchase"
    is_id_null = F.col("purchase_id").isNull()
    dated = fill_event_time(decoded.filter(is_purchase | ~is_id_null)).withColumns(
        {
            "purchase_date": F.to_date("purchased_at"),
            "paid": F.coalesce(line_total(), F.lit(0.0)),
        }
    )
    events = with_batch_id(
        dated.select("purchase_id", "kind", "msg_offset", "purchase_date", "paid"),
        "batch",
    )
    return events.groupBy(
        "purchase_id", F.when(is_id_null, F.struct("purchase_date", "batch"))
    ).agg(
        F.min(
            F.when(
                is_purchase, F.struct("batch", "msg_offset", "purchase_date", "paid")
            )
        ).alias("first"),
        F.min(F.when(~is_purchase, F.col("batch"))).alias("marked_at"),
        F.max("batch").alias("latest"),
        F.sum(F.when(is_id_null, 1)).alias("anonymous_purchases"),
        F.sum(F.when(is_id_null, F.col("paid"))).alias("anonymous_paid"),
    )


def _compute_daily_deltas(states: DataFrame) -> DataFrame:
    """Compute the change in daily totals for each updated purchase state."""
    purchase_batch_id = F.col("first.batch")
    latest_batch_id = F.col("latest")
    is_new_purchase = purchase_batch_id == latest_batch_id
    is_newly_cancelled = F.col("marked_at").isNotNull() & (
        F.greatest(purchase_batch_id, "marked_at") == latest_batch_id
    )
    amount = F.coalesce("anonymous_paid", "first.paid")
    return states.filter(
        F.col("first").isNotNull() & (is_new_purchase | is_newly_cancelled)
    ).select(
        "first.purchase_date",
        F.when(is_new_purchase, F.coalesce("anonymous_purchases", F.lit(1)))
        .otherwise(0)
        .alias("purchases"),
        is_newly_cancelled.cast("long").alias("cancelled"),
        F.when(is_new_purchase, amount).otherwise(0.0).alias("gross_revenue"),
        F.when(~is_newly_cancelled, amount)
        .when(~is_new_purchase, -amount)
        .otherwise(0.0)
        .alias("net_revenue"),
    )
