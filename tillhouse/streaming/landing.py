"""Streaming ingestion jobs that write one row per message."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.cleaning import with_purchase_date
from tillhouse.operators.joins import enrich_purchases
from tillhouse.operators.messages import (
    fill_event_time,
    select_non_purchases,
    select_purchases,
)
from tillhouse.schemas import (
    BOOLEAN,
    SKIPPED_MESSAGE,
    STREAMED_PURCHASE,
    STRING,
    TIMESTAMP,
    schema,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.arrivals import note_arrival
from tillhouse.sources.batch_tables import BatchLog, append_once
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import FolderTable
from tillhouse.sources.topics import Topic
from tillhouse.streaming.job import (
    TriggerConfig,
    StreamJob,
    for_each_batch,
    read_message_stream,
)

_ENRICHED = schema(
    STREAMED_PURCHASE,
    time_filled=BOOLEAN,
    product_name=STRING,
    product_category=STRING,
    email=STRING,
    customer_since=TIMESTAMP,
)


class PurchaseLanding(StreamJob):
    """Ingests every purchase message into RAW, partitioned by purchase date, exactly once across restarts.

    Tombstones and corrupt messages from the same decoded batch are written to ``set_aside``. New files
    are queued for promotion.
    """

    def __init__(self, topic: Topic, lake: Lake) -> None:
        self.topic = topic
        self.checkpoint = lake.stream_folder("purchase_landing")
        self.purchases = lake.raw("purchases")
        self.set_aside = BatchLog(
            lake.spark, f"{lake.set_aside.root}/messages", SKIPPED_MESSAGE
        )

    def writers(self, trigger: TriggerConfig) -> dict[str, DataStreamWriter]:
        return {
            "purchases": for_each_batch(
                read_message_stream(self.topic, trigger), self._apply
            )
        }

    def _apply(self, decoded: DataFrame, batch_id: int) -> None:
        purchases = with_purchase_date(select_purchases(decoded))
        staging_path = f"{self.checkpoint}/batches/{batch_id}"
        run_concurrently(
            decoded.sparkSession,
            lambda: append_once(
                self.purchases,
                purchases,
                staging_path,
                partial(note_arrival, self.purchases),
            ),
            lambda: self.set_aside.write(select_non_purchases(decoded), batch_id),
        )


class PurchaseEnrichment(StreamJob):
    """Writes every purchase enriched with an event time and its product and customer attributes."""

    def __init__(
        self, topic: Topic, products: DataFrame, customers: DataFrame, folder: str
    ) -> None:
        self.topic = topic
        self.products = products
        self.customers = customers
        self.checkpoint = f"{folder}/checkpoint"
        self.purchases = FolderTable(topic.spark, f"{folder}/purchases", _ENRICHED)

    def writers(self, trigger: TriggerConfig) -> dict[str, DataStreamWriter]:
        purchases = fill_event_time(
            select_purchases(read_message_stream(self.topic, trigger))
        )
        return {
            "purchases": self.purchases.stream_writer(
                enrich_purchases(purchases, self.products, self.customers)
            )
        }
