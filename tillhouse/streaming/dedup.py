"""Streaming deduplication of purchases, regardless of how often or how late duplicates arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.messages import select_purchases
from tillhouse.schemas import PURCHASE_DETAILS, STREAMED_PURCHASE
from tillhouse.sources.batch_tables import BatchLog
from tillhouse.sources.topics import Topic
from tillhouse.streaming.job import (
    TriggerConfig,
    StreamJob,
    for_each_batch,
    read_message_stream,
    with_batch_id,
)


def deduplicate_stream(stream: DataFrame, dedup_key: Column) -> DataFrame:
    """Emit the lowest-offset message for each ``dedup_key``, in the batch where the key first appears.

    An aggregation is used because ``dropDuplicates`` would keep an arbitrary row within a batch and
    shuffle all duplicates to one task. The aggregate is re-emitted for every later duplicate, so it
    tracks batch IDs to detect the first occurrence. The result must be written in update mode.
    """
    other_columns = [name for name in stream.columns if name != "msg_offset"]
    aggregated = (
        with_batch_id(stream, "_batch")
        .groupBy(dedup_key.alias("_identity"))
        .agg(
            F.min(F.struct("_batch", "msg_offset", *other_columns)).alias("first"),
            F.max("_batch").alias("latest"),
        )
    )
    return (
        aggregated.filter(F.col("first._batch") == F.col("latest"))
        .select("first.*")
        .select(*stream.columns)
    )


class PurchaseDeduplication(StreamJob):
    """Appends the first occurrence of each purchase. Purchases without an ID are deduplicated by their fields."""

    def __init__(self, topic: Topic, folder: str) -> None:
        self.topic = topic
        self.checkpoint = f"{folder}/checkpoint"
        self.purchases = BatchLog(topic.spark, f"{folder}/purchases", STREAMED_PURCHASE)

    def writers(self, trigger: TriggerConfig) -> dict[str, DataStreamWriter]:
        purchases = select_purchases(read_message_stream(self.topic, trigger)).select(
            *STREAMED_PURCHASE.names
        )
        dedup_key = F.struct(
            "purchase_id",
            F.when(F.col("purchase_id").isNull(), F.struct(*PURCHASE_DETAILS.names)),
        )
        return {
            "purchases": for_each_batch(
                deduplicate_stream(purchases, dedup_key), self.purchases.write
            )
        }
