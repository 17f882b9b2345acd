"""Message topics backed by Kafka or a folder. Both expose ``msg_offset``, ``broker_ts`` and ``payload``."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.schemas import MESSAGE
from tillhouse.sources import paths
from tillhouse.sources.tables import empty_table

_MAX_KAFKA_PARTITIONS = 65_536


def read_log_stream(
    spark: SparkSession, path: str, schema: StructType, **options: int | str
) -> DataFrame:
    """Read a folder of Parquet files as a stream, oldest file first. The folder is created if missing.

    ``options`` are passed to Spark's file source, where ``maxFilesPerTrigger`` limits the micro-batch size.
    """
    if not paths.exists(spark, path):
        empty_table(spark, schema).write.parquet(path, mode="append")
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(path, recursiveFileLookup=True)
    )


class Topic(ABC):
    """An append-only log of unkeyed UTF-8 messages."""

    spark: SparkSession

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    @abstractmethod
    def stream(self, max_messages: int | None = None) -> DataFrame:
        """Read the topic as a stream, in micro-batches of about ``max_messages``."""

    @abstractmethod
    def publish(self, messages_df: DataFrame, batch_id: str) -> None:
        """Append the ``payload`` column of ``messages_df``. ``batch_id`` identifies the batch across retries."""


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic stored as Parquet files, for archives, backfills and running without a broker.

    Published batches are written as files of at most ``segment_size`` messages, and micro-batches are
    split on file boundaries. If ``segment_size`` is unset, it is inferred from the files when a stream
    starts. A ``max_messages`` smaller than the segment size raises ``ValueError``.
    """

    spark: SparkSession
    path: str
    segment_size: int | None = None

    def read(self) -> DataFrame:
        if not paths.exists(self.spark, self.path):
            return empty_table(self.spark, MESSAGE)
        return self.spark.read.schema(MESSAGE).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self, max_messages: int | None = None) -> DataFrame:
        if not max_messages:
            return read_log_stream(self.spark, self.path, MESSAGE)
        max_segment_size = self.segment_size or self._largest_segment() or max_messages
        if max_segment_size > max_messages:
            raise ValueError(
                f"{self.path} has files of {max_segment_size} messages, so batches cannot stay within {max_messages}"
            )
        return read_log_stream(
            self.spark,
            self.path,
            MESSAGE,
            maxFilesPerTrigger=max_messages // max_segment_size,
        )

    def publish(self, messages_df: DataFrame, batch_id: str) -> None:
        """Append messages with increasing, non-consecutive offsets. An already committed batch is skipped."""
        start_offset = self._next_offset()
        offset = start_offset + F.monotonically_increasing_id()
        self._deliver(
            messages_df.withColumns(
                {"msg_offset": offset, "broker_ts": F.current_timestamp()}
            ),
            batch_id,
            start_offset,
        )

    def archive(self, messages_df: DataFrame, batch_id: str) -> None:
        """Append the next batch from another topic, preserving its offsets and broker timestamps."""
        self._deliver(messages_df, batch_id, self._next_offset())

    def _deliver(
        self, messages_df: DataFrame, batch_id: str, start_offset: int
    ) -> None:
        """Write a batch to a hidden temporary folder, then rename it so that it becomes visible atomically."""
        batch_path = f"{self.path}/{batch_id}"
        temp_path = f"{self.path}/_unfinished/{batch_id}"
        if not paths.exists(self.spark, batch_path):
            paths.overwrite_json(
                self.spark, f"{self.path}/_latest", [batch_id, start_offset]
            )
            writer = messages_df.select(*MESSAGE.names).write.option(
                "maxRecordsPerFile", self.segment_size or 0
            )
            writer.parquet(temp_path, mode="overwrite")
            paths.set_mtimes_in_name_order(self.spark, temp_path)
            paths.put_in_place(self.spark, temp_path, batch_path)

    def _next_offset(self) -> int:
        """Return the next offset from the latest batch, or from a full scan if ``_latest`` is missing or corrupt."""
        batch_id, start_offset = paths.read_json(
            self.spark, f"{self.path}/_latest"
        ) or ("", 0)
        if not paths.exists(self.spark, f"{self.path}/{batch_id}"):
            return start_offset
        latest_batch_df = FolderTopic(self.spark, f"{self.path}/{batch_id}").read()
        return latest_batch_df.select(
            F.greatest(F.max("msg_offset") + 1, F.lit(start_offset))
        ).first()[0]

    def _largest_segment(self) -> int | None:
        """Return the maximum number of messages in any file.

        Streams read files in modification time order, so this raises if that differs from offset order.
        """
        file_columns = F.col("_metadata.file_path"), F.col(
            "_metadata.file_modification_time"
        ).alias("written")
        messages_df = self.read()
        if not messages_df.inputFiles():
            return None
        file_stats_df = messages_df.groupBy(*file_columns).agg(
            F.min("msg_offset"), F.max("msg_offset"), F.count("*")
        )
        window = Window.orderBy("first")
        is_out_of_order = (F.lag("last").over(window) > F.col("first")) | (
            F.lag("written").over(window) >= F.col("written")
        )
        checked_df = file_stats_df.toDF(
            "path", "written", "first", "last", "size"
        ).select("size", is_out_of_order.alias("overtakes"))
        max_segment_size, any_out_of_order = checked_df.select(
            F.max("size"), F.max("overtakes")
        ).first()
        if any_out_of_order:
            raise ValueError(
                f"The files of {self.path} are not in offset order, so batches cannot be cut between them"
            )
        return max_segment_size


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic with at-least-once publishing. Requires the ``spark-sql-kafka-0-10`` package.

    Streams start at the earliest offset unless ``options`` sets ``startingOffsets``.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self.source_options()).load()
        )

    def stream(self, max_messages: int | None = None) -> DataFrame:
        options = self.source_options(max_messages)
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages_df: DataFrame, batch_id: str) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        messages_df.select(F.col("payload").alias("value")).write.format(
            "kafka"
        ).options(**options).save()

    def source_options(self, max_messages: int | None = None) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # Without this, a topic with one partition would be decoded by one task.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        if max_messages:
            options["maxOffsetsPerTrigger"] = str(max_messages)
        return {**options, **self.options}


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. ``msg_offset`` is unique per topic and increases within each partition."""
    return records_df.select(
        (F.col("offset") * _MAX_KAFKA_PARTITIONS + F.col("partition")).alias(
            "msg_offset"
        ),
        F.col("timestamp").alias("broker_ts"),
        F.col("value").cast("string").alias("payload"),
    )
