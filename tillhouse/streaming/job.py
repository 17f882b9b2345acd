"""Shared support for streaming jobs: triggers, query lifecycle and ``foreachBatch`` sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.functions.dates import interval
from tillhouse.operators.messages import decode_purchases
from tillhouse.session import cached
from tillhouse.sources.topics import Topic


@dataclass(frozen=True)
class TriggerConfig:
    """The trigger interval and the maximum number of topic messages per micro-batch.

    Without an ``interval``, the job processes all available data and stops.
    """

    interval: timedelta | None = None
    max_messages: int | None = None


BACKFILL_TRIGGER = TriggerConfig()
LIVE_TRIGGER = TriggerConfig(timedelta(minutes=10), max_messages=10_000)
_DOWNSTREAM_TRIGGER_INTERVAL = timedelta(seconds=30)


class StreamJob(ABC):
    """Base class for jobs that run one or more streaming queries, checkpointed under ``checkpoint``."""

    checkpoint: str
    default_pace = BACKFILL_TRIGGER

    @abstractmethod
    def writers(self, trigger: TriggerConfig) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by query name and ready to start."""

    def followers(self) -> dict[str, DataStreamWriter]:
        """Return the writers of downstream queries that consume the output of ``writers`` as it arrives."""
        return {}

    def run(self, trigger: TriggerConfig | None = None) -> None:
        """Run until all available data is processed or, with a trigger interval, until stopped.

        If a query fails, the others are stopped and its exception is raised.
        """
        with self.started(trigger) as queries:
            while queries:
                queries = [query for query in queries if not query.awaitTermination(1)]

    @contextmanager
    def started(
        self, trigger: TriggerConfig | None = None
    ) -> Iterator[list[StreamingQuery]]:
        """Start the job's queries and stop them when the context exits.

        Without a trigger interval, downstream queries start after the upstream queries finish.
        """
        trigger = trigger or self.default_pace
        queries = []

        def start_queries(
            writers: dict[str, DataStreamWriter], period: timedelta | None
        ) -> None:
            trigger_args = (
                {"availableNow": True}
                if period is None
                else {"processingTime": interval(period)}
            )
            for name, writer in writers.items():
                queries.append(
                    writer.trigger(**trigger_args).start(
                        checkpointLocation=f"{self.checkpoint}/{name}"
                    )
                )

        try:
            downstream_writers = self.followers()
            start_queries(self.writers(trigger), trigger.interval)
            if downstream_writers and trigger.interval is None:
                for query in queries:
                    query.awaitTermination()
            start_queries(
                downstream_writers,
                trigger.interval
                and min(trigger.interval, _DOWNSTREAM_TRIGGER_INTERVAL),
            )
            yield queries
        finally:
            for query in queries:
                query.stop()


def read_message_stream(topic: Topic, trigger: TriggerConfig) -> DataFrame:
    """Read the purchase topic as a stream of decoded messages, keeping the raw payload only for non-purchases."""
    decoded = decode_purchases(topic.stream(trigger.max_messages))
    return decoded.withColumn(
        "payload", F.when(F.col("kind") != "purchase", F.col("payload"))
    )


def with_batch_id(stream: DataFrame, name: str) -> DataFrame:
    """Add the micro-batch ID as column ``name``. Unlike the batch timestamp, it is monotonic across clock changes."""

    # Spark exposes the batch ID as a local property on each task, but has no built-in function to read it.
    @F.arrow_udf("long")
    def batch_id(rows: pa.Array) -> pa.Array:
        return pa.repeat(
            int(TaskContext.get().getLocalProperty("streaming.sql.batchId")), len(rows)
        )

    return stream.withColumn(name, batch_id.asNondeterministic()(F.lit(True)))


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return an update-mode writer that calls ``handler`` on each non-empty batch, cached to avoid recomputation."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # A full count also forces every partition of a stateful query to commit its state.
            if batch.count():
                handler(batch, batch_id)

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)
