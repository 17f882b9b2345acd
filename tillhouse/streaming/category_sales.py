"""Sliding-window sales per category, updated incrementally from the purchase topic."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import timestamp_literal, utc_now
from tillhouse.operators.joins import enrich_purchases
from tillhouse.operators.messages import (
    fill_event_time,
    select_non_purchases,
    select_purchases,
)
from tillhouse.operators.skew import find_hot_keys
from tillhouse.operators.windows import (
    WindowConfig,
    pane_totals,
    watermarked_pane_sales,
    with_window_date,
)
from tillhouse.schemas import (
    DOUBLE,
    INT,
    LONG,
    SKIPPED_MESSAGE,
    STRING,
    TIMESTAMP,
    schema,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.batch_tables import BatchLog, append_once
from tillhouse.sources.dimensions import Dimensions
from tillhouse.sources.stores import Store
from tillhouse.sources.tables import FolderTable
from tillhouse.sources.topics import Topic, read_log_stream
from tillhouse.streaming.dashboard import Dashboard, create_window_table
from tillhouse.streaming.job import (
    LIVE_TRIGGER,
    TriggerConfig,
    StreamJob,
    for_each_batch,
    read_message_stream,
)

_PANE = schema(
    product_category=STRING,
    purchased_at=TIMESTAMP,
    cnt=LONG,
    total_amount=DOUBLE,
    total_quantity=LONG,
    dimension_version=INT,
)


class CategorySales(StreamJob):
    """Continuously decodes and enriches purchases, and upserts the affected sales windows.

    Each micro-batch is decoded once and enriched with the latest ``dimensions``, so new products
    are picked up without a restart. A second query aggregates the batch totals into windows, which
    stay in Spark's state store until the watermark passes them. Each window records the latest
    ``dimension_version`` that contributed to it and a ``processed_at`` timestamp from ``clock``.

    If ``reports`` is given, every batch also updates that store's window, quarantine and rollup tables.
    """

    default_pace = LIVE_TRIGGER

    def __init__(
        self,
        topic: Topic,
        dimensions: Dimensions,
        folder: str,
        reports: Store | None = None,
        windows: WindowConfig = WindowConfig(),
        clock: Callable[[], datetime] = utc_now,
    ) -> None:
        self.topic = topic
        self.dimensions = dimensions
        self.windows = windows
        self.clock = clock
        self.checkpoint = f"{folder}/checkpoint"
        self._panes = FolderTable(topic.spark, f"{folder}/panes", _PANE)
        self.sales = create_window_table(
            topic.spark, f"{folder}/sales", dimension_version=INT
        )
        self.set_aside = BatchLog(topic.spark, f"{folder}/set_aside", SKIPPED_MESSAGE)
        self.dashboard = reports and Dashboard(reports, folder)

    def writers(self, trigger: TriggerConfig) -> dict[str, DataStreamWriter]:
        if self.dashboard:
            self.dashboard.create_windows()
            self.dashboard.create_rollups()
        return {
            "enriched": for_each_batch(
                read_message_stream(self.topic, trigger), self._enrich
            )
        }

    def followers(self) -> dict[str, DataStreamWriter]:
        # Have Spark archive processed files to keep the source directory listing small.
        archive_options = {
            "cleanSource": "archive",
            "sourceArchiveDir": f"{self._panes.path}_read",
        }
        panes = read_log_stream(
            self.topic.spark, self._panes.path, _PANE, **archive_options
        )
        totals = watermarked_pane_sales(
            panes, self.windows, dimension_version=F.max("dimension_version")
        )
        return {"sales": for_each_batch(totals, self._upsert_windows)}

    def _enrich(self, decoded: DataFrame, batch_id: int) -> None:
        def write_panes() -> None:
            purchases = fill_event_time(select_purchases(decoded))
            version = self.dimensions.latest()
            hot_keys = find_hot_keys(purchases.select("product_id", "customer_id"))
            enriched = enrich_purchases(
                purchases, *self.dimensions.read(version), hot_keys
            )
            panes = pane_totals(enriched, self.windows).withColumn(
                "dimension_version", F.lit(version)
            )
            # One row per category and pane fits in a single file, so the downstream query sees the batch atomically.
            append_once(
                self._panes,
                panes.repartition(1),
                f"{self.checkpoint}/batches/{batch_id}",
            )

        write_skipped_messages = partial(
            self.set_aside.write, select_non_purchases(decoded), batch_id
        )
        run_concurrently(decoded.sparkSession, write_panes, write_skipped_messages)

    def _upsert_windows(self, totals: DataFrame, batch_id: int) -> None:
        updates = with_window_date(totals).withColumn(
            "processed_at", timestamp_literal(self.clock())
        )
        self.sales.upsert(updates, batch_id)
        if self.dashboard:
            self.dashboard.deliver(
                self.sales.read(batch_id + 1, matching=updates.select("window_date")),
                batch_id,
            )
