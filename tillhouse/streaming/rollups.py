"""Streaming job that refreshes the dashboard rollups from new and updated window rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.windows import get_latest_windows, with_window_date
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.stores import Store
from tillhouse.streaming.dashboard import Dashboard, create_window_table
from tillhouse.streaming.job import TriggerConfig, StreamJob, for_each_batch


class RollupRefresh(StreamJob):
    """Reloads the four rollup tables in ``store`` after each micro-batch from a log of window rows.

    Window rows are running totals and may arrive out of order, so they cannot simply be summed. Each batch reads
    stored windows only for the affected dates and recomputes those dates from the latest version of each window.
    """

    def __init__(self, window_rows: DataFrame, store: Store, folder: str) -> None:
        self.window_rows = window_rows
        self.checkpoint = f"{folder}/checkpoint"
        self.windows = create_window_table(store.spark, f"{folder}/windows")
        self.dashboard = Dashboard(store, folder)

    def run(self, trigger: TriggerConfig | None = None) -> None:
        super().run(trigger)
        self.dashboard.create_rollups()

    def writers(self, trigger: TriggerConfig) -> dict[str, DataStreamWriter]:
        if trigger.interval:
            self.dashboard.create_rollups()
        return {
            "rollups": for_each_batch(with_window_date(self.window_rows), self._apply)
        }

    def _apply(self, incoming: DataFrame, batch_id: int) -> None:
        existing = self.windows.read(
            before=batch_id, matching=incoming.select("window_date", "product_category")
        )
        with cached(get_latest_windows(existing.unionByName(incoming))) as windows:
            run_concurrently(
                incoming.sparkSession,
                lambda: self.windows.upsert(windows, batch_id),
                lambda: self.dashboard.refresh_rollups(windows, batch_id),
            )
