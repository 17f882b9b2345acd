"""Incremental, per-date updates of the dashboard tables in a reporting store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillhouse.operators.rollups import (
    HOUR_KEY,
    MEASURES_SCHEMA,
    ROLLUPS,
    hourly_measures,
    window_measures,
)
from tillhouse.operators.windows import WINDOW_KEY, window_rejection_reason
from tillhouse.plans.dashboard import (
    QUARANTINE,
    WINDOWS,
    reload_rollups,
    read_horizons,
    filter_unexpired,
)
from tillhouse.plans.maintenance import write_with_quarantine
from tillhouse.schemas import DATED_WINDOW, STRING, schema
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.batch_tables import UpsertTable
from tillhouse.sources.stores import Store
from tillhouse.sources.tables import collect_distinct_dates, empty_table


def create_window_table(
    spark: SparkSession, path: str, **extra_columns: DataType
) -> UpsertTable:
    """Create a per-job table for the latest version of each window, partitioned by date."""
    keys = ("window_date", *WINDOW_KEY)
    return UpsertTable(
        spark,
        path,
        schema(DATED_WINDOW, **extra_columns),
        keys,
        F.unix_date("window_date"),
    )


class Dashboard:
    """Maintains the window table, its quarantine table and the four rollup tables in ``store``.

    Rollups are derived from hourly aggregates per category, stored under ``folder``. Each batch recomputes
    only the hours it contains. A rollup row takes ``updated_at`` from its latest window, so rows unaffected
    by a batch keep their timestamp and are not reinserted after they expire.
    """

    def __init__(self, store: Store, folder: str) -> None:
        self.store = store
        month = F.unix_date(F.trunc("hour_start", "month"))
        self.hours = UpsertTable(
            store.spark, f"{folder}/hours", MEASURES_SCHEMA, HOUR_KEY, month
        )

    def create_rollups(self) -> None:
        """Create the rollup tables if any is missing, so they can be read before the first batch."""
        if not all(map(self.store.has, ROLLUPS)):
            reload_rollups(self.store, self.hours.read())

    def create_windows(self) -> None:
        """Create the window and quarantine tables if missing, so they can be read before the first batch."""
        for name, table_schema in {
            WINDOWS: DATED_WINDOW,
            QUARANTINE: schema(DATED_WINDOW, reason=STRING),
        }.items():
            if not self.store.has(name):
                self.store.replace_dates(
                    name,
                    empty_table(self.store.spark, table_schema),
                    "window_date",
                    [None],
                )

    def deliver(self, windows: DataFrame, batch_id: int) -> None:
        """Overwrite the dates present in ``windows`` and refresh the rollups.

        ``windows`` must contain all current windows for those dates. Invalid windows are quarantined
        and excluded from the rollups.
        """
        with cached(windows.select(*DATED_WINDOW.names)) as current:
            dates = collect_distinct_dates(current, "window_date")
            retention_cutoffs = read_horizons(self.store)

            def overwrite_dates(name: str, df: DataFrame) -> None:
                self.store.replace_dates(
                    name,
                    filter_unexpired(name, df, retention_cutoffs),
                    "window_date",
                    dates,
                )

            sinks = partial(overwrite_dates, WINDOWS), partial(
                overwrite_dates, QUARANTINE
            )
            run_concurrently(
                self.store.spark,
                partial(
                    write_with_quarantine, current, window_rejection_reason(), *sinks
                ),
                partial(
                    self.refresh_rollups,
                    current.filter(window_rejection_reason().isNull()),
                    batch_id,
                ),
            )

    def refresh_rollups(self, windows: DataFrame, batch_id: int) -> None:
        """Upsert the hourly aggregates of ``windows`` and reload the rollups.

        ``windows`` must contain all current windows for each category and hour it covers.
        """
        self.hours.upsert(hourly_measures(window_measures(windows)), batch_id)
        reload_rollups(self.store, self.hours.read(before=batch_id + 1))
