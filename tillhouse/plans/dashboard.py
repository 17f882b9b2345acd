"""Load the dashboard tables and apply their retention policies.

Rows expire only when an expiry job is run with a reference time. The job records each table's
retention cutoff, its *horizon*, so that later loads do not reinsert expired rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import to_utc, timestamp_literal
from tillhouse.operators.rollups import ROLLUPS
from tillhouse.session import cached, checkpointed
from tillhouse.sources.stores import Store
from tillhouse.sources.tables import collect_distinct_dates, date_filter

Horizons = Mapping[str, datetime]

WINDOWS = "category_windows"
QUARANTINE = "quarantined_windows"
_HORIZONS = "retention_horizons"

WINDOW_RETENTION_DAYS = 30
ROLLUP_RETENTION_DAYS = {
    "top_categories": 90,
    "hourly_sales_patterns": 90,
    "weekly_sales_patterns": 90,
    "monthly_sales_trends": 365,
}


def reload_rollups(store: Store, measures: DataFrame) -> None:
    """Reload the four rollup tables from the ``measures`` of all windows, excluding expired rows."""
    horizons = read_horizons(store)
    with cached(measures):
        store.reload_all(
            **{
                name: filter_unexpired(name, rollup(measures), horizons)
                for name, rollup in ROLLUPS.items()
            }
        )


def expire_rollups(
    store: Store,
    now: datetime,
    retention_days: Mapping[str, int] = ROLLUP_RETENTION_DAYS,
) -> None:
    """Delete rollup rows last updated at or before their table's retention cutoff."""
    horizons = _advance_horizons(store, now, retention_days)
    store.reload_all(
        **{
            name: filter_unexpired(name, store.read(name), horizons)
            for name in retention_days
            if store.has(name)
        }
    )


def expire_windows(
    store: Store, now: datetime, retention_days: int = WINDOW_RETENTION_DAYS
) -> None:
    """Delete delivered and quarantined windows that ended at least ``retention_days`` ago. Rollups still count them."""
    horizons = _advance_horizons(
        store, now, {WINDOWS: retention_days, QUARANTINE: retention_days}
    )
    for name in filter(store.has, (WINDOWS, QUARANTINE)):
        existing = store.read(name)
        if affected_dates := collect_distinct_dates(
            existing.filter(F.col("window_end") <= timestamp_literal(horizons[name])),
            "window_date",
        ):
            retained = filter_unexpired(
                name,
                existing.filter(date_filter("window_date", affected_dates)),
                horizons,
            )
            store.replace_dates(
                name, checkpointed(retained), "window_date", affected_dates
            )


def read_combined_rollups(store: Store) -> DataFrame:
    """Return the union of the four rollup tables, keyed by ``rollup_name``, ``bucket`` and category."""
    rollup_specs = {
        "top": ("top_categories", "category_rank", F.lit(None)),
        "hourly": ("hourly_sales_patterns", "hour_of_day", F.col("avg_sales")),
        "weekly": ("weekly_sales_patterns", "day_of_week", F.col("avg_sales")),
        "monthly": ("monthly_sales_trends", "year_month", F.col("total_amount")),
    }
    rollups = (
        store.read(table).select(
            F.lit(name).alias("rollup_name"),
            F.col(bucket_col).cast("string").alias("bucket"),
            "product_category",
            "total_cnt",
            amount.cast("double").alias("amount"),
            "updated_at",
        )
        for name, (table, bucket_col, amount) in rollup_specs.items()
    )
    return reduce(DataFrame.union, rollups)


def read_horizons(store: Store) -> dict[str, datetime]:
    """Return the recorded retention cutoffs by table name."""
    return (
        store.read(_HORIZONS).toArrow().to_pylist()[0] if store.has(_HORIZONS) else {}
    )


def filter_unexpired(name: str, df: DataFrame, horizons: Horizons) -> DataFrame:
    """Return the rows newer than the retention cutoff of table ``name``, or all rows if it has none."""
    timestamp_col = F.col("updated_at" if name in ROLLUPS else "window_end")
    return (
        df.filter(timestamp_col > timestamp_literal(horizons[name]))
        if name in horizons
        else df
    )


def _advance_horizons(
    store: Store, now: datetime, retention_days: Mapping[str, int]
) -> Horizons:
    horizons = read_horizons(store)
    for name, days in retention_days.items():
        cutoff = to_utc(now) - timedelta(days=days)
        horizons[name] = max(cutoff, horizons.get(name, cutoff))
    single_row = store.spark.range(1, numPartitions=1)
    store.reload(
        _HORIZONS,
        single_row.select(
            *(
                timestamp_literal(horizon).alias(name)
                for name, horizon in horizons.items()
            )
        ),
    )
    return horizons
