"""Sliding-window sales aggregations by category, for batch and streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import floor_time, interval, to_micros
from tillhouse.functions.labels import first_matching_label
from tillhouse.functions.money import sale_amount
from tillhouse.operators.ordering import (
    latest_per_key,
    max_before,
    with_running_aggregates,
)
from tillhouse.session import checkpointed

WINDOW_KEY = ("product_category", "window_start")

# The years that a report store with 32-bit unsigned timestamps can hold.
_SUPPORTED_YEAR_RANGE = (1970, 2105)


@dataclass(frozen=True)
class WindowConfig:
    """Sliding window settings: duration (``size``), slide interval (``slide``) and watermark delay (``lateness``)."""

    size: timedelta = timedelta(hours=1)
    slide: timedelta = timedelta(minutes=10)
    lateness: timedelta = timedelta(minutes=10)

    def of(self, time_col: str) -> Column:
        """Return the sliding-window grouping column for ``time_col``."""
        return F.window(time_col, interval(self.size), interval(self.slide))


def pane_totals(
    purchases: DataFrame, config: WindowConfig = WindowConfig(), weighted: bool = False
) -> DataFrame:
    """Pre-aggregate a batch of purchases by category and pane, a non-overlapping slice between window boundaries.

    This way panes, rather than individual purchases, are replicated into each overlapping window. A pane's
    ``purchased_at`` is the timestamp of its latest purchase.
    """
    pane_size = timedelta(
        microseconds=gcd(to_micros(config.size), to_micros(config.slide))
    )
    measures = {"purchased_at": F.max("purchased_at"), **_measures(weighted)}
    return (
        purchases.filter(F.col("purchased_at").isNotNull())
        .groupBy(
            "product_category", floor_time("purchased_at", pane_size).alias("pane")
        )
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .drop("pane")
    )


def sliding_category_sales(
    purchases: DataFrame, config: WindowConfig = WindowConfig(), weighted: bool = False
) -> DataFrame:
    """Count and sum a batch of purchases per ``product_category`` and window."""
    return _aggregate_by_window(
        pane_totals(purchases, config, weighted), config, _pane_sums()
    )


def watermarked_category_sales(
    stream: DataFrame, config: WindowConfig = WindowConfig(), weighted: bool = False
) -> DataFrame:
    """Compute the running totals of ``sliding_category_sales`` on a stream.

    A window's state is evicted, and its late purchases are dropped, once the stream has seen an event time
    ``lateness`` past the window's end.
    """
    return _aggregate_by_window(
        _with_watermark(stream, config), config, _measures(weighted)
    )


def watermarked_pane_sales(
    panes: DataFrame, config: WindowConfig = WindowConfig(), **extra_aggs: Column
) -> DataFrame:
    """Compute ``watermarked_category_sales``, plus any ``extra_aggs``, from a stream of ``pane_totals``."""
    return _aggregate_by_window(
        _with_watermark(panes, config), config, _pane_sums() | extra_aggs
    )


def with_window_date(windows: DataFrame) -> DataFrame:
    """Add the UTC date on which each window starts."""
    return windows.withColumn("window_date", F.to_date("window_start"))


def get_latest_windows(window_log: DataFrame) -> DataFrame:
    """Return the latest version of each window in a log of running totals."""
    return latest_per_key(window_log, WINDOW_KEY, ["processed_at"])


def compact_window_log(window_log: DataFrame) -> DataFrame:
    """Return each window's latest version, like ``get_latest_windows``, with its count of distinct ``versions``."""
    value_cols = [
        name for name in window_log.columns if name not in (*WINDOW_KEY, "processed_at")
    ]
    return (
        window_log.distinct()
        .groupBy(*WINDOW_KEY)
        .agg(
            F.max(F.struct("processed_at", *value_cols)).alias("newest"),
            F.count("*").alias("versions"),
        )
        .select(*WINDOW_KEY, "newest.*", "versions")
        .select(*window_log.columns, "versions")
    )


def window_rejection_reason() -> Column:
    """Return the reason a strictly typed report table would reject a window row, or null if the row is valid."""
    is_in_range = F.year("window_start").between(*_SUPPORTED_YEAR_RANGE) & F.year(
        "window_end"
    ).between(*_SUPPORTED_YEAR_RANGE)
    return first_matching_label(
        {
            "null_amount": F.col("total_amount").isNull(),
            "negative_count": F.col("cnt") < 0,
            "time_out_of_range": ~is_in_range,
        }
    )


def find_late_purchases(
    purchases: DataFrame, config: WindowConfig = WindowConfig()
) -> DataFrame:
    """Return purchases that arrive more than ``lateness`` behind the maximum event time seen before them.

    ``closed_windows`` counts each purchase's windows that the watermark may already have closed.
    """
    events = checkpointed(
        purchases.select("msg_offset", F.col("purchased_at").alias("event_time"))
    )
    events_with_max_time = with_running_aggregates(
        events, ["msg_offset"], high_mark=max_before("event_time")
    )
    watermark = F.col("high_mark") - config.lateness
    last_window_end = floor_time("event_time", config.slide) + config.size
    window_ends = F.sequence(last_window_end, "event_time", F.lit(-config.slide))
    return events_with_max_time.filter(F.col("event_time") < watermark).select(
        "*",
        F.timestamp_diff("SECOND", "event_time", "high_mark").alias("seconds_behind"),
        F.size(
            F.filter(
                window_ends,
                lambda end: (end > F.col("event_time")) & (end <= watermark),
            )
        ).alias("closed_windows"),
    )


def _measures(weighted: bool) -> dict[str, Column]:
    return {
        "cnt": F.count("*"),
        "total_amount": F.sum(sale_amount(weighted)),
        "total_quantity": F.sum("quantity"),
    }


def _pane_sums() -> dict[str, Column]:
    return {name: F.sum(name) for name in _measures(weighted=False)}


def _with_watermark(stream: DataFrame, config: WindowConfig) -> DataFrame:
    return stream.withWatermark("purchased_at", interval(config.lateness))


def _aggregate_by_window(
    df: DataFrame, config: WindowConfig, measures: dict[str, Column]
) -> DataFrame:
    aggregates = (measure.alias(name) for name, measure in measures.items())
    totals = df.groupBy("product_category", config.of("purchased_at")).agg(*aggregates)
    return totals.select(
        "product_category",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *measures,
    )
