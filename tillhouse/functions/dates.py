"""Date and time helpers. All of them use UTC, the library's session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(timezone.utc)


def to_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are treated as UTC regardless of the system time zone."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def utc_date(dt: datetime) -> date:
    """Return the UTC date of ``dt``."""
    return to_utc(dt).date()


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a timestamp literal."""
    return F.lit(to_utc(dt))


def month_label(timestamp_col: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.date_format(timestamp_col, "yyyy-MM")


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def interval(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def floor_time(timestamp_col: Column | str, step: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``step`` since the Unix epoch."""
    epoch_micros = F.unix_micros(timestamp_col)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(step)))
    )
