"""Wall-clock arithmetic on ``timestamp_ntz`` values.

``date_trunc`` and ``date_format`` convert these timestamps through the session time zone and shift those that
fall into a daylight-saving gap. These helpers avoid that, so results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive range of trip durations, in minutes, that a working meter could plausibly record.
PLAUSIBLE_MINUTES = (1, 180)

EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01'"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the audit columns."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def micros_between(start: str, end: str) -> Column:
    """Return the time between two timestamp columns in integer microseconds."""
    return F.expr(f"bigint({_micros_sql(start, end)})")


def minutes_between(start: str, end: str) -> Column:
    """Return the time between two timestamp columns in minutes, at full precision."""
    return F.expr(f"{_seconds_sql(start, end)} / 60")


def duration_sql(start: str, end: str) -> str:
    """Return SQL for the minutes between two timestamp columns, rounded to two decimals (half to even)."""
    return f"rint({_micros_sql(start, end)} / 600000) / 100"


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC ``timestamp_ntz``."""
    return F.timestamp_add("MILLISECOND", millis, F.expr(EPOCH_SQL))


def epoch_millis(column: str) -> Column:
    """Convert a UTC ``timestamp_ntz`` column to integer epoch milliseconds."""
    return F.expr(f"floor({_micros_sql(EPOCH_SQL, column)} / 1000)")


def month_of(timestamp: Column) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def month_number(timestamp: Column) -> Column:
    """Return a month index in which consecutive months differ by one, including across year boundaries."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def month_label(day: Column) -> Column:
    """Format a date as ``YYYY-MM``. Group by :func:`month_of` first, since strings are more expensive than dates."""
    return F.substring(day.cast("string"), 1, 7)


def pickup_date() -> Column:
    """Derive ``pickup_date`` for a silver trip."""
    return F.expr("date(pickup_datetime) AS pickup_date")


def pickup_month() -> Column:
    """Derive ``pickup_month`` for a silver trip, as the first day of the month."""
    return month_of(F.col("pickup_datetime")).alias("pickup_month")


def trip_minutes() -> Column:
    """Return a silver trip's duration in minutes, at full precision."""
    return minutes_between("pickup_datetime", "dropoff_datetime")


def has_plausible_duration() -> Column:
    """Check whether a silver trip's duration is within :data:`PLAUSIBLE_MINUTES`; null if the dropoff is null."""
    # Timestamp subtraction is expensive, and a filter with two comparisons would evaluate it twice.
    lower, upper = (f"INTERVAL {minutes} MINUTES" for minutes in PLAUSIBLE_MINUTES)
    midpoint = f"({upper} + {lower}) / 2"
    half_width = f"({upper} - {lower}) / 2"
    return F.expr(
        f"abs(dropoff_datetime - pickup_datetime - {midpoint}) <= {half_width}"
    )


def _seconds_sql(start: str, end: str) -> str:
    return f"double(CAST({end} - {start} AS decimal(18, 6)))"


def _micros_sql(start: str, end: str) -> str:
    return f"rint({_seconds_sql(start, end)} * 1000000)"
