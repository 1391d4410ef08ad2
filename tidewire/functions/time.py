"""Conversions between timetokens and UTC time.

A timetoken counts 100 ns ticks since the Unix epoch. Its 17 digits exceed double precision, so this
module uses integer arithmetic, which also keeps results independent of the session time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

TICKS_PER_MICROSECOND = 10

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_div(value: Column, divisor: int) -> Column:
    """Divide and round towards negative infinity, so that pre-epoch times are bucketed correctly."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )


def event_period(length: int, timetoken: str = "timetoken") -> Column:
    """Return the index, counted from the epoch, of the timetoken's tumbling window of ``length`` microseconds."""
    return floor_div(F.col(timetoken), length * TICKS_PER_MICROSECOND)


def event_micros(timetoken: str = "timetoken") -> Column:
    """Convert a timetoken to whole microseconds since the epoch."""
    return event_period(1, timetoken)


def event_time(timetoken: str = "timetoken") -> Column:
    """Convert a timetoken to a timestamp."""
    return F.timestamp_micros(event_micros(timetoken))


def event_period_start(length: int, timetoken: str = "timetoken") -> Column:
    """Return the start timestamp of the timetoken's tumbling window of ``length`` microseconds."""
    return F.timestamp_micros(event_period(length, timetoken) * length)


def event_date(timetoken: str = "timetoken") -> Column:
    """Return the UTC date of a timetoken."""
    return day_number_to_date(event_period(DAY, timetoken))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return day_number_to_date(floor_div(F.unix_micros(timestamp), DAY))


def day_number_to_date(epoch_day: Column) -> Column:
    """Convert days since 1970-01-01 to a date."""
    return F.date_from_unix_date(epoch_day.cast("int"))


def day_number(iso_date: str) -> int | None:
    """Convert an ISO date to days since 1970-01-01, or ``None`` if it is invalid or outside the years 1 to 9999."""
    try:
        return (date.fromisoformat(iso_date) - date(1970, 1, 1)).days
    except ValueError:
        return None


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def timestamp_to_timetoken(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a timetoken, returning null on 64-bit overflow."""
    return F.try_multiply(F.unix_micros(timestamp), F.lit(TICKS_PER_MICROSECOND))


def timestamp_ntz_to_timetoken(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to a timetoken."""
    seconds = (timestamp_ntz - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(20, 6)"
    )
    return (seconds * (SECOND * TICKS_PER_MICROSECOND)).try_cast("bigint")
