"""Time arithmetic that is independent of the session time zone.

Spark's calendar functions (``to_date``, ``date_trunc``, casts) use the session time zone. The
feeds are reported in UTC, so these helpers work on microseconds since the epoch instead.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
TEN_MINUTES = timedelta(minutes=10)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

UTC = "UTC"

# 1970-01-01 was a Thursday, so weeks begin four days after the epoch.
_FIRST_MONDAY = 4 * DAY
_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for ``window`` and ``withWatermark``."""
    return f"{to_micros(duration)} microseconds"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp, regardless of clock changes such as DST."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds elapsed between two timestamps, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), to_micros(MILLISECOND))


def period_number(timestamp: Column | str, size: timedelta) -> Column:
    """Return the number of whole periods of ``size`` between the epoch and the timestamp."""
    return floor_div(F.unix_micros(timestamp), to_micros(size))


def period_start(
    timestamp: Column | str, size: timedelta, offset: timedelta = timedelta(0)
) -> Column:
    """Return the inclusive start of the UTC period of ``size`` containing the timestamp."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros - to_micros(offset), F.lit(to_micros(size)))
    )


def period_end(timestamp: Column | str, size: timedelta) -> Column:
    """Return the exclusive end of the UTC period of ``size`` containing the timestamp."""
    return add_duration(period_start(timestamp, size), size)


def week_start(timestamp: Column | str) -> Column:
    """Return midnight UTC of the Monday on or before the timestamp."""
    return period_start(timestamp, WEEK, _FIRST_MONDAY)


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date in UTC."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the hour of the day in UTC, from 0 to 23."""
    return F.pmod(period_number(timestamp, HOUR), F.lit(24)).cast("int")


def utc_weekday(timestamp: Column | str) -> Column:
    """Return the day of the week in UTC, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(utc_date(timestamp))


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` holding its UTC wall-clock time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), F.expr(_NTZ_EPOCH))


def from_utc_ntz(ntz_col: str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` column to a timestamp, interpreting it as UTC."""
    # Avoid timestamp_diff, which interprets both values in the session time zone.
    elapsed = F.col(ntz_col) - F.expr(_NTZ_EPOCH)
    return F.timestamp_micros(
        F.call_function("div", elapsed, F.expr("INTERVAL 1 MICROSECOND"))
    )
