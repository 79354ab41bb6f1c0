"""UTC date and time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark windows and watermarks."""
    return f"{duration // MILLISECOND} milliseconds"


def floor_div(value: Column, divisor: int | Column) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def to_window_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the tumbling window containing ``timestamp``, counted from the epoch."""
    return floor_div(F.unix_micros(timestamp), to_micros(duration))


def window_index_to_start(window_index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the tumbling window with the given index."""
    return F.timestamp_micros(window_index.cast("bigint") * to_micros(duration))


def floor_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``duration``."""
    return window_index_to_start(to_window_index(timestamp, duration), duration)


def next_minute(timestamp: Column | str) -> Column:
    """Return the first whole minute strictly after ``timestamp``: its one-minute trigger time."""
    return window_index_to_start(to_window_index(timestamp, MINUTE) + 1, MINUTE)


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift ``timestamp`` by a fixed duration."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return micros_between(start, end) / to_micros(SECOND)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(to_window_index(timestamp, DAY).cast("int"))


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of ``timestamp``, from 0 to 23."""
    return F.pmod(to_window_index(timestamp, HOUR), F.lit(24)).cast("int")


def iso_weekday(timestamp: Column | str) -> Column:
    """Return the UTC day of the week of ``timestamp``, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(utc_date(timestamp)) + 1


def is_weekday(timestamp: Column | str) -> Column:
    """Return whether ``timestamp`` falls on Monday to Friday in UTC."""
    return iso_weekday(timestamp) <= 5
