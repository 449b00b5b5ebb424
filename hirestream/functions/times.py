"""UTC date and time expressions and exact durations, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    lit,
    next_day,
    pmod,
    timestamp_micros,
    unix_micros,
)

# Durations in microseconds, the resolution of Spark's timestamps.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY


def _floor_divide(micros: Column, unit: int) -> Column:
    return call_function("div", micros - pmod(micros, lit(unit)), lit(unit))


def period_number(timestamp: Column | str, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing ``timestamp``, counted from the Unix epoch."""
    return _floor_divide(unix_micros(timestamp), period_micros)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return timestamp_micros(period_number(timestamp, HOUR) * HOUR)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week containing ``timestamp``."""
    return next_day(date_sub(utc_date(timestamp), 7), "Monday")


def elapsed(start: Column | str, end: Column | str, unit: int = 1) -> Column:
    """Return the time from ``start`` to ``end`` in the given ``unit`` (microseconds by default), rounded down."""
    micros = unix_micros(end) - unix_micros(start)
    return micros if unit == 1 else _floor_divide(micros, unit)
