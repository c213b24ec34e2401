"""UTC date parts and time differences.

All values are computed from epoch microseconds, so they are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)

from swipewatch.functions.arithmetic import floor_div, floor_to_multiple

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional minutes from ``start`` to ``end``; negative if ``end`` is earlier."""
    return micros_between(start, end) / MICROS_PER_MINUTE


def timestamp_literal(epoch_micros: int) -> Column:
    """Build a timestamp literal from epoch microseconds, which avoids time zone conversion in Python."""
    return timestamp_micros(lit(epoch_micros))


def utc_midnight(day: date) -> Column:
    """Return the timestamp at the start of ``day`` in UTC."""
    return timestamp_literal(to_micros(day - date(1970, 1, 1)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date."""
    return date_from_unix_date(
        floor_div(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def utc_period_start(timestamp: Column | str, period: str) -> Column:
    """Truncate the UTC date to the start of its ``week`` (Monday), ``month``, ``quarter`` or ``year``."""
    return trunc(utc_date(timestamp), period)


def utc_minute_of_day(timestamp: Column | str) -> Column:
    """Return the whole minutes since midnight UTC, from 0 to 1439."""
    return (pmod(unix_micros(timestamp), lit(MICROS_PER_DAY)) / MICROS_PER_MINUTE).cast(
        "int"
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return (pmod(unix_micros(timestamp), lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast(
        "int"
    )


def utc_hour_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return timestamp_micros(floor_to_multiple(unix_micros(timestamp), MICROS_PER_HOUR))
