"""Time bucket expressions.  The session clock is UTC, so buckets are UTC buckets."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS = ("minute", "hour", "day")
WEEK_STARTS = ("sunday", "monday")


def utc(t: dt.datetime) -> Column:
    """A UTC time as a literal; a plain ``F.lit`` would take it for the local time of this process."""
    return F.timestamp_micros(F.lit(calendar.timegm(t.timetuple()) * 1_000_000 + t.microsecond))


def bucket_start(col: Column, unit: str) -> Column:
    """Start of the minute, hour or day holding ``col``."""
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}, got {unit!r}")
    return F.date_trunc(unit, col)


def week_start(col: Column, first_day: str = "sunday") -> Column:
    """Midnight of the Sunday (or Monday) on or before ``col``."""
    if first_day == "sunday":
        return F.to_timestamp(F.date_sub(F.to_date(col), F.dayofweek(col) - 1))
    if first_day == "monday":
        return F.date_trunc("week", col)
    raise ValueError(f"first_day must be one of {WEEK_STARTS}, got {first_day!r}")


def weekday_sunday0(col: Column) -> Column:
    """Day of week with Sunday 0 through Saturday 6."""
    return F.dayofweek(col) - 1


def micros(col: Column) -> Column:
    """A timestamp as microseconds since the epoch."""
    return F.unix_micros(col)


def utc_day(col: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(col)


_STEP = {"minute": "MINUTE", "hour": "HOUR", "day": "DAY"}


def bucket_range(col: Column, unit: str, last, curr) -> Column:
    """``date_trunc(unit, col)`` in the half-open-on-the-left range ``(last, curr]``.

    Written as plain comparisons on ``col`` for unit-aligned bounds, so Parquet
    statistics and partition pruning can use it, unlike a predicate on
    ``date_trunc``.  A ``None`` bound is unbounded; equal bounds select nothing;
    reversed bounds are an error.
    """
    if unit not in _STEP:
        raise ValueError(f"unit must be one of {tuple(_STEP)}")
    if last is not None and curr is not None and curr < last:
        raise ValueError("range bounds are reversed")
    cond = F.lit(True)
    if last is not None:
        cond = cond & (col >= F.timestamp_add(_STEP[unit], F.lit(1), F.date_trunc(unit, utc(last))))
    if curr is not None:
        cond = cond & (col < F.timestamp_add(_STEP[unit], F.lit(1), F.date_trunc(unit, utc(curr))))
    return cond & col.isNotNull()
