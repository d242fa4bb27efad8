"""Arithmetic on UTC `timestamp_ntz` values, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = date(1970, 1, 1)


def start_of_day(day: date) -> Column:
    """Return midnight at the start of `day` as a `timestamp_ntz`."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def day_of(column: str) -> Column:
    return F.col(column).cast("date")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end` as a decimal."""
    return (end - start).cast("decimal(19,6)")


def to_instant(utc_time: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to the `timestamp` type required by watermarks."""
    return F.timestamp_seconds(seconds_between(start_of_day(_EPOCH), utc_time))


def to_utc_time(instant: Column) -> Column:
    """Convert a `timestamp` to a UTC `timestamp_ntz`. Inverse of `to_instant`."""
    return start_of_day(_EPOCH) + F.unix_micros(instant) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )
