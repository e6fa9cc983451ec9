"""Date and timestamp expressions, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import array, col, date_sub, lit


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal without a time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def start_of_day(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight."""
    return (col(day) if isinstance(day, str) else day).cast("timestamp_ntz")


def date_array(dates: Iterable[date]) -> Column:
    """Return an array literal of dates, which may be empty."""
    return array(*[lit(day.isoformat()) for day in dates]).cast("array<date>")


def retention_cutoff(as_of: Column | str, retention_days: int) -> Column:
    """Return midnight ``retention_days`` days before ``as_of``. Anything strictly earlier has expired."""
    return start_of_day(date_sub(as_of, retention_days))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(20,6)").cast("double")
