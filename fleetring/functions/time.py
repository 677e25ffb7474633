"""Time arithmetic on timestamps, in exact microseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later − earlier`` in seconds, as double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def hours_between(later: Column, earlier: Column) -> Column:
    """``later − earlier`` in hours, as double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour (the session runs in UTC)."""
    return F.date_trunc("hour", ts)
