"""Time arithmetic on epoch seconds and timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_to_ts(seconds: Column) -> Column:
    """The UTC instant ``seconds`` after the epoch (null stays null)."""
    return F.timestamp_seconds(seconds)


def utc_day(seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def floor_seconds(seconds: Column, width: int) -> Column:
    """Start of the ``width``-second epoch-aligned bucket holding ``seconds``."""
    return F.floor(seconds / F.lit(width)) * F.lit(width)


def ts_seconds(ts: Column) -> Column:
    """Epoch seconds (fractional, microsecond precision) of a timestamp."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def ts_floor(ts: Column, width: int) -> Column:
    """Timestamp of the start of the ``width``-second bucket holding ``ts``."""
    micros = F.lit(width * 1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / micros) * micros)


def ts_floor_seconds(ts: Column, width: int) -> Column:
    """Epoch seconds of the start of the ``width``-second bucket holding ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(width * 1_000_000)) * F.lit(width)
