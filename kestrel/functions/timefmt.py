"""Epoch conversions and epoch-aligned time buckets, all in integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def from_seconds(col: Column | str) -> Column:
    """UTC timestamp from epoch seconds."""
    return F.timestamp_seconds(_c(col))


def from_millis(col: Column | str) -> Column:
    """UTC timestamp from epoch milliseconds."""
    return F.timestamp_millis(_c(col))


def floor_to(col: Column | str, width: int) -> Column:
    """Start of the epoch-aligned bucket of ``width`` units holding the value."""
    c = _c(col)
    return F.floor(c / F.lit(width)).cast("bigint") * F.lit(width)
