"""Scalar column helpers: period comparison, map lookups and merges, time zones, array
summaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def period_is_later(current: Column, previous: Column, pattern: str) -> Column:
    """1 when ``current`` formatted with ``pattern`` (e.g. yyyyMM) is a strictly later period
    than ``previous``, else 0; a missing previous value counts as earlier."""
    later = F.date_format(current, pattern) > F.date_format(previous, pattern)
    return F.when(previous.isNull(), F.lit(1)).otherwise(later.cast("int"))


def lookup(m: Column, key: Column, default) -> Column:
    """Map value for ``key``, or ``default`` when the key is absent."""
    return F.coalesce(F.try_element_at(m, key), F.lit(default))


def merge_sum(a: Column, b: Column) -> Column:
    """Merge two numeric maps, adding the values of shared keys."""
    return F.map_zip_with(a, b, lambda _, x, y: F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0)))


def select_keys(m: Column, keys: list[str]) -> Column:
    """Keep only the given keys of a map."""
    return F.map_filter(m, lambda k, _: k.isin(*keys))


def wall_clock_in(ts: Column, zone: str) -> Column:
    """The local wall-clock time in ``zone`` of an instant, as a zone-less timestamp."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts.cast("timestamp_ntz"))


def list_summary(csv: Column) -> Column:
    """A comma list of integers summarised as (size, max, sorted, first two, joined)."""
    arr = F.transform(F.split(csv, ","), lambda x: x.try_cast("long"))
    return F.struct(
        F.size(arr).alias("size"), F.array_max(arr).alias("max"), F.array_sort(arr).alias("sorted"),
        F.slice(arr, 1, 2).alias("first_two"), F.array_join(arr, "|").alias("joined"),
    )
