"""Event-time windows over integer epoch columns.

Sliding windows are computed the incremental way: aggregate once per slide-wide slot, then
fan each slot out to the size/slide windows that cover it.  The fan-out touches pre-aggregated
rows only, so it costs size/slide times the number of (key, slot) groups instead of size/slide
times the number of input rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.timefmt import floor_to


def tumbling_start(time_col: Column | str, size: int) -> Column:
    """Start of the epoch-aligned half-open tumbling window [start, start + size)."""
    return floor_to(time_col, size)


def sliding_slots(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str],
    size: int,
    slide: int,
    partial_aggs: Sequence[Column],
) -> DataFrame:
    """Per (window_start, *keys), the partial aggregates over every slot inside the window.

    ``partial_aggs`` are aggregations computed per slot; they come out under their aliases and
    must be re-aggregable by sum (counts, sums) or by min/max.  ``size`` must be a multiple of
    ``slide``.  Windows align to the epoch and are half-open.
    """
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    per_slot = df.groupBy(*keys, floor_to(time_col, slide).alias("_slot")).agg(*partial_aggs)
    fan = size // slide
    return per_slot.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(fan - 1)))).withColumn(
        "window_start", F.col("_slot") - F.col("_k") * F.lit(slide)
    ).drop("_slot", "_k")
