"""Time-bounded joins.

An interval join pairs rows of equal keys whose times lie within a bounded distance.  Joining
on the keys alone would compare every pair of a hot key; adding a time bucket to the join key
bounds the candidates to rows in neighbouring buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    lower: int,
    upper: int,
    bucket: int | None = None,
) -> DataFrame:
    """Inner join on ``keys`` where ``left_time + lower <= right_time <= left_time + upper``.

    Both inputs must carry the join keys under the same names, and otherwise disjoint columns.
    The right side is bucketed by ``floor(right_time / bucket)``; each left row is copied to
    the few buckets its interval overlaps, so every matching pair meets exactly once.
    """
    if lower > upper:
        raise ValueError("lower bound above upper bound")
    width = bucket or max(upper - lower, 1)
    r = right.withColumn("_b", F.floor(F.col(right_time) / F.lit(width)).cast("bigint"))
    lo_b = F.floor((F.col(left_time) + F.lit(lower)) / F.lit(width)).cast("bigint")
    hi_b = F.floor((F.col(left_time) + F.lit(upper)) / F.lit(width)).cast("bigint")
    l = left.withColumn("_b", F.explode(F.sequence(lo_b, hi_b)))
    cond = (F.col(right_time) >= F.col(left_time) + F.lit(lower)) & (
        F.col(right_time) <= F.col(left_time) + F.lit(upper)
    )
    return l.join(r, [*keys, "_b"], "inner").where(cond).drop("_b")


def newest_before(
    events: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time: str,
    values: Sequence[str],
    width: int,
    tie: Sequence[str] = (),
) -> DataFrame:
    """Each event with the newest non-null entry of every column in ``values`` among the history
    rows of its keys at or before its ``time``; null where there is none.

    A null leaves an earlier entry in force; wrap a value in a struct to let null replace it.
    ``tie`` orders history rows of equal time.  Rows meet in pieces of ``width`` units of time,
    and a small table of one row per piece carries the entries on to later pieces, so the rows
    of a busy key are not sorted in one task.
    """
    past = history.select(*keys, time, *tie, *values).withColumn("_event", F.lit(False))
    both = events.withColumn("_event", F.lit(True)).unionByName(past, allowMissingColumns=True)
    both = both.withColumn("_bkt", F.floor(F.col(time) / F.lit(width)))
    piece, at = [*keys, "_bkt"], F.struct(time, "_event", *tie)
    earlier = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(*piece).agg(*[F.max_by(v, F.when(F.col(v).isNotNull(), at)).alias(v) for v in values]).select(
        *piece, *[F.last(v, ignorenulls=True).over(earlier).alias(f"_carried_{v}") for v in values])
    within = Window.partitionBy(*piece).orderBy(time, "_event", *tie).rowsBetween(Window.unboundedPreceding, 0)
    both = both.withColumns({v: F.last(v, ignorenulls=True).over(within) for v in values})
    found = both.where("_event").join(carried, piece, "left").withColumns({v: F.coalesce(v, f"_carried_{v}") for v in values})
    return found.select(*events.columns, *values)
