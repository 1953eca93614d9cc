"""Relational operators beyond a single Spark call: cogroup, positional zip, bag subtract,
arg-extreme rows, exact and truncated averages, two-level aggregates, running distinct stats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
            left_name: str = "left", right_name: str = "right") -> DataFrame:
    """Per key found on either side, the sorted distinct values from each side (empty when
    a side has none), in one shuffle: the sides are tagged, unioned and grouped once."""
    l = left.select(F.col(key), F.col(left_value).alias("_v"), F.lit(True).alias("_left"))
    r = right.select(F.col(key), F.col(right_value).alias("_v"), F.lit(False).alias("_left"))
    both = l.unionByName(r).distinct()
    return both.groupBy(key).agg(
        F.sort_array(F.collect_list(F.when(F.col("_left"), F.col("_v")))).alias(left_name),
        F.sort_array(F.collect_list(F.when(~F.col("_left"), F.col("_v")))).alias(right_name),
    )


def with_position(df: DataFrame, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Add ``pos`` (0-based) in the total order ``order``, without a single-task sort.

    Rows are range-partitioned and sorted by ``order``; each partition's row count goes into
    a prefix sum over the small per-partition table, and each row adds its partition's offset
    to its index inside the partition.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    mask = (1 << 33) - 1
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn(
        "_mid", F.monotonically_increasing_id()
    ).withColumn("_pid", F.shiftright("_mid", 33)).withColumn("_idx", F.col("_mid").bitwiseAND(F.lit(mask)))
    sizes = ordered.groupBy("_pid").agg(F.count("*").alias("_n")).withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    return ordered.join(F.broadcast(sizes.select("_pid", "_off")), "_pid").withColumn(
        "pos", F.col("_off") + F.col("_idx")
    ).drop("_mid", "_pid", "_idx", "_off")


def zip_rows(left: DataFrame, right: DataFrame, left_order: Sequence[str], right_order: Sequence[str]) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right`` in their orders.

    Both orders must be total.  Unequal row counts raise, as pairing by position would be
    meaningless.  The result has ``pos`` and the columns of both sides (prefixed l_ and r_).
    """
    nl, nr = left.count(), right.count()
    if nl != nr:
        raise ValueError(f"cannot zip {nl} rows with {nr} rows")
    l = with_position(left, left_order)
    r = with_position(right, right_order)
    l = l.select("pos", *[F.col(c).alias(f"l_{c}") for c in left.columns])
    r = r.select("pos", *[F.col(c).alias(f"r_{c}") for c in right.columns])
    return l.join(r, "pos")


def subtract_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left rows with no equal row on the right, duplicates kept (a bag difference that
    removes every copy present on the right); NULLs compare equal."""
    cond = None
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in right.columns])
    for c in left.columns:
        e = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, "left_anti")


def arg_extreme(df: DataFrame, keys: Sequence[str], by: str, tie_break: Sequence[str] = (),
                largest: bool = True) -> DataFrame:
    """The whole row with the largest (or smallest) ``by`` per key, ties to the smallest
    ``tie_break`` values: a min over a struct, so it combines map-side."""
    rank = (-F.col(by)) if largest else F.col(by)
    others = [c for c in df.columns if c not in keys]
    ties = [F.col(c).alias(f"_tie{i}") for i, c in enumerate(tie_break)]
    best = df.groupBy(*keys).agg(F.min(F.struct(rank.alias("_rank"), *ties, *others)).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in others])


def average(df: DataFrame, keys: Sequence[str], col: str, truncate: bool = False) -> DataFrame:
    """Mean of ``col`` per key over non-null values: exact, or truncated toward zero.
    Empty groups give NULL."""
    g = df.groupBy(*keys).agg(F.sum(col).alias("_s"), F.count(col).alias("_n"))
    mean = F.try_divide(F.col("_s"), F.col("_n"))
    return g.select(*keys, (mean.cast("long") if truncate else mean).alias(f"avg_{col}"))


def two_level(df: DataFrame, keys: Sequence[str], bucket: Column, inner: Column, outer) -> DataFrame:
    """Aggregate inside each (keys, bucket) with ``inner``, then across buckets with
    ``outer`` (a function of the inner column), e.g. the max per bucket summed per key."""
    first = df.groupBy(*keys, bucket.alias("_bucket")).agg(inner.alias("_inner"))
    return first.groupBy(*keys).agg(outer(F.col("_inner")).alias("value"))


def running_distinct_stats(df: DataFrame, key: str, order: Sequence[str], col: str) -> DataFrame:
    """Per row, the average, max and min of the distinct values of ``col`` seen so far for
    its key: first occurrences are flagged, then summed and counted as running totals."""
    w_first = Window.partitionBy(key, col).orderBy(*order)
    run = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    flagged = df.withColumn("_first", (F.row_number().over(w_first) == 1) & F.col(col).isNotNull())
    v = F.when(F.col("_first"), F.col(col))
    return flagged.withColumn("distinct_avg", F.sum(v).over(run) / F.count(v).over(run)).withColumn(
        "distinct_max", F.max(col).over(run)
    ).withColumn("distinct_min", F.min(col).over(run)).drop("_first")
