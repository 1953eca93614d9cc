"""Exactly-once incremental results from a stream, counting every row however late.

Each micro-batch is reduced to a partial result and written under its batch id; a retried
or replayed batch overwrites its own folder, so nothing is lost or counted twice.  The
output groups the batch touched (windows, days, keys) are then recomputed from all partials
and written as that batch's version of those groups.  The output table is the newest
version of every group.  Because nothing is dropped for lateness, the final output equals
the batch job over all input.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.sources.fs import exists, list_dirs, new_attempt


class BatchStore:
    """A folder of per-batch Parquet outputs that never deletes or replaces anything.

    Every write goes to a new ``batch_id=<n>/attempt=<a>`` folder; Spark marks it complete
    (``_SUCCESS``) when its job commits.  Readers take, per batch id, the newest complete
    attempt, so a retried or replayed batch neither doubles rows nor needs to remove the
    earlier attempt.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(self, df: DataFrame, batch_id: int) -> str:
        target = os.path.join(self.path, f"batch_id={batch_id}", f"attempt={new_attempt()}")
        df.write.mode("errorifexists").parquet(target)
        return target

    def committed(self, upto: int | None = None, since: int | None = None) -> list[str]:
        """Paths of the newest complete attempt of every batch in (``since``, ``upto``]."""
        chosen = {}
        for batch_dir in list_dirs(self.spark, self.path, "batch_id="):
            n = int(batch_dir.rsplit("batch_id=", 1)[1])
            if (upto is not None and n > upto) or (since is not None and n <= since):
                continue
            done = [a for a in list_dirs(self.spark, batch_dir, "attempt=") if exists(self.spark, a + "/_SUCCESS")]
            if done:
                chosen[n] = max(done)
        return [chosen[n] for n in sorted(chosen)]

    def read(self, schema, upto: int | None = None, since: int | None = None) -> DataFrame:
        """All batches in (``since``, ``upto``], with their ``batch_id``."""
        paths = self.committed(upto, since)
        if paths:
            df = self.spark.read.option("basePath", self.path).parquet(*paths).drop("attempt")
            return df.withColumn("batch_id", F.col("batch_id").cast("long"))
        empty = self.spark.createDataFrame([], schema)
        return empty.withColumn("batch_id", F.lit(0).cast("long"))


MARKER = "_group_marker"


def newest_versions(results: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """The rows of each group from the newest batch that wrote that group.

    Every written version carries one marker row per recomputed group, so a group whose
    newest result is empty still replaces its older rows; markers are dropped here.
    """
    newest = results.groupBy(*group_cols).agg(F.max("batch_id").alias("batch_id"))
    rows = results.join(newest, [*group_cols, "batch_id"], "left_semi").drop("batch_id")
    if MARKER in rows.columns:
        rows = rows.where(~F.col(MARKER)).drop(MARKER)
    return rows


def run_stream(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start ``process`` on every micro-batch, resuming from ``checkpoint``.

    Without ``processing_time`` the query consumes what is available and stops.
    """
    w = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=True)
    return w.start()


def incremental_job(
    stream: DataFrame,
    out_dir: str,
    partial: Callable[[DataFrame], DataFrame],
    finalize: Callable[[DataFrame, DataFrame], DataFrame],
    touched: Callable[[DataFrame], DataFrame],
    group_cols: Sequence[str],
    processing_time: str | None = None,
    compact: Callable[[DataFrame], DataFrame] | None = None,
    compact_every: int = 20,
    after: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Wire a stream to the partial / recompute-touched-groups cycle.

    ``partial(batch)`` reduces a batch; ``touched(partial_rows)`` lists the output groups
    it affects (it must return the ``group_cols`` columns); ``finalize(all_partials,
    touched_groups)`` recomputes those groups from every partial so far.  With ``compact``
    (a reduction that keeps ``finalize``'s result, such as re-summing counts per key), every
    ``compact_every`` batches the partials so far are reduced into one snapshot, and later
    batches read that snapshot plus the partials after it, so a batch's cost follows the
    state's size rather than the stream's age.  ``after`` gets each batch's recomputed rows, to
    keep tables that build on them.
    """
    spark = stream.sparkSession
    parts = BatchStore(spark, os.path.join(out_dir, "partials"))
    snaps = BatchStore(spark, os.path.join(out_dir, "compacted"))
    results = BatchStore(spark, os.path.join(out_dir, "results"))

    def all_partials(schema, upto: int) -> DataFrame:
        done = snaps.committed(upto=upto - 1) if compact else []
        if not done:
            return parts.read(schema, upto=upto).drop("batch_id")
        base_upto = int(done[-1].split("batch_id=")[1].split("/")[0])
        base = spark.read.parquet(done[-1])
        later = parts.read(schema, upto=upto, since=base_upto).drop("batch_id")
        return base.unionByName(later.select(*base.columns))

    def process(batch: DataFrame, batch_id: int) -> None:
        p = partial(batch)
        mine = spark.read.parquet(parts.write(p, batch_id))
        groups = touched(mine).distinct()
        everything = all_partials(mine.schema, batch_id)
        out = finalize(everything, groups).withColumn(MARKER, F.lit(False))
        marks = groups.select(*group_cols).distinct().withColumn(MARKER, F.lit(True))
        written = results.write(out.unionByName(marks, allowMissingColumns=True), batch_id)
        if after:
            after(spark.read.parquet(written).where(~F.col(MARKER)).drop(MARKER), batch_id)
        if compact and (batch_id + 1) % compact_every == 0:
            snaps.write(compact(everything), batch_id)

    return run_stream(stream, process, os.path.join(out_dir, "checkpoint"), processing_time)


def read_results(spark: SparkSession, out_dir: str, schema, group_cols: Sequence[str]) -> DataFrame:
    """The output table of an ``incremental_job``: the newest version of every group."""
    return newest_versions(BatchStore(spark, os.path.join(out_dir, "results")).read(schema), group_cols)


def keyed_state_job(
    stream: DataFrame,
    keys: Sequence[str],
    aggs: Sequence,
    out_dir: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """A running keyed aggregate kept in Spark's state store (update mode, no watermark, so
    every row counts however late).  Each micro-batch's changed keys are written under its
    batch id; the table is the newest version of every key, so a replayed batch rewrites the
    same rows.  State holds one row per key."""
    spark = stream.sparkSession
    store = BatchStore(spark, os.path.join(out_dir, "results"))

    def process(changed: DataFrame, batch_id: int) -> None:
        store.write(finish(changed) if finish else changed, batch_id)

    agg = stream.groupBy(*keys).agg(*aggs)
    w = agg.writeStream.outputMode("update").foreachBatch(process).option(
        "checkpointLocation", os.path.join(out_dir, "checkpoint")
    )
    w = w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=True)
    return w.start()
