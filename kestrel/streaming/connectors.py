"""Stream plumbing: polling a table on a clock, joining two streams within one micro-batch,
enriching events from a versioned dimension, and indexing streamed documents."""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.streaming.incremental import BatchStore, newest_versions, run_stream


# --- table polling ------------------------------------------------------------------------------


def poll_table_stream(
    spark: SparkSession, load: Callable[[], DataFrame], out_dir: str, every: str = "5 seconds",
    polls: int | None = None, timeout_s: float = 300,
):
    """Emit the whole table returned by ``load()`` once per poll, as a stream.

    A rate source serves only as the clock: each micro-batch (one per ``every``) re-reads the
    table and writes its full content as that poll's snapshot, stamped with the poll id and
    time.  With ``polls`` the stream stops after that many polls, and
    raises TimeoutError if they take longer than ``timeout_s``.
    """
    clock = spark.readStream.format("rate").option("rowsPerSecond", "1").load()
    snaps = BatchStore(spark, os.path.join(out_dir, "polls"))

    def process(batch: DataFrame, batch_id: int) -> None:
        snaps.write(load().withColumn("poll_time", F.current_timestamp()), batch_id)

    q = run_stream(clock, process, os.path.join(out_dir, "checkpoint"), processing_time=every)
    if polls is not None:
        deadline, finished = time.time() + timeout_s, 0
        while q.isActive and finished < polls and time.time() < deadline:
            finished = len({p["batchId"] for p in q.recentProgress if p.get("batchId") is not None})
            time.sleep(0.5)
        q.stop()
        if finished < polls:
            raise TimeoutError(f"{finished} of {polls} polls ended within {timeout_s} s")
    return q


def read_polls(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """Every poll's snapshot with its ``poll_id``."""
    return BatchStore(spark, os.path.join(out_dir, "polls")).read(schema).withColumnRenamed("batch_id", "poll_id")


# --- join within one micro-batch ------------------------------------------------------------------


def join_same_batch(
    left: DataFrame, right: DataFrame, keys: Sequence[str], out_dir: str, processing_time: str | None = None,
    arrival: str | None = None,
):
    """Join two streams only on rows that arrive in the same micro-batch.

    A backlog holds many arrivals, and a micro-batch for each would cost more than its rows.  With
    ``arrival``, a column of both streams that names the arrival of a row, a micro-batch may hold
    any number of them: rows still meet only those of their own arrival, which the result names.

    The streams are tagged and unioned into one query; each micro-batch splits the tag back
    out and inner-joins the two sides on ``keys``.  Each batch's result is written under its
    batch id, so a replayed batch rewrites the same rows.
    """
    keys = [*keys, arrival] if arrival else list(keys)
    l_cols = [c for c in left.columns if c not in keys]
    r_cols = [c for c in right.columns if c not in keys]
    both = left.select(*keys, F.lit("l").alias("_side"), F.struct(*l_cols).alias("_l"),
                       F.lit(None).cast(right.select(F.struct(*r_cols)).schema[0].dataType).alias("_r")).unionByName(
        right.select(*keys, F.lit("r").alias("_side"),
                     F.lit(None).cast(left.select(F.struct(*l_cols)).schema[0].dataType).alias("_l"),
                     F.struct(*r_cols).alias("_r"))
    )
    store = BatchStore(left.sparkSession, os.path.join(out_dir, "joined"))

    def process(batch: DataFrame, batch_id: int) -> None:
        lb = batch.where(F.col("_side") == "l").select(*keys, "_l.*")
        rb = batch.where(F.col("_side") == "r").select(*keys, "_r.*")
        store.write(lb.join(rb, keys, "inner"), batch_id)

    return run_stream(both, process, os.path.join(out_dir, "checkpoint"), processing_time)


# --- enrichment from a versioned dimension -------------------------------------------------------


def enrich_from_snapshots(
    events: DataFrame, snapshots: DataFrame, key: str, event_time: str, valid_from: str = "valid_from",
) -> DataFrame:
    """Enrich each event from the dimension snapshot in force at its time, with a route.

    ``snapshots`` holds every version of the dimension, each row stamped with the time its
    snapshot took effect.  An event uses the latest snapshot taken at or before it:
    'matched' when that snapshot has its key, 'unmatched' when it does not, and 'early' when
    the event precedes every snapshot.  The sorted snapshot times (one per snapshot) come in
    as a scalar subquery; each event finds its version by placing its time among them (a
    projection, no join), and the dimension is then joined on (key, version).
    """
    times = snapshots.select(valid_from).distinct().agg(F.sort_array(F.collect_list(valid_from))).scalar()
    t = F.col(event_time)
    # an array that cannot hold nulls is sorted as plain numbers, which keeps this cheap for every event
    merged = F.sort_array(F.concat("_times", F.array(F.coalesce(t, F.timestamp_seconds(F.lit(0))))))
    at_or_after = F.get("_times", F.col("_place") - 1)
    version = F.when(at_or_after == t, t).when(t.isNotNull(), F.get("_times", F.col("_place") - 2))
    stamped = (
        events.withColumn("_times", times).withColumn("_place", F.array_position(merged, t).cast("int"))
        .withColumn("_version", version).drop("_times", "_place")
    )
    # stored snapshots repeat so much that their files look small enough to broadcast when their rows are not
    dim = snapshots.withColumnRenamed(valid_from, "_version").withColumn("_hit", F.lit(True)).hint("merge")
    out = stamped.join(dim, [key, "_version"], "left")
    route = (
        F.when(F.col("_version").isNull(), "early").when(F.col("_hit").isNull(), "unmatched").otherwise("matched")
    )
    return out.withColumn("route", route).withColumnRenamed("_version", "snapshot_time").drop("_hit")


def enrich_stream(
    events: DataFrame, load_snapshots: Callable[[], DataFrame], key: str, event_time: str, out_dir: str,
    processing_time: str | None = None,
):
    """Streaming enrichment: every micro-batch reloads the snapshot table, so new snapshots
    take effect from the next batch; each route goes to its own folder."""
    store = BatchStore(events.sparkSession, os.path.join(out_dir, "enriched"))

    def process(batch: DataFrame, batch_id: int) -> None:
        store.write(enrich_from_snapshots(batch, load_snapshots(), key, event_time), batch_id)

    return run_stream(events, process, os.path.join(out_dir, "checkpoint"), processing_time)


# --- document index --------------------------------------------------------------------------------


def generated_doc_id() -> F.Column:
    """A document id from the document's source position (file, split and row inside the
    task), stable when a batch is replayed from the same files.  Needs the ``_src_file`` and
    ``_src_block`` columns and a batch (not streaming) DataFrame."""
    pos = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return F.sha2(F.concat_ws(":", "_src_file", F.col("_src_block").cast("string"), pos.cast("string")), 256).substr(1, 20)


def index_documents_stream(
    docs: DataFrame, out_dir: str, id_col: str | None = None, order_col: str | None = None,
    processing_time: str | None = None,
):
    """Index streamed documents by their natural id (``id_col``) or a generated one.

    Each batch's documents are written under its batch id; the index is the newest version
    of every id (``order_col`` picks the winner inside one batch), so a replay changes nothing.
    Generated ids come from each document's position in its source file.
    """
    if id_col:
        src = docs.withColumn("doc_id", F.col(id_col).cast("string"))
    else:
        src = docs.withColumn("_src_file", F.col("_metadata.file_path")).withColumn(
            "_src_block", F.col("_metadata.file_block_start"))
    store = BatchStore(docs.sparkSession, os.path.join(out_dir, "index"))

    def process(batch: DataFrame, batch_id: int) -> None:
        b = batch if id_col else batch.withColumn("doc_id", generated_doc_id()).drop("_src_file", "_src_block")
        if order_col:
            b = b.withColumn("_best", F.max(order_col).over(Window.partitionBy("doc_id"))).where(
                F.col(order_col) == F.col("_best")).drop("_best")
        store.write(b.dropDuplicates(["doc_id"]), batch_id)

    return run_stream(src, process, os.path.join(out_dir, "checkpoint"), processing_time)


def read_index(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    return newest_versions(BatchStore(spark, os.path.join(out_dir, "index")).read(schema), ["doc_id"])
