"""Stream plumbing on small hand-built inputs: versioned enrichment, same-batch joins,
document ids, table polling and file inventories."""

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from kestrel.plans.behavior import behavior_same_batch_join
from kestrel.session import work_path
from kestrel.sources.files import file_inventory, key_value_lines, line_chunks
from kestrel.sources.tables import SCHEMAS
from kestrel.streaming.connectors import (
    enrich_from_snapshots,
    index_documents_stream,
    join_same_batch,
    poll_table_stream,
    read_index,
    read_polls,
)
from kestrel.streaming.incremental import BatchStore


def _ts(s):
    return datetime.fromtimestamp(s, tz=timezone.utc).replace(tzinfo=None)


def test_enrich_routes_by_snapshot_in_force(spark):
    events = spark.createDataFrame([("a", _ts(1)), ("a", _ts(5)), ("b", _ts(5)), ("b", _ts(10))], "k string, t timestamp")
    snaps = spark.createDataFrame([("a", _ts(3), "x"), ("a", _ts(8), "y"), ("b", _ts(8), "z")],
                                  "k string, valid_from timestamp, attr string")
    got = sorted((r.k, int(r.t.timestamp()), r.route, r.attr) for r in enrich_from_snapshots(events, snaps, "k", "t").collect())
    assert got == [("a", 1, "early", None), ("a", 5, "matched", "x"), ("b", 5, "unmatched", None), ("b", 10, "matched", "z")]


def test_enrichment_places_times_cheaply_and_sends_no_dimension_whole(spark):
    events = spark.createDataFrame([("a", _ts(3)), ("a", None), ("a", _ts(9))], "k string, t timestamp")
    snaps = spark.createDataFrame([("a", _ts(3), "x"), ("a", _ts(8), "y")], "k string, valid_from timestamp, attr string")
    out = enrich_from_snapshots(events, snaps, "k", "t")
    assert sorted((r.route, r.attr or "") for r in out.collect()) == [("early", ""), ("matched", "x"), ("matched", "y")]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "lambda" not in plan


def test_join_same_batch_only_pairs_rows_of_one_batch(spark):
    root = work_path(spark, "same_batch_src")
    for side, batches in [("l", [[(1, "l0")], [(2, "l1")]]), ("r", [[(1, "r0")], [(1, "r1"), (2, "r1")]])]:
        for i, rows in enumerate(batches):
            spark.createDataFrame(rows, "k long, v string").coalesce(1).write.parquet(os.path.join(root, side, f"b{i}"))
    def stream(side):
        return spark.readStream.schema("k long, v string").option("maxFilesPerTrigger", 1).option(
            "recursiveFileLookup", "true").parquet(os.path.join(root, side))
    left = stream("l").withColumnRenamed("v", "lv")
    right = stream("r").withColumnRenamed("v", "rv")
    out = work_path(spark, "same_batch_out")
    join_same_batch(left, right, ["k"], out).awaitTermination()
    got = BatchStore(spark, os.path.join(out, "joined")).read("k long, lv string, rv string").collect()
    assert sorted((r.k, r.lv, r.rv) for r in got) == [(1, "l0", "r0"), (2, "l1", "r1")]


def test_a_backlog_is_joined_arrival_by_arrival_in_one_micro_batch(spark):
    root = work_path(spark, "backlog_src")
    for rows in [[(1, "l", "a"), (1, "r", "b"), (2, "l", "c")], [(1, "r", "d"), (2, "r", "e"), (2, "l", "f")]]:
        spark.createDataFrame(rows, "k long, side string, v string").coalesce(1).write.mode("append").parquet(root)
    rows = spark.readStream.schema("k long, side string, v string").parquet(root).withColumn("file", F.col("_metadata.file_path"))
    left = rows.where("side = 'l'").select("k", "file", F.col("v").alias("lv"))
    right = rows.where("side = 'r'").select("k", "file", F.col("v").alias("rv"))
    out = work_path(spark, "backlog_out")
    join_same_batch(left, right, ["k"], out, arrival="file").awaitTermination()
    store = BatchStore(spark, os.path.join(out, "joined"))
    assert len(store.committed()) == 1
    assert sorted((r.lv, r.rv) for r in store.read("k long").collect()) == [("a", "b"), ("f", "e")]


def test_carts_and_buys_are_numbered_by_arrival(spark, tmp_path):
    for i, items in enumerate([(7,), (8,), (7, 8)]):
        rows = [(1, item, 1, code, 10 * i + n) for item in items for n, code in enumerate((" Cart", "buy"))]
        log = str(tmp_path / "user_behavior.parquet")
        spark.createDataFrame(rows, SCHEMAS["user_behavior"]).coalesce(1).write.mode("append").parquet(log)
        newest = max((f for f in os.scandir(log) if f.name.endswith(".parquet")), key=lambda f: f.stat().st_mtime_ns)
        os.utime(newest.path, (1_700_000_000 + 60 * i,) * 2)
    pairs = behavior_same_batch_join(spark, str(tmp_path)).collect()
    assert sorted((r.batch_id, r.item_id, int(r.buy_ts.timestamp())) for r in pairs) == [(0, 7, 1), (1, 8, 11), (2, 7, 21), (2, 8, 21)]


def test_document_ids_natural_and_generated(spark):
    src = work_path(spark, "docs_src")
    # made-up documents for the index test
    spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "name string, n long").coalesce(1).write.json(src)
    docs = spark.readStream.schema("name string, n long").json(src)
    nat, gen = work_path(spark, "idx_nat"), work_path(spark, "idx_gen")
    index_documents_stream(docs, nat, id_col="name").awaitTermination()
    index_documents_stream(docs, gen).awaitTermination()
    schema = "name string, n long, doc_id string"
    assert sorted(r.doc_id for r in read_index(spark, nat, schema).collect()) == ["a", "b"]
    ids = [r.doc_id for r in read_index(spark, gen, schema).collect()]
    assert len(ids) == 3 and len(set(ids)) == 3


def test_poll_emits_whole_table_each_time(spark):
    table = spark.createDataFrame([(1, "x"), (2, "y")], "id long, v string")
    out = work_path(spark, "poll")
    poll_table_stream(spark, lambda: table, out, every="1 second", polls=2)
    polls = read_polls(spark, out, "id long, v string, poll_time timestamp")
    counts = {r.poll_id: r["count"] for r in polls.groupBy("poll_id").count().collect()}
    assert len(counts) >= 2 and set(counts.values()) == {2}


def test_inventory_key_value_and_chunks(spark):
    root = work_path(spark, "inventory")
    os.makedirs(os.path.join(root, "a", "b"))
    for rel, text in [("a/one.log", "k1 v 1\nk2\n"), ("a/b/two.log", "x y\n")]:
        with open(os.path.join(root, rel), "w") as f:
            f.write(text)
    inv = {os.path.basename(r.path): r.size for r in file_inventory(spark, root).collect()}
    assert inv == {"one.log": 10, "two.log": 4}
    lines = spark.read.text(os.path.join(root, "a", "one.log"))
    assert [(r.key, r.value) for r in key_value_lines(lines).collect()] == [("k1", "v 1"), ("k2", None)]
    chunked = line_chunks(spark.createDataFrame([("f", i) for i in range(1, 8)], "file string, line_no long"))
    assert [r.chunk for r in chunked.orderBy("line_no").collect()] == [0, 0, 0, 1, 1, 1, 2]


def test_replayed_batch_counts_once_and_keeps_files(spark):
    store = BatchStore(spark, work_path(spark, "replay"))
    first = store.write(spark.createDataFrame([(1,)], "n long"), 0)
    store.write(spark.createDataFrame([(2,)], "n long"), 1)
    second = store.write(spark.createDataFrame([(1,)], "n long"), 0)
    got = sorted((r.batch_id, r.n) for r in store.read("n long").collect())
    assert got == [(0, 1), (1, 2)]
    assert os.path.isdir(first) and os.path.isdir(second)


def test_cell_table_rerun_keeps_content(spark):
    from kestrel.plans import cells

    rows = [(1, 10, 1, "pv", 5), (2, 11, 1, "buy", 6)]
    b = spark.createDataFrame(rows, "user_id long, item_id long, category_id int, behavior string, ts long")
    root = work_path(spark, "cells_rerun")
    cells.write_cells(cells.behavior_cells_put_frame(b), root)
    before = sorted(tuple(r) for r in cells.read_cells(spark, root).collect())
    cells.write_cells(cells.behavior_cells_put_frame(b), root)
    assert sorted(tuple(r) for r in cells.read_cells(spark, root).collect()) == before
    assert len([d for d in os.listdir(root) if d.startswith("version=")]) == 2
