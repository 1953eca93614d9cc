"""File and catalog input and output: sequence files, recompression, whole files, catalog
tables, message stamping, per-partition writers and per-task set-up."""

import os
import re

import pandas as pd
from pyspark.sql import Observation
from pyspark.sql import functions as F

from kestrel.functions import scalars
from kestrel.operators.partitions import map_partitions, partition_profile
from kestrel.session import work_path
from kestrel.sources import catalog, files, sinks


def test_sequence_file_round_trip(spark):
    df = spark.createDataFrame([("a", "1"), ("b", "2")], "k string, v string")
    path = work_path(spark, "seq")
    files.write_sequence_file(df, "k", "v", path)
    assert sorted(tuple(r) for r in files.read_sequence_file(spark, path).collect()) == [("a", "1"), ("b", "2")]


def test_recompress_and_whole_files(spark):
    src = work_path(spark, "plain")
    os.makedirs(src)
    with open(os.path.join(src, "a.log"), "w") as f:
        f.write("one\ntwo\n")
    dst = work_path(spark, "bz")
    files.recompress_text(spark, src, dst, "bzip2")
    assert any(n.endswith(".bz2") for n in os.listdir(dst))
    assert sorted(r.value for r in spark.read.text(dst).collect()) == ["one", "two"]
    whole = files.whole_files(spark, os.path.join(src, "*.log")).collect()
    assert [(os.path.basename(r.path), r.content) for r in whole] == [("a.log", "one\ntwo\n")]
    raw = files.whole_files(spark, os.path.join(src, "*.log"), binary=True).collect()
    assert bytes(raw[0].content) == b"one\ntwo\n"


def test_catalog_table(spark):
    df = spark.createDataFrame([(1, "x")], "id long, v string")
    loc = work_path(spark, "tbl")
    back = catalog.save_table(df, "kestrel_test_table", loc)
    assert back.collect()[0].v == "x" and "kestrel_test_table" in catalog.table_names(spark)
    catalog.drop_table(spark, "kestrel_test_table")
    assert "kestrel_test_table" not in catalog.table_names(spark)


def test_stamp_and_foreach_writer(spark):
    from datetime import datetime

    df = spark.createDataFrame([("m1", datetime(2024, 3, 1)), (None, datetime(2024, 3, 1))], "v string, t timestamp")
    obs = Observation("stamped")
    out = sinks.stamp_messages(df, "v", "t", obs).collect()
    assert out[0].value == "1709251200000,m1"
    assert obs.get == {"messages": 2, "empty": 1}
    target = work_path(spark, "foreach")
    os.makedirs(target)

    def open_file():
        return open(os.path.join(target, f"part-{os.getpid()}-{id(object())}.txt"), "a")

    sinks.foreach_partition_writer(df.coalesce(1), open_file, lambda h, r: h.write(f"{r['v']}\n"), lambda h: h.close())
    lines = [line for f in os.listdir(target) for line in open(os.path.join(target, f))]
    assert sorted(lines) == ["None\n", "m1\n"]


def test_scalars(spark):
    from datetime import datetime

    df = spark.createDataFrame([(datetime(2024, 3, 1), datetime(2024, 2, 28), "3,1,2")], "a timestamp, b timestamp, l string")
    r = df.select(
        scalars.period_is_later(F.col("a"), F.col("b"), "yyyyMM").alias("m"),
        scalars.period_is_later(F.col("a"), F.col("b"), "yyyy").alias("y"),
        scalars.list_summary(F.col("l")).alias("s"),
        scalars.wall_clock_in(F.col("a"), "Asia/Shanghai").alias("local"),
    ).collect()[0]
    assert (r.m, r.y, r.s.size, r.s.max, list(r.s.sorted), r.s.joined) == (1, 0, 3, 3, [1, 2, 3], "3|1|2")
    assert r.local == datetime(2024, 3, 1, 8)
    maps = spark.createDataFrame([({"a": 1, "b": 2}, {"b": 5})], "x map<string,int>, y map<string,int>")
    m = maps.select(scalars.merge_sum(F.col("x"), F.col("y")).alias("s"), scalars.lookup(F.col("x"), F.lit("z"), 0).alias("d"),
                    scalars.select_keys(F.col("x"), ["a"]).alias("k")).collect()[0]
    assert (m.s, m.d, m.k) == ({"a": 1, "b": 7}, 0, {"a": 1})


def test_partition_work(spark):
    df = spark.createDataFrame([(i, f"id-{i}") for i in range(10)], "n long, s string").repartition(3)
    prof = partition_profile(df, "n").collect()
    assert sum(r.rows for r in prof) == 10
    out = map_partitions(df, lambda: re.compile(r"\d+"),
                         lambda rx, b: pd.DataFrame({"n": b["n"], "digits": b["s"].map(lambda s: rx.search(s).group(0))}),
                         "n long, digits string")
    assert sorted((r.n, r.digits) for r in out.collect()) == [(i, str(i)) for i in range(10)]
