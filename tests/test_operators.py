"""Generic operators, sinks, user functions and SQL views on small hand-built rows, each
against a plain Python or built-in equivalent."""

import random

import pytest
from pyspark.sql import functions as F

from kestrel.functions import udfs
from kestrel.operators import ranking, relational
from kestrel.operators.joins import interval_join, newest_before
from kestrel.plans import sql as sqlviews
from kestrel.session import work_path
from kestrel.sources import sinks


def test_cogroup_sides(spark):
    l = spark.createDataFrame([("u1", "o2"), ("u1", "o1"), ("u1", "o1"), ("u2", "o3")], "k string, v string")
    r = spark.createDataFrame([("u1", "o1"), ("u3", "o9")], "k string, v string")
    got = {x.k: (list(x.left), list(x.right)) for x in relational.cogroup(l, r, "k", "v", "v").collect()}
    assert got == {"u1": (["o1", "o2"], ["o1"]), "u2": (["o3"], []), "u3": ([], ["o9"])}


def test_zip_by_position_and_unequal_lengths(spark):
    vals = list(range(50))
    random.Random(1).shuffle(vals)
    l = spark.createDataFrame([(v, f"l{v}") for v in vals], "a long, s string")
    r = spark.createDataFrame([(100 - v, f"r{v}") for v in vals], "b long, t string")
    got = relational.zip_rows(l, r, ["a"], ["b"]).orderBy("pos").collect()
    assert [(x.pos, x.l_a, x.r_b) for x in got] == [(i, i, 51 + i) for i in range(50)]
    with pytest.raises(ValueError):
        relational.zip_rows(l, r.limit(3), ["a"], ["b"])


def test_subtract_keeps_duplicates_and_matches_nulls(spark):
    l = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "x long, y string")
    r = spark.createDataFrame([(2, None)], "x long, y string")
    assert sorted(tuple(x) for x in relational.subtract_rows(l, r).collect()) == [(1, "a"), (1, "a"), (3, "c")]


def test_arg_extreme_and_average(spark):
    df = spark.createDataFrame([("k", 5.0, "b"), ("k", 5.0, "a"), ("k", 1.0, "c"), ("j", None, "z")],
                               "k string, v double, id string")
    got = {x.k: (x.v, x.id) for x in relational.arg_extreme(df, ["k"], "v", ["id"]).collect()}
    assert got["k"] == (5.0, "a")
    ints = spark.createDataFrame([("k", 1), ("k", 2), ("e", None)], "k string, v long")
    avg = {x.k: x.avg_v for x in relational.average(ints, ["k"], "v").collect()}
    trunc = {x.k: x.avg_v for x in relational.average(ints, ["k"], "v", truncate=True).collect()}
    assert avg == {"k": 1.5, "e": None} and trunc == {"k": 1, "e": None}


def test_two_level_and_running_distinct(spark):
    df = spark.createDataFrame([("k", 0, 3), ("k", 0, 7), ("k", 1, 2)], "k string, b int, v int")
    got = relational.two_level(df, ["k"], F.col("b"), F.max("v"), F.sum).collect()
    assert [(x.k, x.value) for x in got] == [("k", 9)]
    seq = spark.createDataFrame([("k", i, v) for i, v in enumerate([4, 4, 2, 6])], "k string, t int, v int")
    rows = relational.running_distinct_stats(seq, "k", ["t"], "v").orderBy("t").collect()
    assert [x.distinct_avg for x in rows] == [4.0, 4.0, 3.0, 4.0]


def test_interval_join_matches_nested_loop(spark):
    rng = random.Random(5)
    left = [(rng.randrange(3), rng.randrange(0, 20_000)) for _ in range(200)]
    right = [(rng.randrange(3), rng.randrange(0, 20_000)) for _ in range(200)]
    l = spark.createDataFrame(left, "k long, lt long")
    r = spark.createDataFrame(right, "k long, rt long")
    got = sorted(tuple(x) for x in interval_join(l, r, ["k"], "lt", "rt", -2000, 1000).select("k", "lt", "rt").collect())
    want = sorted((k, a, b) for k, a in left for k2, b in right if k == k2 and a - 2000 <= b <= a + 1000)
    assert got == want


def test_top_k_ties_by_order(spark):
    df = spark.createDataFrame([("g", 3, "b"), ("g", 3, "a"), ("g", 1, "c")], "g string, n long, id string")
    got = ranking.top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("id")], 2).orderBy("rank").collect()
    assert [(x.id, x.rank) for x in got] == [("a", 1), ("b", 2)]


def test_user_functions_match_builtins(spark):
    udfs.register(spark)
    df = spark.createDataFrame([("ab",), (None,), ("héllo",)], "s string")
    df.createOrReplaceTempView("words_for_udf")
    rows = spark.sql(
        "SELECT prefix(s, 'x-') AS p, str_length(s) AS n, labelled_row(coalesce(s, '')) AS r FROM words_for_udf"
    ).collect()
    native = df.select(udfs.prefix_native(F.col("s"), "x-").alias("p"), udfs.length_native(F.col("s")).alias("n")).collect()
    assert [(x.p, x.n) for x in rows] == [(x.p, x.n) for x in native]
    assert rows[0].r.labelled == "prefix-ab"
    nums = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", None)], "k string, v double")
    got = {x.k: x.m for x in nums.groupBy("k").agg(udfs.average_udaf("v").alias("m")).collect()}
    assert got == {"a": 1.5, "b": None}
    split = spark.sql("SELECT * FROM split_words('a bb  c', ' ')").collect()
    assert [(x.word, x.length) for x in split] == [("a", 1), ("bb", 2), ("", 0), ("c", 1)]
    nat = spark.createDataFrame([("a bb  c",)], "l string").select(udfs.split_words_native(F.col("l"), " ").alias("w"))
    assert [(x.w.word, x.w.length) for x in nat.collect()] == [(x.word, x.length) for x in split]


def test_sinks(spark):
    df = spark.createDataFrame([("13612345678", 1), ("13912345678", 2), ("15000000000", 3)], "phone string, n long")
    routed = df.select(sinks.route_by_prefix(F.col("phone"), ["136", "137", "138", "139"]).alias("b")).collect()
    assert [x.b for x in routed] == [0, 3, 4]
    mapped = df.select(sinks.route_by_map(F.col("phone"), {"13612345678": "vip"}, "other").alias("m")).collect()
    assert [x.m for x in mapped] == ["vip", "other", "other"]
    root = work_path(spark, "additive")
    first = sinks.additive_upsert(None, spark.createDataFrame([("a", 1)], "k string, c long"), ["k"], ["c"], root + "/0")
    second = sinks.additive_upsert(first, spark.createDataFrame([("a", 2), ("b", 5)], "k string, c long"), ["k"], ["c"],
                                   root + "/1")
    assert sorted(tuple(x) for x in second.collect()) == [("a", 3), ("b", 5)]
    msgs = sinks.to_messages(spark.createDataFrame([("o1", None, 2.5)], "id string, c string, m double"), "id")
    back = sinks.from_messages(msgs, "id string, c string, m double").collect()
    assert [(x.key, x.id, x.c, x.m) for x in back] == [("o1", "o1", None, 2.5)]


def test_sql_over_views(spark, sf001):
    got = sqlviews.run_sql(spark, sf001, sqlviews.AVERAGE_USER_SPEND).collect()
    assert got[0].avg_total is not None


def test_click_city_validation(spark):
    from kestrel.plans import ads

    # made-up click rows with well-formed and malformed city JSON
    cities = ['{"cityId":2,"cityName":"T","area":"E","x":1}', '{"cityId":"2","cityName":"T","area":"E"}',
              '{"cityId":2.0,"cityName":"T","area":"E"}', '{"cityId":2,"cityName":5,"area":"E"}', '{"city', None,
              '[1]', '{"cityId":2,"cityName":null,"area":"E"}']
    rows = [(i, "a", c, f" u{i} ", "1") for i, c in enumerate(cities)]
    df = spark.createDataFrame(rows, "click_ms long, area string, city string, user_id string, ad_id string")
    clean = ads.ad_clicks_clean_frame(df).collect()
    assert [(r.city_id, r.city_name, r.area, r.user_id) for r in clean] == [(2, "T", "E", "u0")]
    assert ads.ad_clicks_quarantine(df).count() == len(cities) - 1


def test_reject_outputs_complete_the_clean_ones(spark, sf001):
    from kestrel.plans import logs, traffic
    from kestrel.sources.tables import read_table

    n_logs = read_table(spark, sf001, "access_log").count()
    assert logs.log_etl(spark, sf001).count() + logs.log_etl_rejects(spark, sf001).count() == n_logs
    parsed = traffic.parse_traffic(read_table(spark, sf001, "phone_traffic"))
    n_ok = parsed.where("reason IS NULL").count()
    assert n_ok + traffic.traffic_rejects(spark, sf001).count() == read_table(spark, sf001, "phone_traffic").count()


def test_newest_before_carries_each_value_on(spark):
    rng = random.Random(5)
    history = [(rng.choice("ab"), rng.randrange(60), i, rng.choice([None, i]), rng.choice([None, -i])) for i in range(40)]
    events = [(i, rng.choice("abc"), rng.randrange(-5, 70)) for i in range(60)]
    got = newest_before(
        spark.createDataFrame(events, "id int, k string, t int"),
        spark.createDataFrame(history, "k string, t int, seq int, x int, y int"), ["k"], "t", ["x", "y"], 10, ["seq"])

    def newest(k, t, at):
        found = [(h[1], h[2], h[at]) for h in history if h[0] == k and h[1] <= t and h[at] is not None]
        return max(found)[2] if found else None

    assert sorted(map(tuple, got.collect())) == [(i, k, t, newest(k, t, 3), newest(k, t, 4)) for i, k, t in events]


def test_bag_changes_respect_how_often_a_row_occurs(spark):
    from kestrel.plans.reports import bag_changes

    before = spark.createDataFrame([("a", 1), ("a", 1), ("a", 1), (None, 2), ("b", None)], "t string, n int")
    after = spark.createDataFrame([("a", 1), (None, 2), (None, 2), ("b", 3)], "t string, n int")
    got = sorted(map(tuple, bag_changes(before, after).collect()), key=str)
    assert got == sorted([("same", "a", 1), ("same", None, 2), ("removed", "a", 1), ("removed", "a", 1), ("removed", "b", None),
                          ("added", None, 2), ("added", "b", 3)], key=str)
