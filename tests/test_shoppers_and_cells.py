"""Price histories, cell deletes and key scans on small rows, with the odd cases spelt out."""

from datetime import datetime, timedelta, timezone

from kestrel.plans import behavior, cells, shoppers
from kestrel.sources.tables import SCHEMAS

NOON = datetime(2024, 3, 1, 12, tzinfo=timezone.utc)


def test_a_price_follows_the_catalogue_as_it_stood(spark):
    hour = lambda h: NOON + timedelta(hours=h)
    products = spark.createDataFrame([(1, "t", "c", None, 10.0, 1, None)], SCHEMAS["products"])
    changes = [(1, 1, "update", None), (2, 2, " Update", 12.0), (3, 3, "delete", None), (4, 4, "update", 9.0), (5, 40, "index", None),
               (6, 41, "update", 7.0), (7, 41, "noted", 1.0)]
    changes = [(seq, hour(h), op, 1, None, None, None, price, None) for seq, h, op, price in changes]
    hours = [0, 1, 2, 3, 4, 40, 41, 99]
    buys = [(h, 1, 1, " BUY", int(hour(h).timestamp())) for h in hours] + [(500, 2, 1, "buy", 0)]
    out = shoppers.buy_prices_at_purchase_frame(
        spark.createDataFrame(buys, SCHEMAS["user_behavior"]), products, spark.createDataFrame(changes, SCHEMAS["product_changes"]))
    assert {r.user_id: (r.listed, r.price) for r in out.collect()} == {
        0: (True, 10.0), 1: (True, 10.0), 2: (True, 12.0), 3: (False, None), 4: (False, None), 40: (True, None), 41: (True, 7.0),
        99: (True, 7.0), 500: (False, None)}


def test_deleting_twice_changes_nothing_more(spark, tmp_path):
    root = str(tmp_path / "cells")
    rows = [(k, "f", q, v, "x") for k in ("1", "11", "8") for q in ("buy", "cart") for v in (1, 2)]
    cells.write_cells(spark.createDataFrame(rows, "row_key string, family string, qualifier string, version long, value string"), root)
    for _ in range(2):
        cells.delete_cells(spark, root, ["1", "absent"], [("8", "f", "cart")])
        left = {(r.row_key, r.qualifier, r.version) for r in cells.read_cells(spark, root).collect()}
        assert left == {(k, q, v) for k, _, q, v, _ in rows if k != "1" and (k, q) != ("8", "cart")}


def test_a_key_prefix_is_matched_exactly_and_pushed_down(spark, tmp_path):
    posts = [("1000042", 5, "b", None), ("1000042", 5, "a", None), ("11000042", 5, "c", None), ("1000042x", 5, "d", None)]
    cells.write_cells(cells.post_cells(spark.createDataFrame(posts, SCHEMAS["posts"])), str(tmp_path / "posts"))
    found = cells.scan_key_prefix(cells.read_cells(spark, str(tmp_path / "posts")), "1000042_")
    assert [(r.row_key, r.value) for r in found.collect()] == [("1000042_5", "a")]
    assert "StringStartsWith(row_key,1000042_)" in found._jdf.queryExecution().toString()


def test_buys_before_the_first_profile_are_set_apart(spark):
    buys = spark.createDataFrame([(1, 1, 1, "buy", t) for t in (5, 10, 200_000)], SCHEMAS["user_behavior"])
    profiles = spark.createDataFrame([(1, 10, "n", 1, " Oslo "), (1, 100_000, "n", 1, None)], SCHEMAS["user_profiles"])
    out = shoppers.buys_with_city(buys, profiles).collect()
    assert {(r.ts, r.city, r.has_profile) for r in out} == {(5, None, False), (10, "oslo", True), (200_000, None, True)}


def test_shuffles_of_the_behaviour_log_grow_with_its_rows(spark):
    log = spark.range(1_100_000).selectExpr("id AS user_id", "id AS item_id", "int(id % 7) AS category_id",
                                            "if(id % 2 = 0, 'pv', 'buy') AS behavior", "id AS ts")
    assert cells.behavior_puts(log).rdd.getNumPartitions() == 3
    assert behavior.behavior_dedup_frame(log, tasks=3).rdd.getNumPartitions() == 3
    assert behavior.behavior_dedup_frame(log, tasks=3).count() == 1_100_000


def test_puts_are_shuffled_before_they_become_text(spark):
    log = spark.createDataFrame([(1, 2, 1, " PV", 5), (1, 10, 1, "pv", 5)], SCHEMAS["user_behavior"])
    puts = cells.behavior_puts(log)
    assert [tuple(r) for r in puts.collect()] == [("1", "behavior", "pv", 5000, "10")]
    assert "RepartitionByExpression [user_id" in puts._jdf.queryExecution().optimizedPlan().toString()


def test_window_counts_use_as_many_tasks_as_asked_for(spark):
    slots = spark.createDataFrame([(1, 3600, 2), (2, 3600, 5)], "item_id long, slot long, n long")
    top = behavior.hot_items_from_slots(slots, None, tasks=50)
    assert ", 50)" in top._jdf.queryExecution().executedPlan().toString()
    assert top.count() == 24


def test_window_counts_are_summed_before_they_are_shuffled(spark):
    slots = spark.createDataFrame([(1, 3600, 2), (1, 3900, 1), (1, 3900, 1), (2, 3600, 5), (None, 3900, 7), (3, None, 9)],
                                  "item_id long, slot long, n long")
    windows = spark.createDataFrame([(3600,), (3900,), (90_000,), (None,)], "window_start long")
    top = behavior.hot_items_from_slots(slots, windows)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange hashpartitioning(window_start") < plan.index("HashAggregate")
    found = top.selectExpr("unix_seconds(window_start)", "rank", "item_id", "views").collect()
    assert sorted(tuple(r) for r in found) == [
        (3600, 1, None, 7), (3600, 2, 2, 5), (3600, 3, 1, 4), (3900, 1, None, 7), (3900, 2, 1, 2)]
    assert behavior.hot_items_from_slots(slots, windows.limit(0)).count() == 0
    assert behavior.hot_items_from_slots(slots.limit(0), windows).count() == 0
