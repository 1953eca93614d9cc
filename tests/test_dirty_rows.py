"""Rows that are partly unreadable still count where they should, and texts survive exports."""

from kestrel.plans import ads, behavior, catalog, logs, orders, visits
from kestrel.sources.formats import read_copy, write_copy
from kestrel.sources.tables import SCHEMAS


def test_a_click_with_an_unreadable_time_counts(spark):
    row = {f.name: "null" if f.dataType.simpleString() == "string" else -1 for f in SCHEMAS["visit_actions"].fields}
    row |= {"action_date": "2024-03-01", "session_id": "s", "user_id": 1, "page_id": 1, "city_id": 1, "click_category_id": 3}
    rows = [row | {"action_time": t} for t in ("2024-03-01 10:00:00", "not a time")]
    actions = spark.createDataFrame([tuple(r[f.name] for f in SCHEMAS["visit_actions"].fields) for r in rows], SCHEMAS["visit_actions"])
    assert visits.hot_categories_frame(actions).first().clicks == 2
    assert visits.hot_category_sessions_frame(actions).first().clicks == 2


def test_current_totals_follow_refunds(spark):
    rows = [("o1", "u", "Books", 10.0, 1_709_290_000_000, "SUCCESS"), ("o2", "u", "books", -4.0, 1_709_290_060_000, "SUCCESS")]
    totals = orders.current_category_totals_frame(spark.createDataFrame(rows, SCHEMAS["shop_orders"])).collect()
    assert [(r.category, float(r.total)) for r in totals] == [("books", 6.0)]


def test_a_city_is_one_json_object(spark):
    good = '{"cityId": 1, "cityName": "X", "area": "A"}'
    bad = [good + tail for tail in ("x", f",{good}", "]x", "][", "]", "}x", "}", ',"k":1', '},{"k":1')] + [None, "", "[1]", f"[{good}]"]
    rows = [(1, "A", c, "u", "1") for c in (good, f" {good}\n", *bad)]
    clicks = spark.createDataFrame(rows, SCHEMAS["ad_clicks"])
    assert ads.ad_clicks_clean_frame(clicks).count() == 2
    assert ads.ad_clicks_quarantine(clicks).count() == len(bad)
    assert [r.clicks for r in ads.ad_daily_counts_frame(clicks).collect()] == [2]


def test_the_filter_on_valid_cities_names_the_parsed_city_once(spark):
    # made-up clicks: only the first two have an integer id and two texts, whatever else they hold
    cities = ['{"cityId":2,"cityName":"T","area":"E","x: STRING>":{"area":1}}', '{"area":"","cityName":"","cityId":-0}',
              '{"cityId":true,"cityName":"T","area":"E"}', '{"CITYID":2,"cityName":"T","area":"E"}', "{}", "1", "null", " ", None,
              '{"cityId":2,"cityId":2,"cityName":"T","area":"E"}', '{"cityId":2,"cityName":"T","area":"E"},1']
    clicks = spark.createDataFrame([(None, None, c, None, None) for c in cities + cities[:1]], SCHEMAS["ad_clicks"])
    clean = ads.ad_clicks_clean_frame(clicks)
    assert sorted((r.city_id, r.city_name, r.area) for r in clean.collect()) == [(0, "", ""), (2, "T", "E"), (2, "T", "E")]
    reasons = [r.reason for r in ads.ad_clicks_quarantine(clicks).collect()]
    assert sorted(reasons) == ["malformed city"] * 8 + ["missing city"]
    assert clean._jdf.queryExecution().optimizedPlan().toString().count("parseJson") <= 4


def test_csv_tells_null_from_empty_text(spark, tmp_path):
    df = spark.createDataFrame([(1, ""), (2, None), (3, " a,\"b\"\n"), (4, "null")], "id long, t string")
    write_copy(df, "csv", str(tmp_path / "copy"))
    assert sorted(map(tuple, read_copy(spark, "csv", str(tmp_path / "copy"), df.schema).collect())) == sorted(map(tuple, df.collect()))


def test_padding_of_a_status_is_no_status_of_its_own(spark):
    rows = [(f"o{i}", "u", "books", 1.0, 1_709_290_000_000, s) for i, s in enumerate(("SUCCESS", "\tsuccess\n", " Success "))]
    shop_orders = spark.createDataFrame(rows, SCHEMAS["shop_orders"])
    for frame in (orders.order_grouping_sets_frame, orders.order_cube_frame):
        assert [r.orders for r in frame(shop_orders).where("gid = 0").collect()] == [3]


def test_jobs_report_what_they_left_out(spark, sf001, tmp_path):
    from kestrel.sources.tables import read_table

    log = spark.createDataFrame([(1, 1, None, "pv", 5), (1, 1, None, " PV", 5), (1, 1, 2, "pv", 5), (1, 1, 2, "look", 5), (1, 1, 2, None, 5)],
                                SCHEMAS["user_behavior"])
    assert behavior.behavior_dedup_run(log, str(tmp_path / "log")) == {"invalid_dropped": 2, "repeats_removed": 1, "kept_rows": 2}
    lines = read_table(spark, sf001, "access_log")
    counts = logs.log_etl_run(lines, str(tmp_path / "etl"))
    assert counts["valid"] == logs.log_etl_frame(lines).count() and sum(counts.values()) == lines.count()
    assert spark.read.json(str(tmp_path / "etl" / "counts")).first().asDict() == counts
    products = read_table(spark, sf001, "products")
    assert catalog.search_all_run(products, str(tmp_path / "hits")) == {"hits": products.count()}
