"""Streaming jobs equal their batch forms, over input cut into several files read one file
per micro-batch, and a restart from the checkpoint neither loses nor doubles anything."""

import os

import pytest

from conftest import assert_same_rows, rows_of_spark
from kestrel.plans import ads, behavior, catalog, logs, orders, sensors, text
from kestrel.session import work_path
from kestrel.sources.tables import read_table
from kestrel.streaming import jobs

PARTS = 3


def split_copy(spark, src, dst, table, parts=PARTS, order=None):
    """Write ``table`` under ``dst`` as ``parts`` files, cut in ``order`` when given."""
    df = read_table(spark, src, table)
    df = df.repartitionByRange(parts, order) if order else df.repartition(parts)
    df.write.mode("overwrite").parquet(os.path.join(dst, f"{table}.parquet"))


@pytest.fixture(scope="module")
def cut(spark, sf001):
    dst = work_path(spark, "stream_input")
    for t, o in [("user_behavior", "ts"), ("access_log", "line_no"), ("posts", "ts_ms"), ("sensor_readings", "ingest_ms"),
                 ("ad_clicks", "click_ms"), ("shop_orders", "create_ms"), ("product_changes", "change_seq"),
                 ("order_reviews", "review_ms")]:
        split_copy(spark, sf001, dst, t, order=o)
    split_copy(spark, sf001, dst, "products", parts=1)
    return dst


CASES = [
    ("hot_items", jobs.hot_items_stream, jobs.hot_items_table, lambda s, b: behavior.hot_items_batch(s, b)),
    ("hot_pages", jobs.hot_pages_stream, jobs.hot_pages_table, logs.hot_pages_batch),
    ("word_count", jobs.word_count_stream, jobs.word_count_table, text.word_count),
    ("tag_counts", jobs.tag_counts_stream, jobs.tag_counts_table, text.tag_counts_batch),
    ("sensor_window_stats", jobs.sensor_window_stats_stream, jobs.sensor_window_stats_table,
     sensors.sensor_window_stats_batch),
    ("sensor_latest_hash", jobs.sensor_latest_hash_stream, jobs.sensor_latest_hash_table, sensors.sensor_latest_hash),
    ("ad_blacklist", jobs.ad_blacklist_stream, jobs.ad_blacklist_table, ads.ad_blacklist_batch),
    ("ad_daily_counts", jobs.ad_daily_counts_stream, jobs.ad_daily_counts_table, ads.ad_daily_counts_batch),
    ("latest_orders", jobs.latest_orders_stream, jobs.latest_orders_table, orders.latest_orders),
    ("sales_dashboard", jobs.sales_dashboard_stream, jobs.sales_dashboard_table, orders.sales_dashboard),
    ("order_changelog", jobs.order_changelog_stream, jobs.order_changelog_table, orders.order_changelog),
    ("order_relay", jobs.order_relay_stream, jobs.order_relay_table, orders.order_relay_success),
]


@pytest.mark.parametrize("name,run,table,batch", CASES, ids=[c[0] for c in CASES])
def test_stream_equals_batch(spark, cut, name, run, table, batch):
    out = work_path(spark, f"stream_{name}")
    run(spark, cut, out, max_files=1)
    got = rows_of_spark(table(spark, out))
    want = rows_of_spark(batch(spark, cut))
    assert want
    assert_same_rows(got, want)


def test_product_index_stream_equals_batch(spark, cut):
    out = work_path(spark, "stream_product_index")
    jobs.product_index_stream(spark, cut, out, max_files=1)
    assert_same_rows(rows_of_spark(jobs.product_index_table(spark, cut, out)),
                     rows_of_spark(catalog.product_index_sync_batch(spark, cut)))


def test_archive_keeps_every_row_and_marks_hours(spark, cut):
    out = work_path(spark, "stream_archive")
    jobs.behavior_archive_stream(spark, cut, out, max_files=1)
    got = jobs.behavior_archive_table(spark, out)
    raw = read_table(spark, cut, "user_behavior")
    assert got.count() == raw.count()
    assert got.select("hour").distinct().where("length(hour) <> 2").count() == 0
    assert rows_of_spark(got.drop("dt", "hour")) == rows_of_spark(raw)
    markers = []
    for root, _, files in os.walk(os.path.join(out, "archive")):
        markers += [root for f in files if f == "_HOUR_COMPLETE"]
    assert markers


RESTARTS = [
    ("user_behavior", "ts", jobs.hot_items_stream, jobs.hot_items_table, behavior.hot_items_batch),
    ("posts", "ts_ms", jobs.tag_counts_stream, jobs.tag_counts_table, text.tag_counts_batch),
]


@pytest.mark.parametrize("table_name,order,run,table,batch", RESTARTS[:2], ids=["hot_items", "tag_counts"])
def test_restart_resumes_without_loss_or_double_count(spark, sf001, table_name, order, run, table, batch):
    src = work_path(spark, "restart_input")
    df = read_table(spark, sf001, table_name).repartitionByRange(4, order)
    df.write.parquet(os.path.join(src, "all.parquet"))
    files = sorted(f for f in os.listdir(os.path.join(src, "all.parquet")) if f.endswith(".parquet"))
    live = os.path.join(src, "live")
    os.makedirs(os.path.join(live, f"{table_name}.parquet"))
    out = work_path(spark, "restart_out")
    for i, f in enumerate(files):
        os.link(os.path.join(src, "all.parquet", f), os.path.join(live, f"{table_name}.parquet", f))
        if i in (1, len(files) - 1):
            run(spark, live, out, max_files=1)
    assert_same_rows(rows_of_spark(table(spark, out)), rows_of_spark(batch(spark, sf001)))


MORE = [
    ("sensor_rising_timer", jobs.sensor_rising_timer_stream, jobs.sensor_rising_timer_table, sensors.sensor_rising_timer),
    ("sensor_late_rows", jobs.sensor_lateness_stream, jobs.sensor_late_rows_table, sensors.sensor_late_rows_batch),
    ("sensor_allowed_lateness", jobs.sensor_lateness_stream, jobs.sensor_allowed_lateness_table,
     sensors.sensor_allowed_lateness_batch),
    ("order_auto_review", jobs.order_auto_review_stream, jobs.order_auto_review_table, orders.order_auto_review),
    ("order_review_same_window", jobs.order_review_same_window_stream, jobs.order_review_same_window_table,
     orders.order_review_same_window),
]


@pytest.mark.parametrize("name,run,table,batch", MORE, ids=[c[0] for c in MORE])
def test_more_streams_equal_batch(spark, cut, name, run, table, batch):
    out = work_path(spark, f"stream_{name}")
    run(spark, cut, out, max_files=1)
    got = rows_of_spark(table(spark, out))
    want = rows_of_spark(batch(spark, cut))
    assert want
    assert_same_rows(got, want)


def test_stateful_rising_timer_matches_fold_on_timely_readings(spark, sf001):
    from kestrel.operators.folds import rising_timers
    from kestrel.sources.tables import SCHEMAS, stream_parquet
    from kestrel.streaming.stateful import rising_timer_stateful
    from pyspark.sql import functions as F

    raw = read_table(spark, sf001, "sensor_readings")
    src = work_path(spark, "timer_input")
    # readings in event order, cut into files, then a far-future reading that moves the
    # watermark past every timer
    cuts = raw.approxQuantile("event_ms", [0.25, 0.5, 0.75], 0.0)
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = raw
        if lo is not None:
            part = part.where(F.col("event_ms") >= lo)
        if hi is not None:
            part = part.where(F.col("event_ms") < hi)
        part.coalesce(1).write.mode("append").parquet(os.path.join(src, "t.parquet"))
    far_ms = 4_102_444_800_000
    for i in range(2):
        # the second sentinel batch runs under the watermark the first one set
        far = spark.createDataFrame([("~", far_ms + i, far_ms + i, 1.0)], SCHEMAS["sensor_readings"])
        far.coalesce(1).write.mode("append").parquet(os.path.join(src, "t.parquet"))
    stream = stream_parquet(spark, os.path.join(src, "t.parquet"), SCHEMAS["sensor_readings"], 1)
    out = work_path(spark, "timer_out")
    q = rising_timer_stateful(stream, watermark="0 seconds").writeStream.format("parquet").option(
        "path", out + "/alerts").option("checkpointLocation", out + "/cp").trigger(availableNow=True).start()
    q.awaitTermination()
    got = sorted((r.sensor_id, r.alert_ms) for r in spark.read.parquet(out + "/alerts").collect() if r.sensor_id != "~")
    want = sorted(tuple(r) for r in rising_timers(sensors.readings_of(raw), 10_000, F.lit(far_ms)).collect())
    assert want and got == want


def test_compacted_partials_give_the_same_table(spark, cut, sf001):
    out = work_path(spark, "stream_hot_items_compacted")
    jobs.hot_items_stream(spark, cut, out, max_files=1, compact_every=1)
    assert os.path.isdir(os.path.join(out, "compacted"))
    assert_same_rows(rows_of_spark(jobs.hot_items_table(spark, out)), rows_of_spark(behavior.hot_items_batch(spark, cut)))


COMPACTED = [c for c in CASES + MORE if c[0] in {
    "hot_pages", "ad_blacklist", "ad_daily_counts", "latest_orders", "sales_dashboard", "order_changelog",
    "sensor_window_stats", "sensor_rising_timer", "order_auto_review"}]


@pytest.mark.parametrize("name,run,table,batch", COMPACTED, ids=[c[0] for c in COMPACTED])
def test_streams_with_compaction_after_every_batch(spark, cut, monkeypatch, name, run, table, batch):
    real = jobs.incremental_job

    def every_batch(*args, **kwargs):
        kwargs["compact_every"] = 1
        return real(*args, **kwargs)

    monkeypatch.setattr(jobs, "incremental_job", every_batch)
    out = work_path(spark, f"compacted_{name}")
    run(spark, cut, out, max_files=1)
    assert_same_rows(rows_of_spark(table(spark, out)), rows_of_spark(batch(spark, cut)))


def test_product_index_with_compaction_after_every_batch(spark, cut, monkeypatch):
    real = jobs.incremental_job
    monkeypatch.setattr(jobs, "incremental_job", lambda *a, **k: real(*a, **{**k, "compact_every": 1}))
    out = work_path(spark, "compacted_product_index")
    jobs.product_index_stream(spark, cut, out, max_files=1)
    assert_same_rows(rows_of_spark(jobs.product_index_table(spark, cut, out)),
                     rows_of_spark(catalog.product_index_sync_batch(spark, cut)))


def test_compacted_change_log_applies_the_same(spark, sf001):
    products = read_table(spark, sf001, "products")
    changes = read_table(spark, sf001, "product_changes")
    full = catalog.product_index_sync_frame(products, changes)
    short = catalog.product_index_sync_frame(products, catalog.compact_changes(changes))
    assert rows_of_spark(short) == rows_of_spark(full)
    assert catalog.compact_changes(changes).count() < changes.count()


def test_current_totals_follow_the_changelog(spark, cut):
    out = work_path(spark, "stream_order_totals")
    jobs.order_changelog_stream(spark, cut, out, max_files=1)
    assert_same_rows(rows_of_spark(jobs.order_totals_table(spark, out)), rows_of_spark(orders.current_category_totals(spark, cut)))
