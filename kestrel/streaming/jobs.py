"""Streaming jobs: each reads its table as a stream, keeps exactly-once partial state per
micro-batch, and maintains an output table whose final content equals the batch job.

Every job takes the folder holding the tables, an output folder (results, partial state and
the stream checkpoint live under it) and optional trigger settings; run again with the same
output folder, a job resumes from its checkpoint.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.text import norm_code, strip_ws
from kestrel.functions.timefmt import floor_to, from_millis, from_seconds
from kestrel.plans import ads, behavior, catalog, logs, orders, sensors, text
from kestrel.session import work_path
from kestrel.sources.tables import read_table, stream_table
from kestrel.operators.folds import rising_timers
from kestrel.operators.partitions import tasks_for
from kestrel.sources.fs import exists, list_dirs, new_attempt, write_marker
from kestrel.streaming.incremental import (
    BatchStore,
    incremental_job,
    keyed_state_job,
    newest_versions,
    read_results,
    run_stream,
)

_GLOBAL = "_all"


def _finish(query, wait: bool):
    if wait:
        query.awaitTermination()
    return query


# --- hot items ---------------------------------------------------------------------------------


def hot_items_stream(spark: SparkSession, base: str, out_dir: str, max_files: int | None = None,
                     processing_time: str | None = None, wait: bool = True, compact_every: int = 20):
    """Top 5 items per sliding hour window, maintained from the behaviour stream; slot
    counts are re-summed into one snapshot every ``compact_every`` batches."""
    stream = stream_table(spark, base, "user_behavior", max_files).withColumn(
        "event_time", from_seconds("ts")
    ).withWatermark("event_time", "1 hour")
    q = incremental_job(
        stream, out_dir,
        partial=lambda b: behavior.hot_items_slots(b),
        touched=lambda p: behavior.windows_of_slots(p.select("slot").distinct()).select(
            "window_start", F.col("window_start").alias("_ws")),
        finalize=lambda parts, groups: behavior.hot_items_from_slots(parts, groups, tasks=tasks_for(parts, 250_000))
        .withColumn("_ws", F.unix_seconds("window_start")),
        group_cols=["_ws"],
        processing_time=processing_time,
        compact=lambda p: p.groupBy("item_id", "slot").agg(F.sum("n").alias("n")),
        compact_every=compact_every,
    )
    return _finish(q, wait)


def hot_items_table(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "window_start timestamp, window_end timestamp, item_id long, views long, rank int, _ws long"
    return read_results(spark, out_dir, schema, ["_ws"]).drop("_ws")


# --- hot pages ---------------------------------------------------------------------------------


def hot_pages_stream(spark: SparkSession, base: str, out_dir: str, max_files: int | None = None,
                     processing_time: str | None = None, wait: bool = True):
    """Top 3 URLs by GET requests per UTC day, maintained from the access-log stream."""
    stream = stream_table(spark, base, "access_log", max_files)

    def partial(batch: DataFrame) -> DataFrame:
        g = logs.get_requests(batch)
        return g.groupBy(F.to_date("time").alias("day"), "url").agg(F.count("*").alias("hits"))

    def finalize(parts: DataFrame, days: DataFrame) -> DataFrame:
        hits = parts.join(days, "day", "left_semi").groupBy("day", "url").agg(F.sum("hits").alias("hits"))
        return logs.rank_pages(hits)

    q = incremental_job(stream, out_dir, partial, finalize, lambda p: p.select("day"), ["day"], processing_time,
                        compact=lambda p: p.groupBy("day", "url").agg(F.sum("hits").alias("hits")))
    return _finish(q, wait)


def hot_pages_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_results(spark, out_dir, "day date, url string, hits long, rank int", ["day"])


# --- word and tag counts -----------------------------------------------------------------------


def word_count_stream(spark: SparkSession, base: str, out_dir: str, max_files: int | None = None,
                      processing_time: str | None = None, wait: bool = True):
    """Word counts kept current as posts stream in, in Spark's state store."""
    words = stream_table(spark, base, "posts", max_files).select(F.explode(text.ws_tokens("content")).alias("word"))
    q = keyed_state_job(words, ["word"], [F.count("*").alias("n")], out_dir, processing_time=processing_time)
    return _finish(q, wait)


def word_count_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_results(spark, out_dir, "word string, n long", ["word"])


def tag_counts_stream(spark: SparkSession, base: str, out_dir: str, max_files: int | None = None,
                      processing_time: str | None = None, wait: bool = True):
    """Tag counts published as JSON; the state store and the batch-keyed sink make restarts
    exactly-once."""
    tags = text.post_tags(stream_table(spark, base, "posts", max_files))
    q = keyed_state_job(tags, ["tag"], [F.count("*").alias("n")], out_dir, finish=text.with_payload,
                        processing_time=processing_time)
    return _finish(q, wait)


def tag_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_results(spark, out_dir, "tag string, n long, payload string", ["tag"])


# --- sensors -----------------------------------------------------------------------------------


def sensor_window_stats_stream(spark: SparkSession, base: str, out_dir: str, max_files: int | None = None,
                               processing_time: str | None = None, wait: bool = True):
    """Per-sensor 5 s window stats; resends arriving in later batches still count once."""
    stream = stream_table(spark, base, "sensor_readings", max_files).withColumn(
        "event_time", from_millis("event_ms")
    ).withWatermark("event_time", "10 seconds")

    def partial(batch):
        return sensors.readings_of(batch).withColumn("_w", floor_to("event_ms", 5000))

    def finalize(parts, groups):
        r = parts.join(groups, ["sensor_id", "_w"], "left_semi")
        r = r.groupBy("sensor_id", "event_ms").agg(F.max("temp").alias("temp"))
        return sensors.window_stats_of(r).withColumn("_w", F.unix_millis("window_start"))

    q = incremental_job(stream, out_dir, partial, finalize, lambda p: p.select("sensor_id", "_w"),
                        ["sensor_id", "_w"], processing_time,
                        compact=lambda p: p.groupBy("sensor_id", "event_ms", "_w").agg(F.max("temp").alias("temp")))
    return _finish(q, wait)


def sensor_window_stats_table(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = ("sensor_id string, window_start timestamp, window_end timestamp, readings long, min_temp double, "
              "max_temp double, _w long")
    return read_results(spark, out_dir, schema, ["sensor_id", "_w"]).drop("_w")


def sensor_latest_hash_stream(spark: SparkSession, base: str, out_dir: str, max_files: int | None = None,
                              processing_time: str | None = None, wait: bool = True):
    """A key-field-value store of each sensor's latest temperature by event time, kept in
    Spark's state store; replays rewrite the same batch folder, so the store never changes
    on a replay."""
    r = stream_table(spark, base, "sensor_readings", max_files).where(F.col("temperature").isNotNull())
    latest = F.max(F.struct("event_ms", "temperature")).alias("m")

    def finish(changed):
        return changed.select("sensor_id", F.lit("temperature").alias("field"), F.col("m.temperature").alias("value"))

    q = keyed_state_job(r, ["sensor_id"], [latest], out_dir, finish=finish, processing_time=processing_time)
    return _finish(q, wait)


def sensor_latest_hash_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_results(spark, out_dir, "sensor_id string, field string, value double", ["sensor_id"])


# --- ads ---------------------------------------------------------------------------------------


def ad_blacklist_stream(spark: SparkSession, base: str, out_dir: str, max_files: int | None = None,
                        processing_time: str | None = None, wait: bool = True):
    """Blacklist from an additive (day, user, ad) count store fed batch by batch."""
    stream = stream_table(spark, base, "ad_clicks", max_files)

    def finalize(parts, users):
        counts = parts.join(users, "user_id", "left_semi").groupBy("day", "user_id", "ad_id").agg(
            F.sum("clicks").alias("clicks")
        )
        return ads.blacklist_from_counts(counts)

    q = incremental_job(stream, out_dir, ads.daily_user_ad_counts, finalize, lambda p: p.select("user_id"),
                        ["user_id"], processing_time,
                        compact=lambda p: p.groupBy("day", "user_id", "ad_id").agg(F.sum("clicks").alias("clicks")))
    return _finish(q, wait)


def ad_blacklist_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_results(spark, out_dir, "user_id string, ban_day date, ad_id string, day_clicks long", ["user_id"])


def ad_daily_counts_stream(spark: SparkSession, base: str, out_dir: str, max_files: int | None = None,
                           processing_time: str | None = None, wait: bool = True):
    """Running (day, area, city, ad) counts without blacklisted users' later days.

    Partials keep per-user counts, because a ban found in a later batch removes that user's
    later days from groups counted earlier; each batch therefore recomputes every group from
    the additive partials.
    """
    stream = stream_table(spark, base, "ad_clicks", max_files)

    def partial(batch):
        c = ads.with_city(batch).select(
            F.to_date(from_millis("click_ms")).alias("day"), strip_ws("user_id").alias("user_id"), "ad_id",
            F.col("_city.area").alias("area"), F.col("_city.cityName").alias("city_name"),
        )
        return c.groupBy("day", "user_id", "ad_id", "area", "city_name").agg(F.count("*").alias("clicks"))

    def finalize(parts, _):
        bans = ads.blacklist_from_counts(
            parts.groupBy("day", "user_id", "ad_id").agg(F.sum("clicks").alias("clicks"))
        ).select("user_id", "ban_day")
        valid = parts.where(F.col("area").isNotNull() & F.col("city_name").isNotNull())
        kept = valid.join(bans, "user_id", "left").where(F.col("ban_day").isNull() | (F.col("day") <= F.col("ban_day")))
        out = kept.groupBy("day", "area", "city_name", "ad_id").agg(F.sum("clicks").cast("long").alias("clicks"))
        return out.withColumn(_GLOBAL, F.lit(1))

    q = incremental_job(stream, out_dir, partial, finalize, lambda p: p.select(F.lit(1).alias(_GLOBAL)),
                        [_GLOBAL], processing_time,
                        compact=lambda p: p.groupBy("day", "user_id", "ad_id", "area", "city_name").agg(
                            F.sum("clicks").alias("clicks")))
    return _finish(q, wait)


def ad_daily_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = f"day date, area string, city_name string, ad_id string, clicks long, {_GLOBAL} int"
    return read_results(spark, out_dir, schema, [_GLOBAL]).drop(_GLOBAL)


# --- orders ------------------------------------------------------------------------------------


def latest_orders_stream(spark: SparkSession, base: str, out_dir: str, max_files: int | None = None,
                         processing_time: str | None = None, wait: bool = True):
    """The 3 newest orders; each batch keeps only its own best 3 as state."""
    stream = stream_table(spark, base, "shop_orders", max_files)

    def partial(batch):
        d = batch.dropDuplicates(["order_id"])
        best = d.orderBy(F.col("create_ms").desc(), F.col("order_id").asc()).limit(3)
        return best.withColumn(_GLOBAL, F.lit(1))

    def finalize(parts, _):
        return orders.latest_orders_frame(parts.drop(_GLOBAL)).withColumn(_GLOBAL, F.lit(1))

    q = incremental_job(stream, out_dir, partial, finalize, lambda p: p.select(_GLOBAL), [_GLOBAL], processing_time,
                        compact=lambda p: partial(p.drop(_GLOBAL)))
    return _finish(q, wait)


def latest_orders_table(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = f"rank int, order_id string, user_id string, money double, create_ts timestamp, {_GLOBAL} int"
    return read_results(spark, out_dir, schema, [_GLOBAL]).drop(_GLOBAL)


def _order_rows(batch):
    return batch.dropDuplicates(["order_id"])


def sales_dashboard_stream(spark: SparkSession, base: str, out_dir: str, max_files: int | None = None,
                           processing_time: str | None = None, wait: bool = True):
    """The live sales screen: per UTC+8 day and second, running totals and top categories."""
    stream = stream_table(spark, base, "shop_orders", max_files)
    day = F.to_date(from_millis(F.col("create_ms") + F.lit(8 * 3_600_000)))

    def finalize(parts, days):
        p = parts.withColumn("_day", day).join(days, "_day", "left_semi").drop("_day").dropDuplicates(["order_id"])
        return orders.sales_dashboard_frame(p)

    q = incremental_job(stream, out_dir, _order_rows, finalize, lambda p: p.select(day.alias("_day"), day.alias("day")), ["day"],
                        processing_time, compact=_order_rows)
    return _finish(q, wait)


def sales_dashboard_table(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = ("day date, step_end timestamp, rank int, category string, category_total decimal(18,2), "
              "day_total decimal(18,2)")
    return read_results(spark, out_dir, schema, ["day"])


def order_changelog_stream(spark: SparkSession, base: str, out_dir: str, max_files: int | None = None,
                           processing_time: str | None = None, wait: bool = True):
    """Per-category changelog of running totals, and the upserted table of current totals.

    Totals are kept by category and hour, counted from the hour's start.  A batch works only on
    the hours it has orders of, late ones included; readers add what came before each hour.
    """
    stream = stream_table(spark, base, "shop_orders", max_files)
    hours, totals = (BatchStore(spark, os.path.join(out_dir, name)) for name in ("hour_totals", "totals"))
    piece = [norm_code("category").alias("category"), floor_to("create_ms", 3_600_000).alias("_h")]

    def finalize(parts, pieces):
        o = orders.distinct_orders(parts).where(F.col("money").isNotNull()).withColumn("_h", floor_to("create_ms", 3_600_000))
        so_far = Window.partitionBy("category", "_h").orderBy("create_ms", "order_id").rowsBetween(Window.unboundedPreceding, 0)
        return o.join(pieces, ["category", "_h"], "left_semi").select(
            "category", "_h", "order_id", "create_ms", "money_dec", F.sum("money_dec").over(so_far).cast(orders.MONEY).alias("in_hour"))

    def upsert_totals(changed: DataFrame, batch_id: int) -> None:
        mine = spark.read.parquet(hours.write(_hour_totals(changed), batch_id))
        known = newest_versions(hours.read(mine.schema, upto=batch_id), ["category", "_h"])
        totals.write(known.join(mine.select("category").distinct(), "category", "left_semi").groupBy("category").agg(
            F.sum("total").cast(orders.MONEY).alias("total")), batch_id)

    q = incremental_job(stream, out_dir, _order_rows, finalize, lambda p: p.select(*piece).where("category IS NOT NULL"), ["category", "_h"],
                        processing_time, compact=_order_rows, after=upsert_totals)
    return _finish(q, wait)


def _hour_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("category", "_h").agg(F.sum("money_dec").cast(orders.MONEY).alias("total"))


def order_changelog_table(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "category string, _h long, order_id string, create_ms long, money_dec decimal(18,2), in_hour decimal(18,2)"
    rows = read_results(spark, out_dir, schema, ["category", "_h"])
    earlier = Window.partitionBy("category").orderBy("_h").rowsBetween(Window.unboundedPreceding, -1)
    before = _hour_totals(rows).select("category", "_h", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    return orders.changelog_of(rows.join(before, ["category", "_h"]).withColumn("total", F.col("before") + F.col("in_hour")))


def order_totals_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each category's current total, as the changelog's stream keeps it."""
    return newest_versions(BatchStore(spark, os.path.join(out_dir, "totals")).read("category string, total decimal(18,2)"), ["category"])


def order_relay_stream(spark: SparkSession, base: str, out_dir: str, max_files: int | None = None,
                       processing_time: str | None = None, wait: bool = True):
    """Relay SUCCESS orders as keyed JSON messages (key = order_id, value = payload).

    The file sink commits each batch in its log, so a restart neither loses nor repeats a
    message; a Kafka sink takes the same (key, value) columns.
    """
    stream = stream_table(spark, base, "shop_orders", max_files)
    msgs = orders.order_relay_success_frame(stream).select(
        "order_id", "create_ms", "payload", F.col("order_id").alias("key"), F.col("payload").alias("value")
    )
    w = msgs.writeStream.format("json").option("path", os.path.join(out_dir, "topic")).option(
        "checkpointLocation", os.path.join(out_dir, "checkpoint")
    )
    w = w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=True)
    return _finish(w.start(), wait)


def order_relay_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema("order_id string, create_ms long, payload string, key string, value string").json(
        os.path.join(out_dir, "topic")
    ).select("order_id", "create_ms", "payload")


# --- product index ------------------------------------------------------------------------------


def product_index_stream(spark: SparkSession, base: str, out_dir: str, max_files: int | None = None,
                         processing_time: str | None = None, wait: bool = True):
    """Keep the product index current from the change stream: each batch re-derives the
    documents of the ids it changed from the catalogue and every change so far."""
    products = read_table(spark, base, "products")
    stream = stream_table(spark, base, "product_changes", max_files)

    def finalize(parts, ids):
        ch = parts.join(ids, "id", "left_semi")
        base_docs = products.join(ids, "id", "left_semi")
        docs = catalog.product_index_sync_frame(base_docs, ch)
        tomb = ids.join(docs.select("id"), "id", "left_anti")
        return docs.withColumn("_deleted", F.lit(False)).unionByName(
            tomb.select("id", *[F.lit(None).cast(products.schema[c].dataType).alias(c) for c in catalog.PRODUCT_COLUMNS[1:]],
                        F.lit(True).alias("_deleted"))
        )

    q = incremental_job(stream, out_dir, lambda b: b, finalize, lambda p: p.select("id"), ["id"], processing_time,
                        compact=catalog.compact_changes)
    return _finish(q, wait)


def product_index_table(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """The index: catalogue documents no change touched, plus the newest version of the rest."""
    schema = ("id long, title string, category string, brand string, price double, stock int, images string, "
              "_deleted boolean")
    changed = read_results(spark, out_dir, schema, ["id"])
    untouched = read_table(spark, base, "products").join(changed.select("id"), "id", "left_anti")
    live = changed.where(~F.col("_deleted")).drop("_deleted")
    return untouched.select(*catalog.PRODUCT_COLUMNS).unionByName(live.select(*catalog.PRODUCT_COLUMNS))


# --- archive -------------------------------------------------------------------------------------


def behavior_archive_stream(spark: SparkSession, base: str, out_dir: str, max_files: int | None = None,
                            processing_time: str | None = None, wait: bool = True, close_after_s: int = 3600):
    """Archive raw behaviour rows into dt=/hour= folders, append-only and exactly-once.

    Each batch appends its rows under batch_id=/attempt= leaves inside the hour folders and
    then records the attempt as that batch's commit; readers use one committed attempt per
    batch, so a replayed batch adds a new attempt instead of duplicating rows, and nothing is
    ever deleted.  After each batch, every hour whose end lies ``close_after_s`` before the
    latest event time seen gets a completion marker.
    """
    stream = stream_table(spark, base, "user_behavior", max_files)
    archive = os.path.join(out_dir, "archive")
    commits = BatchStore(spark, os.path.join(out_dir, "commits"))

    def process(batch: DataFrame, batch_id: int) -> None:
        attempt = new_attempt()
        rows = batch.withColumn("dt", F.date_format(from_seconds("ts"), "yyyy-MM-dd")).withColumn(
            "hour", F.date_format(from_seconds("ts"), "HH")
        ).withColumn("batch_id", F.lit(batch_id)).withColumn("attempt", F.lit(attempt))
        # an hour's rows meet in one task: few files, and little to sort in each task
        arrived, max_ts = batch.agg(F.count("*"), F.max("ts")).first()
        rows.repartition(arrived // 250_000 + 1, "dt", "hour").write.mode("append").partitionBy(
            "dt", "hour", "batch_id", "attempt").parquet(archive)
        commits.write(spark.createDataFrame([(max_ts, attempt)], "max_ts long, archive_attempt string"), batch_id)
        seen = commits.read("max_ts long, archive_attempt string").agg(F.max("max_ts")).first()[0]
        if seen is not None:
            mark_complete_hours(spark, archive, seen - close_after_s)

    return _finish(run_stream(stream, process, os.path.join(out_dir, "checkpoint"), processing_time), wait)


def mark_complete_hours(spark: SparkSession, archive: str, closed_before_s: int) -> int:
    """Create a _HOUR_COMPLETE marker in every hour folder ending at or before the given time."""
    made = 0
    for d in list_dirs(spark, archive, "dt="):
        for h in list_dirs(spark, d, "hour="):
            day, hour = d.rsplit("dt=", 1)[1], h.rsplit("hour=", 1)[1]
            start = int(datetime.strptime(f"{day} {hour}", "%Y-%m-%d %H").replace(tzinfo=timezone.utc).timestamp())
            marker = os.path.join(h, "_HOUR_COMPLETE")
            if start + 3600 <= closed_before_s and not exists(spark, marker):
                write_marker(spark, marker)
                made += 1
    return made


def behavior_archive_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The archive's rows from each batch's committed attempt."""
    a = spark.read.schema(
        "user_id long, item_id long, category_id int, behavior string, ts long, dt string, hour string, "
        "batch_id long, attempt string"
    ).option("basePath", os.path.join(out_dir, "archive")).parquet(os.path.join(out_dir, "archive"))
    committed = BatchStore(spark, os.path.join(out_dir, "commits")).read(
        "max_ts long, archive_attempt string").select("batch_id", F.col("archive_attempt").alias("attempt"))
    return a.join(committed, ["batch_id", "attempt"], "left_semi").select(
        "user_id", "item_id", "category_id", "behavior", "ts", "dt", "hour")


# --- one-shot runs: consume all available input, return the output table ------------------------


def _run(spark: SparkSession, base: str, name: str, run, table):
    out = work_path(spark, name)
    run(spark, base, out)
    return table(spark, out)


def hot_items(spark: SparkSession, base: str) -> DataFrame:
    """Hot items, read as a stream and maintained in an output table."""
    return _run(spark, base, "hot_items", hot_items_stream, hot_items_table)


def hot_pages(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base, "hot_pages", hot_pages_stream, hot_pages_table)


def word_count(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base, "word_count", word_count_stream, word_count_table)


def tag_counts_exactly_once(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base, "tag_counts", tag_counts_stream, tag_counts_table)


def sensor_window_stats(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base, "sensor_window_stats", sensor_window_stats_stream, sensor_window_stats_table)


def sensor_latest_hash(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base, "sensor_latest_hash", sensor_latest_hash_stream, sensor_latest_hash_table)


def ad_blacklist(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base, "ad_blacklist", ad_blacklist_stream, ad_blacklist_table)


def ad_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base, "ad_daily_counts", ad_daily_counts_stream, ad_daily_counts_table)


def latest_orders(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base, "latest_orders", latest_orders_stream, latest_orders_table)


def sales_dashboard(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base, "sales_dashboard", sales_dashboard_stream, sales_dashboard_table)


def order_changelog(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base, "order_changelog", order_changelog_stream, order_changelog_table)


def order_relay_success(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base, "order_relay", order_relay_stream, order_relay_table)


def product_index_sync(spark: SparkSession, base: str) -> DataFrame:
    out = work_path(spark, "product_index")
    product_index_stream(spark, base, out)
    return product_index_table(spark, base, out)


def behavior_archive_partitioned(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base, "behavior_archive", behavior_archive_stream, behavior_archive_table)


# --- sensor timers and late readings -------------------------------------------------------------

_FAR_FUTURE_MS = 1 << 62


def sensor_rising_timer_stream(spark: SparkSession, base: str, out_dir: str, max_files: int | None = None,
                               processing_time: str | None = None, wait: bool = True):
    """Rising-temperature timers kept per sensor across batches.

    The state is every sensor's readings (resends collapse); each batch re-runs the ordered
    fold for the sensors it touched, so a reading arriving late still arms or cancels the
    right timer.  The fold keeps each sensor's pending timer; the table shows a timer once
    the latest event time seen reaches its due time.
    """
    stream = stream_table(spark, base, "sensor_readings", max_files)

    def partial(batch):  # a row without a sensor keeps the latest event time, also of rows without a temperature
        latest = batch.agg(F.max("event_ms").alias("event_ms")).select(
            F.lit(None).cast("string").alias("sensor_id"), "event_ms", F.lit(None).cast("double").alias("temp"))
        return sensors.readings_of(batch).select("sensor_id", "event_ms", "temp").unionByName(latest)

    def finalize(parts, touched):
        r = parts.join(touched, "sensor_id", "left_semi").groupBy("sensor_id", "event_ms").agg(F.max("temp").alias("temp"))
        return rising_timers(r, 10_000, F.lit(_FAR_FUTURE_MS))

    q = incremental_job(stream, out_dir, partial, finalize,
                        lambda p: p.where(F.col("sensor_id").isNotNull()).select("sensor_id"), ["sensor_id"],
                        processing_time,
                        compact=lambda p: p.groupBy("sensor_id", "event_ms").agg(F.max("temp").alias("temp")))
    return _finish(q, wait)


def sensor_rising_timer_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Fired timers: those due by the latest event time seen in any batch."""
    raw_max = BatchStore(spark, os.path.join(out_dir, "partials")).read("sensor_id string, event_ms long, temp double")
    as_of = raw_max.agg(F.max("event_ms")).scalar()
    timers = read_results(spark, out_dir, "sensor_id string, alert_ms long", ["sensor_id"])
    return timers.where(F.col("alert_ms") <= as_of).select("sensor_id", from_millis("alert_ms").alias("alert_ts"))


def sensor_rising_timer(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base, "sensor_rising_timer", sensor_rising_timer_stream, sensor_rising_timer_table)


def sensor_lateness_stream(spark: SparkSession, base: str, out_dir: str, max_files: int | None = None,
                           processing_time: str | None = None, wait: bool = True):
    """Sensor readings in arrival order: late rows go to a side output, accepted readings
    update 5 s window maxima, re-emitted for every accepted late reading.

    Lateness follows the arrival-time high-water mark: the largest event time among rows
    that arrived strictly earlier, from earlier batches and earlier in the same batch.  Rows
    that arrived before the batch's first arrival minute count only through their maximum
    (kept per minute), so each batch reads in detail only the arrivals from that minute on.
    Each batch is classified once and written once, split into late and accepted rows.
    """
    stream = stream_table(spark, base, "sensor_readings", max_files)
    seen = BatchStore(spark, os.path.join(out_dir, "arrivals"))
    minutes = BatchStore(spark, os.path.join(out_dir, "arrival_minutes"))
    classified = BatchStore(spark, os.path.join(out_dir, "classified"))
    windows = BatchStore(spark, os.path.join(out_dir, "windows"))
    minute = 60_000

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            arrivals = batch.groupBy("ingest_ms").agg(F.max("event_ms").alias("event_ms"))
            seen.write(arrivals, batch_id)
            minutes.write(arrivals.groupBy(floor_to("ingest_ms", minute).alias("m")).agg(
                F.max("event_ms").alias("event_ms")), batch_id)
            first = batch.agg(F.min("ingest_ms")).first()[0]
            if first is None:
                return
            start = (first // minute) * minute
            # arrivals before this batch's first minute matter only through their maximum
            before = minutes.read("m long, event_ms long", upto=batch_id).where(F.col("m") < start).agg(
                F.max("event_ms")).first()[0]
            recent = seen.read("ingest_ms long, event_ms long", upto=batch_id).where(
                F.col("ingest_ms") >= start).drop("batch_id")
            stamped = sensors.with_prior_max_event(recent, minute).select("ingest_ms", "prior_max").distinct()
            if before is not None:
                stamped = stamped.withColumn("prior_max", F.greatest("prior_max", F.lit(before)))
            rows = batch.join(stamped, "ingest_ms", "left").withColumn("late", sensors.late_flag())
            written = classified.write(rows.withColumn("_w", floor_to("event_ms", 5000)).drop("prior_max"), batch_id)
        finally:
            batch.unpersist()
        mine = spark.read.parquet(written)
        groups = mine.where(~F.col("late") & F.col("temperature").isNotNull()).select("sensor_id", "_w").distinct()
        accepted = classified.read(mine.schema, upto=batch_id).where(~F.col("late")).drop("batch_id")
        r = sensors.readings_of(accepted.join(groups, ["sensor_id", "_w"], "left_semi")).withColumn(
            "_w", floor_to("event_ms", 5000))
        g = r.groupBy("sensor_id", "_w").agg(F.count("*").alias("readings"), F.max("temp").alias("max_temp"))
        windows.write(g, batch_id)

    return _finish(run_stream(stream, process, os.path.join(out_dir, "checkpoint"), processing_time), wait)


def sensor_late_rows_table(spark: SparkSession, out_dir: str) -> DataFrame:
    c = BatchStore(spark, os.path.join(out_dir, "classified")).read(
        "sensor_id string, event_ms long, ingest_ms long, temperature double, late boolean, _w long"
    )
    return c.where("late").select("sensor_id", "event_ms", "ingest_ms", "temperature",
                                  from_millis("_w").alias("window_start"))


def sensor_allowed_lateness_table(spark: SparkSession, out_dir: str) -> DataFrame:
    w = BatchStore(spark, os.path.join(out_dir, "windows")).read(
        "sensor_id string, _w long, readings long, max_temp double"
    )
    final = newest_versions(w, ["sensor_id", "_w"])
    return final.select("sensor_id", from_millis("_w").alias("window_start"),
                        from_millis(F.col("_w") + 5000).alias("window_end"), "readings", "max_temp")


def sensor_late_rows(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base, "sensor_lateness", sensor_lateness_stream, sensor_late_rows_table)


def sensor_allowed_lateness(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base, "sensor_lateness", sensor_lateness_stream, sensor_allowed_lateness_table)


# --- two order streams ---------------------------------------------------------------------------


def _orders_and_reviews(spark: SparkSession, base: str, max_files: int | None):
    """The order and review streams as one tagged stream of (kind, order_id, user_id, ms,
    money, rating)."""
    o = stream_table(spark, base, "shop_orders", max_files).select(
        F.lit("order").alias("kind"), "order_id", "user_id", F.col("create_ms").alias("ms"), "money",
        F.lit(None).cast("int").alias("rating"),
    )
    r = stream_table(spark, base, "order_reviews", max_files).select(
        F.lit("review").alias("kind"), "order_id", "user_id", F.col("review_ms").alias("ms"),
        F.lit(None).cast("double").alias("money"), "rating",
    )
    return o.unionByName(r)


def _split(parts):
    o = parts.where(F.col("kind") == "order").select(
        "order_id", "user_id", F.lit(None).cast("string").alias("category"), "money",
        F.col("ms").alias("create_ms"), F.lit("").alias("status"),
    )
    r = parts.where(F.col("kind") == "review").select(
        "order_id", "user_id", F.col("ms").alias("review_ms"), "rating", F.lit(None).cast("string").alias("comment")
    )
    return o, r


def order_auto_review_stream(spark: SparkSession, base: str, out_dir: str, max_files: int | None = None,
                             processing_time: str | None = None, wait: bool = True):
    """Orders joined with reviews by order_id within the deadline, from two streams; each
    order's status (deadline, reviewed in time or not) is kept current in an output table."""
    stream = _orders_and_reviews(spark, base, max_files)

    def partial(batch):
        return batch.dropDuplicates()

    def finalize(parts, ids):
        o, r = _split(parts.join(ids, "order_id", "left_semi"))
        o = o.dropDuplicates(["order_id"]).withColumn("deadline_ms", F.col("create_ms") + 5000)
        rv = r.select(F.col("order_id").alias("_rid"), "review_ms")
        hit = o.join(rv, (o.order_id == rv._rid) & (rv.review_ms <= o.deadline_ms), "left_semi").select("order_id")
        return o.join(hit.withColumn("reviewed", F.lit(True)), "order_id", "left").select(
            "order_id", "user_id", "deadline_ms", F.coalesce("reviewed", F.lit(False)).alias("reviewed")
        )

    q = incremental_job(stream, out_dir, partial, finalize, lambda p: p.select("order_id"), ["order_id"],
                        processing_time, compact=lambda p: p.dropDuplicates())
    return _finish(q, wait)


def order_auto_review_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Automatic five-star ratings: unreviewed orders whose deadline has passed the latest
    order creation time seen."""
    parts = BatchStore(spark, os.path.join(out_dir, "partials")).read(
        "kind string, order_id string, user_id string, ms long, money double, rating int"
    )
    as_of = parts.where(F.col("kind") == "order").agg(F.max("ms")).scalar()
    st = read_results(spark, out_dir, "order_id string, user_id string, deadline_ms long, reviewed boolean",
                      ["order_id"])
    due = st.where(~F.col("reviewed") & (F.col("deadline_ms") <= as_of))
    return due.select("order_id", "user_id", from_millis("deadline_ms").alias("deadline"),
                      F.lit(5).cast("int").alias("rating"))


def order_auto_review(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base, "order_auto_review", order_auto_review_stream, order_auto_review_table)


def order_review_same_window_stream(spark: SparkSession, base: str, out_dir: str, max_files: int | None = None,
                                    processing_time: str | None = None, wait: bool = True):
    """Orders and reviews from two streams joined when both fall in one 5 s window; the
    watermark of each stream marks when a window can no longer gain rows."""
    stream = _orders_and_reviews(spark, base, max_files).withColumn("event_time", from_millis("ms")).withWatermark(
        "event_time", "10 seconds"
    ).drop("event_time")

    def partial(batch):
        return batch.withColumn("_w", floor_to("ms", 5000))

    def finalize(parts, keys):
        o, r = _split(parts.join(keys, ["order_id", "_w"], "left_semi").drop("_w"))
        return orders.order_review_same_window_frame(o, r).withColumn("_w", F.unix_millis("window_start"))

    q = incremental_job(stream, out_dir, partial, finalize, lambda p: p.select("order_id", "_w"), ["order_id", "_w"],
                        processing_time)
    return _finish(q, wait)


def order_review_same_window_table(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "order_id string, window_start timestamp, money double, rating int, _w long"
    return read_results(spark, out_dir, schema, ["order_id", "_w"]).drop("_w")


def order_review_same_window(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base, "order_review_same_window", order_review_same_window_stream,
                order_review_same_window_table)
