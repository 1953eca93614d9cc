"""Clickstream jobs over the behaviour log (user_behavior): hot items, page views per
category, first-visit flags, cleaning, cart-to-buy pairing, catalogue enrichment, sampling."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import norm_code
from kestrel.functions.timefmt import floor_to, from_seconds
from kestrel.operators.frames import running_extreme
from kestrel.operators.joins import interval_join
from kestrel.operators.partitions import tasks_for
from kestrel.operators.ranking import top_k_per_group
from kestrel.session import work_path
from kestrel.sources.files import arrival_numbers
from kestrel.sources.sinks import counting, write_report
from kestrel.sources.tables import read_table

BEHAVIOR_CODES = ("pv", "cart", "fav", "buy")


def normalized_behavior(behavior: DataFrame) -> DataFrame:
    """Behaviour code trimmed and lower-cased; rows with an unknown or null code dropped."""
    return behavior.withColumn("behavior", norm_code("behavior")).where(
        F.col("behavior").isin(*BEHAVIOR_CODES)
    )


# --- hot items -------------------------------------------------------------------------


def hot_items_frame(
    behavior: DataFrame, size_s: int = 3600, slide_s: int = 300, top: int = 5
) -> DataFrame:
    """Top ``top`` items by views in every sliding event-time window (epoch seconds)."""
    return hot_items_from_slots(hot_items_slots(behavior, slide_s), None, size_s, slide_s, top)


def hot_items_slots(behavior: DataFrame, slide_s: int = 300) -> DataFrame:
    """Views per (item_id, slide-wide slot): the additive partial of the hot-items count."""
    views = behavior.where(norm_code("behavior") == "pv")
    return views.groupBy("item_id", floor_to("ts", slide_s).alias("slot")).agg(F.count("*").alias("n"))


def windows_of_slots(slots: DataFrame, size_s: int = 3600, slide_s: int = 300) -> DataFrame:
    """Each (slot, ...) row copied to the starts (epoch seconds) of the windows covering it."""
    fan = size_s // slide_s
    return slots.withColumn(
        "window_start", F.explode(F.sequence(F.col("slot") - F.lit((fan - 1) * slide_s), F.col("slot"), F.lit(slide_s)))
    )


def hot_items_from_slots(
    slots: DataFrame, windows: DataFrame | None, size_s: int = 3600, slide_s: int = 300, top: int = 5, tasks: int = 1
) -> DataFrame:
    """Rank items per window from slot counts, for all windows or only ``windows``
    (a frame of window_start in epoch seconds), in at least ``tasks`` tasks."""
    # Slot counts are small, so adaptive execution would pack them into a few partitions;
    # the fan-out to windows multiplies them, so spread them by item first.  The explicit
    # partition count is kept, and the per-window sum below needs no further shuffle.
    n = max(tasks, int(slots.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    w = windows_of_slots(slots.repartition(n, "item_id"), size_s, slide_s)
    if windows is not None:
        # One row per slide of the time covered.  A join by shuffle would move every slot once
        # per window and sum the counts after that.
        w = w.join(F.broadcast(windows), "window_start", "left_semi")
    per_window = w.groupBy("window_start", "item_id").agg(F.sum("n").alias("views"))
    return hot_items_rank(per_window, size_s, top)


def hot_items_rank(per_window: DataFrame, size_s: int = 3600, top: int = 5) -> DataFrame:
    """Rank (window_start, item_id, views) rows inside each window; keep the best ``top``."""
    ranked = top_k_per_group(
        per_window, ["window_start"], [F.col("views").desc(), F.col("item_id").asc()], top
    )
    return ranked.select(
        from_seconds("window_start").alias("window_start"),
        from_seconds(F.col("window_start") + F.lit(size_s)).alias("window_end"),
        "item_id",
        F.col("views").cast("bigint").alias("views"),
        "rank",
    )


def hot_items_batch(spark: SparkSession, base: str) -> DataFrame:
    """Hot items over the whole behaviour log read as a table."""
    return hot_items_frame(read_table(spark, base, "user_behavior"))


HOT_ITEMS_SQL = """
WITH v AS (SELECT item_id, ts // 300 AS slot, count(*) AS n FROM user_behavior
           WHERE lower(trim(behavior)) = 'pv' GROUP BY ALL),
w AS (SELECT item_id, (slot - k) * 300 AS ws, sum(n) AS views FROM v, range(0, 12) t(k) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY views DESC, item_id) AS rk FROM w)
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 3600) * 1000000) AS window_end,
       item_id, views::BIGINT AS views, rk::INTEGER AS rank
FROM r WHERE rk <= 5
"""


# --- page views and visitors per category and hour --------------------------------------


def category_pv_uv_frame(behavior: DataFrame) -> DataFrame:
    """Views and distinct viewers per (category_id, UTC hour)."""
    pv = behavior.where((norm_code("behavior") == "pv") & F.col("category_id").isNotNull())
    return (
        pv.groupBy("category_id", floor_to("ts", 3600).alias("_h"))
        .agg(F.count("*").alias("pv"), F.countDistinct("user_id").alias("uv"))
        .select("category_id", from_seconds("_h").alias("hour_start"), "pv", "uv")
    )


def category_pv_uv(spark: SparkSession, base: str) -> DataFrame:
    return category_pv_uv_frame(read_table(spark, base, "user_behavior"))


CATEGORY_PV_UV_SQL = """
SELECT category_id, make_timestamp((ts // 3600) * 3600 * 1000000) AS hour_start,
       count(*) AS pv, count(DISTINCT user_id) AS uv
FROM user_behavior WHERE lower(trim(behavior)) = 'pv' AND category_id IS NOT NULL
GROUP BY ALL
"""


# --- first-visit flags -------------------------------------------------------------------


def behavior_new_flags_frame(behavior: DataFrame) -> DataFrame:
    """Flags whether each row is the user's first in its category ever, that hour, day, month.

    The latest earlier distinct ts (a frame ending one second before the row) decides all
    four flags, because hour, day and month only grow with ts.  It is computed per (user,
    category, day) with a prefix over earlier days, so a very active user is spread over
    many tasks.
    """
    kept = normalized_behavior(behavior).where(F.col("category_id").isNotNull())
    prev = F.col("_prev")
    prev_t, cur_t = from_seconds(prev), from_seconds("ts")
    return (
        running_extreme(kept, ["user_id", "category_id"], "ts", "ts", floor_to("ts", 86_400), "_prev", "max",
                        strict=True)
        .select(
            "user_id",
            "item_id",
            "category_id",
            "behavior",
            cur_t.alias("ts"),
            prev.isNull().alias("is_new"),
            (prev.isNull() | (F.floor(prev / 3600) != F.floor(F.col("ts") / 3600))).alias(
                "is_new_hour"
            ),
            (prev.isNull() | (F.to_date(prev_t) != F.to_date(cur_t))).alias("is_new_day"),
            (prev.isNull() | (F.trunc(prev_t, "month") != F.trunc(cur_t, "month"))).alias(
                "is_new_month"
            ),
        )
    )


def behavior_new_flags(spark: SparkSession, base: str) -> DataFrame:
    return behavior_new_flags_frame(read_table(spark, base, "user_behavior"))


BEHAVIOR_NEW_FLAGS_SQL = """
WITH k AS (SELECT user_id, item_id, category_id, lower(trim(behavior)) AS behavior, ts FROM user_behavior
           WHERE lower(trim(behavior)) IN ('pv','cart','fav','buy') AND category_id IS NOT NULL)
SELECT user_id, item_id, category_id, behavior, make_timestamp(ts * 1000000) AS ts,
  ts = min(ts) OVER (PARTITION BY user_id, category_id) AS is_new,
  ts = min(ts) OVER (PARTITION BY user_id, category_id, ts // 3600) AS is_new_hour,
  ts = min(ts) OVER (PARTITION BY user_id, category_id, ts // 86400) AS is_new_day,
  ts = min(ts) OVER (PARTITION BY user_id, category_id, date_trunc('month', make_timestamp(ts * 1000000))) AS is_new_month
FROM k
"""


# --- cleaning ----------------------------------------------------------------------------


def behavior_dedup_frame(behavior: DataFrame, tasks: int | None = None) -> DataFrame:
    """Valid rows with a normalised code, exact repeats removed.  With ``tasks`` the rows are spread
    over that many before repeats are looked for, so no task holds more than its share."""
    columns = ["user_id", "item_id", "category_id", "behavior", "ts"]
    rows = normalized_behavior(behavior)
    return (
        (rows.repartition(tasks, *columns) if tasks else rows)
        .dropDuplicates(columns)
        .select("user_id", "item_id", "category_id", "behavior", from_seconds("ts").alias("ts"))
    )


def behavior_dedup_run(behavior: DataFrame, out_dir: str) -> dict[str, int]:
    """Write the cleaned log; return how many invalid rows and how many repeats it left out.  The
    figures are gathered while the log is written and stored under ``counts``."""
    valid = F.coalesce(norm_code("behavior").isin(*BEHAVIOR_CODES), F.lit(False))
    incoming, before = counting(behavior, rows=F.count("*"), valid=F.count_if(valid))
    kept, after = counting(behavior_dedup_frame(incoming, tasks_for(behavior)), rows=F.count("*"))
    kept.write.mode("errorifexists").parquet(os.path.join(out_dir, "clean"))
    return write_report(behavior.sparkSession, os.path.join(out_dir, "counts"), {
        "invalid_dropped": before.get["rows"] - before.get["valid"], "repeats_removed": before.get["valid"] - after.get["rows"],
        "kept_rows": after.get["rows"]})


def behavior_dedup(spark: SparkSession, base: str) -> DataFrame:
    out = work_path(spark, "behavior_dedup")
    behavior_dedup_run(read_table(spark, base, "user_behavior"), out)
    return spark.read.parquet(os.path.join(out, "clean"))


BEHAVIOR_DEDUP_SQL = """
SELECT DISTINCT user_id, item_id, category_id, lower(trim(behavior)) AS behavior,
       make_timestamp(ts * 1000000) AS ts
FROM user_behavior WHERE lower(trim(behavior)) IN ('pv','cart','fav','buy')
"""


# --- cart to buy within the hour ---------------------------------------------------------


def cart_buy_interval_join_frame(behavior: DataFrame, within_s: int = 3600) -> DataFrame:
    """Every (buy, cart) pair of the same user and item with the cart at most an hour earlier."""
    code = norm_code("behavior")
    buys = behavior.where(code == "buy").select("user_id", "item_id", F.col("ts").alias("b_ts"))
    carts = behavior.where(code == "cart").select("user_id", "item_id", F.col("ts").alias("c_ts"))
    pairs = interval_join(buys, carts, ["user_id", "item_id"], "b_ts", "c_ts", -within_s, 0)
    return pairs.select(
        "user_id",
        "item_id",
        from_seconds("b_ts").alias("buy_ts"),
        from_seconds("c_ts").alias("cart_ts"),
        (F.col("b_ts") - F.col("c_ts")).alias("gap_seconds"),
    )


def cart_buy_interval_join(spark: SparkSession, base: str) -> DataFrame:
    return cart_buy_interval_join_frame(read_table(spark, base, "user_behavior"))


CART_BUY_INTERVAL_JOIN_SQL = """
WITH b AS (SELECT user_id, item_id, ts FROM user_behavior WHERE lower(trim(behavior)) = 'buy'),
c AS (SELECT user_id, item_id, ts FROM user_behavior WHERE lower(trim(behavior)) = 'cart')
SELECT b.user_id, b.item_id, make_timestamp(b.ts * 1000000) AS buy_ts, make_timestamp(c.ts * 1000000) AS cart_ts,
       b.ts - c.ts AS gap_seconds
FROM b JOIN c ON b.user_id = c.user_id AND b.item_id = c.item_id AND c.ts BETWEEN b.ts - 3600 AND b.ts
"""


# --- purchases with catalogue titles ----------------------------------------------------


def buy_items_with_titles_frame(behavior: DataFrame, products: DataFrame) -> DataFrame:
    """Each purchase with its product's title and price; unknown products keep NULLs.

    The catalogue grows with the data, so no broadcast is forced: adaptive execution turns the
    join into a broadcast at run time only when the catalogue's measured size is small.
    """
    buys = behavior.where(norm_code("behavior") == "buy").select("user_id", "item_id", "ts")
    dim = products.select(F.col("id").alias("item_id"), "title", "price")
    return buys.join(dim, "item_id", "left").select(
        "user_id", "item_id", from_seconds("ts").alias("ts"), "title", "price"
    )


def buy_items_with_titles(spark: SparkSession, base: str) -> DataFrame:
    return buy_items_with_titles_frame(
        read_table(spark, base, "user_behavior"), read_table(spark, base, "products")
    )


BUY_ITEMS_WITH_TITLES_SQL = """
SELECT b.user_id, b.item_id, make_timestamp(b.ts * 1000000) AS ts, p.title, p.price
FROM user_behavior b LEFT JOIN products p ON b.item_id = p.id
WHERE lower(trim(b.behavior)) = 'buy'
"""


# --- sampling ----------------------------------------------------------------------------


def behavior_sample_frame(behavior: DataFrame, fraction: float = 0.5, seed: int = 42) -> DataFrame:
    """Bernoulli sample without replacement of a table read from Parquet files.

    A hash of the row's file, its place there and the seed decides, so the same seed and files
    give the same rows on any cluster, however Spark packs the files into tasks.
    """
    place = F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index"), F.lit(seed))
    return behavior.where(F.pmod(place, F.lit(1 << 30)) < int(fraction * (1 << 30)))


def behavior_sample(spark: SparkSession, base: str) -> DataFrame:
    return behavior_sample_frame(read_table(spark, base, "user_behavior"))


# --- carts and buys joined within one micro-batch ---------------------------------------------------


def behavior_same_batch_join(spark: SparkSession, base: str, files_at_once: int = 200) -> DataFrame:
    """Carts and buys of the same user and item that arrived together, each pair with the number of
    its arrival (``batch_id``).

    Every file of the stored log is one arrival, as a live stream would have taken it in one
    micro-batch.  The log is read as two streams (cart events, buy events), ``files_at_once`` files
    at a time; files read together do not meet.
    """
    from kestrel.sources.tables import stream_table, table_path
    from kestrel.streaming.connectors import join_same_batch
    from kestrel.streaming.incremental import BatchStore

    events = stream_table(spark, base, "user_behavior", files_at_once).withColumn("file", F.col("_metadata.file_path"))
    code = norm_code("behavior")
    carts = events.where(code == "cart").select("user_id", "item_id", "file", from_seconds("ts").alias("cart_ts"))
    buys = events.where(code == "buy").select("user_id", "item_id", "file", from_seconds("ts").alias("buy_ts"))
    out = work_path(spark, "same_batch_join")
    join_same_batch(carts, buys, ["user_id", "item_id"], out, arrival="file").awaitTermination()
    schema = "user_id long, item_id long, file string, cart_ts timestamp, buy_ts timestamp"
    pairs = BatchStore(spark, out + "/joined").read(schema).drop("batch_id")
    arrivals = arrival_numbers(spark, table_path(base, "user_behavior")).withColumnRenamed("arrival", "batch_id")
    return pairs.join(F.broadcast(arrivals), "file", "left").drop("file")


def hot_items_ten_seconds(spark: SparkSession, base: str) -> DataFrame:
    """Top 10 items by views in 10-second windows sliding every 5 seconds: the short-window
    form of hot items for a live screen."""
    return hot_items_frame(read_table(spark, base, "user_behavior"), size_s=10, slide_s=5, top=10)


HOT_ITEMS_TEN_SECONDS_SQL = """
WITH v AS (SELECT item_id, ts // 5 AS slot, count(*) AS n FROM user_behavior WHERE lower(trim(behavior)) = 'pv' GROUP BY ALL),
w AS (SELECT item_id, (slot - k) * 5 AS ws, sum(n) AS views FROM v, range(0, 2) t(k) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY views DESC, item_id) AS rk FROM w)
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       item_id, views::BIGINT AS views, rk::INTEGER AS rank FROM r WHERE rk <= 10
"""
