"""Order and review jobs (shop_orders, order_reviews): grouping sets, running totals, top-k,
set membership between buyers and reviewers, windowed joins and changelogs.

Rows of shop_orders sharing an order_id are replays of one order; every job here that speaks
of orders first keeps one row per order_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.text import norm_code, upper_code
from kestrel.functions.timefmt import floor_to, from_millis
from kestrel.operators.prefix import running_sum
from kestrel.operators.ranking import top_k, top_k_per_group
from kestrel.session import checkpoint_root
from kestrel.sources.tables import read_table

MONEY = "decimal(18,2)"


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order_id with the category trimmed and lower-cased and exact money."""
    return (
        orders.dropDuplicates(["order_id"])
        .withColumn("category", norm_code("category"))
        .withColumn("money_dec", F.col("money").cast(MONEY))
    )


def _orders(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "shop_orders")


def _reviews(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_reviews")


# --- activity stream -------------------------------------------------------------------


def user_activity_union_frame(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Orders and reviews as one stream of (user_id, ts, kind, order_id, amount)."""
    o = distinct_orders(orders).select(
        "user_id", from_millis("create_ms").alias("ts"), F.lit("order").alias("kind"),
        "order_id", F.col("money").alias("amount"),
    )
    r = reviews.select(
        "user_id", from_millis("review_ms").alias("ts"), F.lit("review").alias("kind"),
        "order_id", F.col("rating").cast("double").alias("amount"),
    )
    return o.unionByName(r)


def user_activity_union(spark: SparkSession, base: str) -> DataFrame:
    return user_activity_union_frame(_orders(spark, base), _reviews(spark, base))


USER_ACTIVITY_UNION_SQL = """
SELECT user_id, epoch_ms(create_ms) AS ts, 'order' AS kind, order_id, money AS amount
FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL
SELECT user_id, epoch_ms(review_ms), 'review', order_id, rating::DOUBLE FROM order_reviews
"""


# --- per-user spend ----------------------------------------------------------------------


def user_running_spend_frame(orders: DataFrame, bucket_ms: int = 86_400_000) -> DataFrame:
    """Each order with the running total of its user's money up to and including its
    create_ms (orders of the same millisecond share one total)."""
    o = distinct_orders(orders).where(F.col("money").isNotNull())
    run = running_sum(
        o, ["user_id"], ["create_ms"], "money_dec", floor_to("create_ms", bucket_ms),
        "running_total", peers_share=True,
    )
    return run.select(
        "user_id", "order_id", from_millis("create_ms").alias("create_ts"), "money",
        F.col("running_total").cast(MONEY).alias("running_total"),
    )


def user_running_spend(spark: SparkSession, base: str) -> DataFrame:
    return user_running_spend_frame(_orders(spark, base))


USER_RUNNING_SPEND_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE money IS NOT NULL)
SELECT user_id, order_id, epoch_ms(create_ms) AS create_ts, money,
       sum(money::DECIMAL(18,2)) OVER (PARTITION BY user_id ORDER BY create_ms
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(18,2) AS running_total
FROM o
"""


def user_spend_having_frame(orders: DataFrame, threshold: float = 100) -> DataFrame:
    """Users whose total order money is strictly above ``threshold``."""
    o = distinct_orders(orders).where(F.col("money").isNotNull())
    return (
        o.groupBy("user_id")
        .agg(F.count("*").alias("orders"), F.sum("money_dec").cast(MONEY).alias("total"))
        .where(F.col("total") > F.lit(threshold))
    )


def user_spend_having(spark: SparkSession, base: str) -> DataFrame:
    return user_spend_having_frame(_orders(spark, base))


USER_SPEND_HAVING_SQL = """
SELECT user_id, count(*) AS orders, sum(money::DECIMAL(18,2))::DECIMAL(18,2) AS total
FROM (SELECT DISTINCT * FROM shop_orders WHERE money IS NOT NULL)
GROUP BY user_id HAVING sum(money::DECIMAL(18,2)) > 100
"""


def biggest_order_per_user_frame(orders: DataFrame) -> DataFrame:
    """Each user's order with the most money, ties to the smallest order_id.

    A min over a struct is an ordinary aggregate, so it combines map-side before the shuffle.
    """
    o = distinct_orders(orders).where(F.col("money").isNotNull())
    best = o.groupBy("user_id").agg(
        F.min(F.struct((-F.col("money")).alias("neg"), "order_id", "money", "create_ms")).alias("b")
    )
    return best.select(
        "user_id", "b.order_id", "b.money", from_millis("b.create_ms").alias("create_ts")
    )


def biggest_order_per_user(spark: SparkSession, base: str) -> DataFrame:
    return biggest_order_per_user_frame(_orders(spark, base))


BIGGEST_ORDER_PER_USER_SQL = """
SELECT user_id, order_id, money, epoch_ms(create_ms) AS create_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY money DESC, order_id) AS rn
  FROM (SELECT DISTINCT * FROM shop_orders WHERE money IS NOT NULL)) WHERE rn = 1
"""


# --- category statistics -----------------------------------------------------------------


def category_average_money_frame(orders: DataFrame) -> DataFrame:
    """Mean order money per category, exact and truncated toward zero."""
    o = distinct_orders(orders).where(F.col("money").isNotNull() & F.col("category").isNotNull())
    g = o.groupBy("category").agg(
        F.count("*").alias("orders"), F.sum("money_dec").alias("_s")
    )
    mean = F.col("_s") / F.col("orders")
    return g.select(
        "category", "orders", mean.cast("double").alias("avg_money"),
        mean.cast("bigint").alias("avg_money_trunc"),
    )


def category_average_money(spark: SparkSession, base: str) -> DataFrame:
    return category_average_money_frame(_orders(spark, base))


CATEGORY_AVERAGE_MONEY_SQL = """
SELECT lower(trim(category)) AS category, count(*) AS orders,
       (sum(money::DECIMAL(18,2)) / count(*))::DOUBLE AS avg_money,
       trunc(sum(money::DECIMAL(18,2)) / count(*))::BIGINT AS avg_money_trunc
FROM (SELECT DISTINCT * FROM shop_orders) WHERE money IS NOT NULL AND category IS NOT NULL
GROUP BY 1
"""


def category_distinct_stats_frame(orders: DataFrame) -> DataFrame:
    """Distinct buyers and the sum of distinct money values per category (all rows)."""
    o = orders.withColumn("category", norm_code("category")).where(F.col("category").isNotNull())
    return o.groupBy("category").agg(
        F.countDistinct("user_id").alias("buyers"),
        F.sum_distinct(F.col("money").cast(MONEY)).cast(MONEY).alias("distinct_money"),
    )


def category_distinct_stats(spark: SparkSession, base: str) -> DataFrame:
    return category_distinct_stats_frame(_orders(spark, base))


CATEGORY_DISTINCT_STATS_SQL = """
SELECT lower(trim(category)) AS category, count(DISTINCT user_id) AS buyers,
       sum(DISTINCT money::DECIMAL(18,2))::DECIMAL(18,2) AS distinct_money
FROM shop_orders WHERE category IS NOT NULL GROUP BY 1
"""


# --- grouping sets, rollup, cube ----------------------------------------------------------


def _set_aggs():
    return [F.count("*").alias("orders"), F.sum("money_dec").cast(MONEY).alias("money")]


def order_grouping_sets_frame(orders: DataFrame) -> DataFrame:
    """Orders and money per (category, status), per category and overall; gid 0, 1, 3."""
    o = distinct_orders(orders).withColumn("status", upper_code("status"))
    g = o.groupingSets([["category", "status"], ["category"], []], "category", "status").agg(
        F.grouping_id().alias("gid"), *_set_aggs()
    )
    return g.select("category", "status", F.col("gid").cast("int"), "orders", "money")


def order_grouping_sets(spark: SparkSession, base: str) -> DataFrame:
    return order_grouping_sets_frame(_orders(spark, base))


def order_rollup_frame(orders: DataFrame) -> DataFrame:
    """Orders and money rolled up over (UTC day, category); gid 0, 1, 3."""
    o = distinct_orders(orders).withColumn("day", F.to_date(from_millis("create_ms")))
    g = o.rollup("day", "category").agg(F.grouping_id().alias("gid"), *_set_aggs())
    return g.select("day", "category", F.col("gid").cast("int"), "orders", "money")


def order_rollup(spark: SparkSession, base: str) -> DataFrame:
    return order_rollup_frame(_orders(spark, base))


def order_cube_frame(orders: DataFrame) -> DataFrame:
    """Orders and money for every subset of (category, status); gid 0 to 3."""
    o = distinct_orders(orders).withColumn("status", upper_code("status"))
    g = o.cube("category", "status").agg(F.grouping_id().alias("gid"), *_set_aggs())
    return g.select("category", "status", F.col("gid").cast("int"), "orders", "money")


def order_cube(spark: SparkSession, base: str) -> DataFrame:
    return order_cube_frame(_orders(spark, base))


_DEDUPED = """(SELECT lower(trim(category)) AS category, upper(trim(status)) AS status,
  money::DECIMAL(18,2) AS m, epoch_ms(create_ms)::DATE AS day FROM (SELECT DISTINCT * FROM shop_orders))"""

ORDER_GROUPING_SETS_SQL = f"""
SELECT category, status, grouping(category, status)::INTEGER AS gid, count(*) AS orders,
       sum(m)::DECIMAL(18,2) AS money
FROM {_DEDUPED} GROUP BY GROUPING SETS ((category, status), (category), ())
"""

ORDER_ROLLUP_SQL = f"""
SELECT day, category, grouping(day, category)::INTEGER AS gid, count(*) AS orders,
       sum(m)::DECIMAL(18,2) AS money
FROM {_DEDUPED} GROUP BY ROLLUP (day, category)
"""

ORDER_CUBE_SQL = f"""
SELECT category, status, grouping(category, status)::INTEGER AS gid, count(*) AS orders,
       sum(m)::DECIMAL(18,2) AS money
FROM {_DEDUPED} GROUP BY CUBE (category, status)
"""


# --- buyers and reviewers ----------------------------------------------------------------


def buyers_without_review_frame(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Distinct users who ordered and never reviewed (anti join)."""
    return (
        orders.select("user_id").distinct()
        .join(reviews.select("user_id").distinct(), "user_id", "left_anti")
    )


def buyers_without_review(spark: SparkSession, base: str) -> DataFrame:
    return buyers_without_review_frame(_orders(spark, base), _reviews(spark, base))


BUYERS_WITHOUT_REVIEW_SQL = """
SELECT DISTINCT user_id FROM shop_orders EXCEPT SELECT user_id FROM order_reviews
"""


def reviewers_who_ordered_frame(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Distinct users found in both tables (semi join)."""
    return (
        orders.select("user_id").distinct()
        .join(reviews.select("user_id").distinct(), "user_id", "left_semi")
    )


def reviewers_who_ordered(spark: SparkSession, base: str) -> DataFrame:
    return reviewers_who_ordered_frame(_orders(spark, base), _reviews(spark, base))


REVIEWERS_WHO_ORDERED_SQL = """
SELECT user_id FROM shop_orders INTERSECT SELECT user_id FROM order_reviews
"""


def unreviewed_order_rows_frame(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Order rows, replays kept, whose order has no review."""
    return orders.join(reviews.select("order_id").distinct(), "order_id", "left_anti").select(
        "order_id", "user_id", "category", "money", "create_ms", "status"
    )


def unreviewed_order_rows(spark: SparkSession, base: str) -> DataFrame:
    return unreviewed_order_rows_frame(_orders(spark, base), _reviews(spark, base))


UNREVIEWED_ORDER_ROWS_SQL = """
SELECT * FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM order_reviews r WHERE r.order_id = o.order_id)
"""


def order_review_cogroup_frame(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per user, the sorted distinct order ids ordered and reviewed, side by side.

    Pairs are made distinct before grouping, so each user's lists are built from one row per
    order id, not one per replay.
    """
    o = orders.select("user_id", "order_id", F.lit(True).alias("_o"))
    r = reviews.select("user_id", "order_id", F.lit(False).alias("_o"))
    both = o.unionByName(r).distinct()
    return both.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("_o"), F.col("order_id")))).alias("ordered"),
        F.sort_array(F.collect_list(F.when(~F.col("_o"), F.col("order_id")))).alias("reviewed"),
    )


def order_review_cogroup(spark: SparkSession, base: str) -> DataFrame:
    return order_review_cogroup_frame(_orders(spark, base), _reviews(spark, base))


ORDER_REVIEW_COGROUP_SQL = """
WITH u AS (SELECT user_id FROM shop_orders UNION SELECT user_id FROM order_reviews)
SELECT u.user_id,
  coalesce((SELECT list(DISTINCT order_id ORDER BY order_id) FROM shop_orders o WHERE o.user_id = u.user_id), []) AS ordered,
  coalesce((SELECT list(DISTINCT order_id ORDER BY order_id) FROM order_reviews r WHERE r.user_id = u.user_id), []) AS reviewed
FROM u
"""


# --- windowed join and automatic reviews ------------------------------------------------


def order_review_same_window_frame(
    orders: DataFrame, reviews: DataFrame, size_ms: int = 5000
) -> DataFrame:
    """Orders joined to their reviews falling in the same tumbling window (equi-join on the
    window start, so no pair outside the window is ever formed)."""
    o = distinct_orders(orders).select(
        "order_id", floor_to("create_ms", size_ms).alias("_w"), "money"
    )
    r = reviews.select("order_id", floor_to("review_ms", size_ms).alias("_w"), "rating")
    return o.join(r, ["order_id", "_w"], "inner").select(
        "order_id", from_millis("_w").alias("window_start"), "money", "rating"
    )


def order_review_same_window(spark: SparkSession, base: str) -> DataFrame:
    return order_review_same_window_frame(_orders(spark, base), _reviews(spark, base))


ORDER_REVIEW_SAME_WINDOW_SQL = """
SELECT o.order_id, epoch_ms((o.create_ms // 5000) * 5000) AS window_start, o.money, r.rating
FROM (SELECT DISTINCT * FROM shop_orders) o JOIN order_reviews r
  ON o.order_id = r.order_id AND o.create_ms // 5000 = r.review_ms // 5000
"""


def order_auto_review_frame(
    orders: DataFrame, reviews: DataFrame | None = None, wait_ms: int = 5000
) -> DataFrame:
    """Five-star ratings for due orders not reviewed within ``wait_ms`` of creation.

    The as-of time is the latest create_ms, a scalar subquery; orders whose deadline lies
    beyond it are not due yet.
    """
    o = distinct_orders(orders).withColumn("deadline_ms", F.col("create_ms") + F.lit(wait_ms))
    as_of = orders.agg(F.max("create_ms")).scalar()
    due = o.where(F.col("deadline_ms") <= as_of)
    if reviews is not None:
        r = reviews.select(F.col("order_id").alias("_rid"), "review_ms")
        due = due.join(
            r, (due.order_id == r._rid) & (r.review_ms <= due.deadline_ms), "left_anti"
        )
    return due.select(
        "order_id", "user_id", from_millis("deadline_ms").alias("deadline"),
        F.lit(5).cast("int").alias("rating"),
    )


def order_auto_review(spark: SparkSession, base: str) -> DataFrame:
    return order_auto_review_frame(_orders(spark, base), _reviews(spark, base))


ORDER_AUTO_REVIEW_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, create_ms + 5000 AS d FROM shop_orders)
SELECT order_id, user_id, epoch_ms(d) AS deadline, 5 AS rating FROM o
WHERE d <= (SELECT max(create_ms) FROM shop_orders)
  AND NOT EXISTS (SELECT 1 FROM order_reviews r WHERE r.order_id = o.order_id AND r.review_ms <= o.d)
"""


# --- relay --------------------------------------------------------------------------------


def order_relay_success_frame(orders: DataFrame) -> DataFrame:
    """Rows with status exactly SUCCESS as JSON payloads; null fields are left out."""
    ok = orders.where(F.col("status") == F.lit("SUCCESS"))
    payload = F.to_json(
        F.struct("order_id", "user_id", "category", "money", "create_ms", "status")
    )
    return ok.select("order_id", "create_ms", payload.alias("payload"))


def order_relay_success(spark: SparkSession, base: str) -> DataFrame:
    return order_relay_success_frame(_orders(spark, base))


# --- changelog and latest orders -------------------------------------------------------


def order_changelog_frame(orders: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """Per category, running totals in (create_ms, order_id) order as a changelog: '+I' for
    the first order, then a '-U'/'+U' pair per later order."""
    o = distinct_orders(orders).where(F.col("money").isNotNull() & F.col("category").isNotNull())
    run = running_sum(
        o, ["category"], ["create_ms", "order_id"], "money_dec", floor_to("create_ms", bucket_ms),
        "total",
    )
    return changelog_of(run)


def changelog_of(run: DataFrame) -> DataFrame:
    """The changelog of orders that have their category's running ``total`` already."""
    prev = F.col("total") - F.col("money_dec")
    first = run.groupBy("category").agg(F.min(F.struct("create_ms", "order_id")).alias("_first_order"))
    rows = run.join(first, "category").withColumn("_first", F.col("_first_order") == F.struct("create_ms", "order_id")).withColumn(
        "_ops",
        F.when(
            F.col("_first"), F.array(F.struct(F.lit("+I").alias("op"), F.col("total").alias("t")))
        ).otherwise(
            F.array(
                F.struct(F.lit("-U").alias("op"), prev.alias("t")),
                F.struct(F.lit("+U").alias("op"), F.col("total").alias("t")),
            )
        ),
    )
    return rows.select("category", "order_id", F.explode("_ops").alias("c")).select(
        "category", "order_id", "c.op", F.col("c.t").cast(MONEY).alias("total")
    )


def order_changelog(spark: SparkSession, base: str) -> DataFrame:
    return order_changelog_frame(_orders(spark, base))


ORDER_CHANGELOG_SQL = """
WITH o AS (SELECT lower(trim(category)) AS category, order_id, create_ms, money::DECIMAL(18,2) AS m
           FROM (SELECT DISTINCT * FROM shop_orders) WHERE money IS NOT NULL AND category IS NOT NULL),
r AS (SELECT *, sum(m) OVER (PARTITION BY category ORDER BY create_ms, order_id ROWS UNBOUNDED PRECEDING) AS t,
             row_number() OVER (PARTITION BY category ORDER BY create_ms, order_id) AS rn FROM o)
SELECT category, order_id, '+I' AS op, t::DECIMAL(18,2) AS total FROM r WHERE rn = 1
UNION ALL SELECT category, order_id, '-U', (t - m)::DECIMAL(18,2) FROM r WHERE rn > 1
UNION ALL SELECT category, order_id, '+U', t::DECIMAL(18,2) FROM r WHERE rn > 1
"""


def latest_orders_frame(orders: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most recently created orders, ties to the smaller order_id."""
    o = distinct_orders(orders)
    best = top_k(o, [F.col("create_ms").desc(), F.col("order_id").asc()], k)
    return best.select("rank", "order_id", "user_id", "money", from_millis("create_ms").alias("create_ts"))


def latest_orders(spark: SparkSession, base: str) -> DataFrame:
    return latest_orders_frame(_orders(spark, base))


LATEST_ORDERS_SQL = """
SELECT rank, order_id, user_id, money, epoch_ms(create_ms) AS create_ts FROM (
  SELECT *, row_number() OVER (ORDER BY create_ms DESC, order_id)::INTEGER AS rank
  FROM (SELECT DISTINCT * FROM shop_orders)) WHERE rank <= 3
"""


# --- live sales screen ---------------------------------------------------------------------


def sales_dashboard_frame(orders: DataFrame, offset_hours: int = 8, top: int = 3) -> DataFrame:
    """Per local day and each second with orders: the day's running total and its top
    categories by day-to-date totals, every category's total carried forward.

    Each hour is worked on by itself: it starts from what every category had before it, so a
    day is spread over 24 pieces, and an hour has at most 3,600 steps whatever the order volume.
    """
    offset_ms = offset_hours * 3_600_000
    o = (
        distinct_orders(orders)
        .where(F.col("money").isNotNull())
        .withColumn("day", F.to_date(from_millis(F.col("create_ms") + F.lit(offset_ms))))
        .withColumn("sec", F.floor(F.col("create_ms") / 1000).cast("bigint"))
        .withColumn("hour", F.floor(F.col("sec") / 3600).cast("bigint"))
    )
    # It feeds several branches that prune different columns, so it is checkpointed (to the
    # shared checkpoint folder) rather than recomputed for each.
    checkpoint_root(orders.sparkSession)
    per_cat = o.groupBy("day", "hour", "sec", "category").agg(F.sum("money_dec").alias("m")).repartition("day", "hour").checkpoint()
    steps = running_sum(per_cat.groupBy("day", "hour", "sec").agg(F.sum("m").alias("m")), ["day"], ["sec"], "m", F.col("hour"), "day_total")
    named = per_cat.where(F.col("category").isNotNull())

    # what a category had before an hour holds for every hour up to its next orders
    in_order = Window.partitionBy("day", "category").orderBy("hour")  # 24 rows at most
    last_hour = F.unix_date("day") * 24 + (23 - offset_hours)
    so_far = named.groupBy("day", "category", "hour").agg(F.sum("m").alias("m")).select(
        "day", "category", "hour", F.sum("m").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("carried"),
        F.coalesce(F.lead("hour").over(in_order), last_hour).alias("until"))
    carried = so_far.where(F.col("hour") < F.col("until")).select(
        "day", "category", F.explode(F.sequence(F.col("hour") + 1, F.col("until"))).alias("hour"), "carried")
    entered = named.select("day", "hour", "category", "sec", F.lit(0).cast(carried.schema["carried"].dataType).alias("carried")).unionByName(
        carried.withColumn("sec", F.col("hour") * 3600))
    entered = entered.groupBy("day", "hour", "category").agg(F.min("sec").alias("first_sec"), F.sum("carried").alias("carried"))

    within = Window.partitionBy("day", "hour", "category").orderBy("sec").rowsBetween(Window.unboundedPreceding, 0)
    grid = steps.drop("m").join(entered, ["day", "hour"]).where(F.col("sec") >= F.col("first_sec"))
    filled = grid.join(named, ["day", "hour", "category", "sec"], "left").withColumn(
        "category_total", F.col("carried") + F.coalesce(F.sum("m").over(within), F.lit(0)))
    ranked = top_k_per_group(
        filled, ["day", "sec"], [F.col("category_total").desc(), F.col("category").asc()], top
    )
    return ranked.select(
        "day",
        F.timestamp_millis((F.col("sec") + 1) * 1000).alias("step_end"),
        "rank",
        "category",
        F.round("category_total", 2).cast(MONEY).alias("category_total"),
        F.round("day_total", 2).cast(MONEY).alias("day_total"),
    )


def sales_dashboard(spark: SparkSession, base: str) -> DataFrame:
    return sales_dashboard_frame(_orders(spark, base))


SALES_DASHBOARD_SQL = """
WITH o AS (SELECT lower(trim(category)) AS category, money::DECIMAL(18,2) AS m, create_ms // 1000 AS sec,
                  epoch_ms(create_ms + 8 * 3600000)::DATE AS day
           FROM (SELECT DISTINCT * FROM shop_orders) WHERE money IS NOT NULL),
steps AS (SELECT DISTINCT day, sec FROM o),
cats AS (SELECT DISTINCT day, category FROM o WHERE category IS NOT NULL),
g AS (SELECT s.day, s.sec, c.category,
        (SELECT sum(m) FROM o WHERE o.day = s.day AND o.category = c.category AND o.sec <= s.sec) AS ct,
        (SELECT sum(m) FROM o WHERE o.day = s.day AND o.sec <= s.sec) AS dt
      FROM steps s JOIN cats c ON s.day = c.day),
r AS (SELECT *, row_number() OVER (PARTITION BY day, sec ORDER BY ct DESC, category) AS rk FROM g WHERE ct IS NOT NULL)
SELECT day, epoch_ms((sec + 1) * 1000) AS step_end, rk::INTEGER AS rank, category,
       ct::DECIMAL(18,2) AS category_total, dt::DECIMAL(18,2) AS day_total
FROM r WHERE rk <= 3
"""



def current_category_totals_frame(orders: DataFrame) -> DataFrame:
    """Each category's current order total, which its changelog amounts to."""
    o = distinct_orders(orders).where(F.col("money").isNotNull() & F.col("category").isNotNull())
    return o.groupBy("category").agg(F.sum("money_dec").cast(MONEY).alias("total"))


def current_category_totals(spark: SparkSession, base: str) -> DataFrame:
    return current_category_totals_frame(_orders(spark, base))


CURRENT_CATEGORY_TOTALS_SQL = """
SELECT lower(trim(category)) AS category, sum(money::DECIMAL(18,2))::DECIMAL(18,2) AS total
FROM (SELECT DISTINCT * FROM shop_orders) WHERE money IS NOT NULL AND category IS NOT NULL GROUP BY 1
"""
