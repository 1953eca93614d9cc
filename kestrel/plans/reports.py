"""Reports that put several tables, or two states of one table, side by side."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import norm_code
from kestrel.functions.timefmt import from_millis, from_seconds
from kestrel.plans.catalog import PRODUCT_INDEX_SYNC_SQL, product_index_sync_frame
from kestrel.session import checkpoint_root
from kestrel.sources.tables import read_table

MONEY = "decimal(18,2)"
OFFER = ["title", "category", "brand", "price"]


def daily_report_frame(behavior: DataFrame, orders: DataFrame, reviews: DataFrame, clicks: DataFrame, posts: DataFrame) -> DataFrame:
    """Traffic, sales, reviews, ad clicks and posts of each UTC day.

    Each table is brought down to one row a day first; the days are then joined so that a day
    which only one table knows is there, too, with zeros for the rest."""
    day = lambda at: F.to_date(at).alias("day")
    paid = F.upper("status") == "SUCCESS"
    parts = [
        behavior.where(norm_code("behavior") == "pv").groupBy(day(from_seconds("ts"))).agg(
            F.count("*").alias("views"), F.count_distinct("user_id").alias("visitors")),
        orders.dropDuplicates(["order_id"]).groupBy(day(from_millis("create_ms"))).agg(
            F.count("*").alias("orders"), F.sum(F.when(paid, F.col("money").cast(MONEY))).alias("revenue")),
        reviews.distinct().groupBy(day(from_millis("review_ms"))).agg(F.count("*").alias("reviews"), F.avg("rating").alias("avg_rating")),
        clicks.groupBy(day(from_millis("click_ms"))).agg(F.count("*").alias("clicks")),
        posts.distinct().groupBy(day(from_millis("ts_ms"))).agg(F.count("*").alias("posts")),
    ]
    days = reduce(lambda left, right: left.join(right, "day", "full"), parts)
    known = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return days.select(
        "day", known("views"), known("visitors"), known("orders"), F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
        known("reviews"), "avg_rating", known("clicks"), known("posts"))


def daily_report(spark: SparkSession, base: str) -> DataFrame:
    tables = ("user_behavior", "shop_orders", "order_reviews", "ad_clicks", "posts")
    return daily_report_frame(*[read_table(spark, base, t) for t in tables])


DAILY_REPORT_SQL = """
WITH b AS (SELECT epoch_ms(ts * 1000)::DATE AS day, count(*) AS views, count(DISTINCT user_id) AS visitors
           FROM user_behavior WHERE lower(trim(behavior)) = 'pv' GROUP BY 1),
o AS (SELECT epoch_ms(create_ms)::DATE AS day, count(*) AS orders, sum(CASE WHEN upper(status) = 'SUCCESS' THEN money::DECIMAL(18,2) END) AS revenue
      FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY 1),
r AS (SELECT epoch_ms(review_ms)::DATE AS day, count(*) AS reviews, avg(rating) AS avg_rating FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY 1),
c AS (SELECT epoch_ms(click_ms)::DATE AS day, count(*) AS clicks FROM ad_clicks GROUP BY 1),
p AS (SELECT epoch_ms(ts_ms)::DATE AS day, count(*) AS posts FROM (SELECT DISTINCT * FROM posts) GROUP BY 1),
d AS (SELECT day FROM b UNION SELECT day FROM o UNION SELECT day FROM r UNION SELECT day FROM c UNION SELECT day FROM p)
SELECT day, coalesce(views, 0) AS views, coalesce(visitors, 0) AS visitors, coalesce(orders, 0) AS orders,
       coalesce(revenue, 0)::DECIMAL(18,2) AS revenue, coalesce(reviews, 0) AS reviews, avg_rating, coalesce(clicks, 0) AS clicks,
       coalesce(posts, 0) AS posts
FROM d LEFT JOIN b USING (day) LEFT JOIN o USING (day) LEFT JOIN r USING (day) LEFT JOIN c USING (day) LEFT JOIN p USING (day)
"""


def bag_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every row of either table with ``change``: 'same', 'removed' or 'added'.

    Rows count as often as they occur: of a row that is there three times before and once after,
    one stays the same and two are removed.  Nulls equal each other."""
    tagged = lambda change, rows: rows.select(F.lit(change).alias("change"), *before.columns)
    return (
        tagged("same", before.intersectAll(after)).unionAll(tagged("removed", before.exceptAll(after)))
        .unionAll(tagged("added", after.exceptAll(before)))
    )


def catalogue_offer_changes_frame(products: DataFrame, changes: DataFrame) -> DataFrame:
    """What differs between the offers before and after the catalogue's changes.  A product that
    was deleted and entered again under another id is the same offer."""
    checkpoint_root(products.sparkSession)
    after = product_index_sync_frame(products, changes).select(*OFFER).checkpoint()  # read three times
    return bag_changes(products.select(*OFFER), after)


def catalogue_offer_changes(spark: SparkSession, base: str) -> DataFrame:
    return catalogue_offer_changes_frame(read_table(spark, base, "products"), read_table(spark, base, "product_changes"))


CATALOGUE_OFFER_CHANGES_SQL = f"""
WITH b AS (SELECT title, category, brand, price FROM products), a AS (SELECT title, category, brand, price FROM ({PRODUCT_INDEX_SYNC_SQL}))
SELECT 'same' AS change, * FROM (SELECT * FROM b INTERSECT ALL SELECT * FROM a)
UNION ALL SELECT 'removed', * FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a)
UNION ALL SELECT 'added', * FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)
"""
