"""What shoppers do over time: brand funnels, prices paid, left-over carts, sales by the buyers'
cities, and how many new visitors come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.text import norm_code
from kestrel.functions.timefmt import from_seconds
from kestrel.operators.joins import newest_before
from kestrel.plans.behavior import normalized_behavior
from kestrel.session import work_path
from kestrel.sources.tables import read_table

MONEY = "decimal(18,2)"
DAY_S = 86_400


def _buys(behavior: DataFrame) -> DataFrame:
    return behavior.where(norm_code("behavior") == "buy")


# --- brand funnel ------------------------------------------------------------------------


def brand_daily_funnel_frame(behavior: DataFrame, products: DataFrame) -> DataFrame:
    """Views, carts, favourites, purchases and revenue per day and brand.

    Rows are counted per day and item before the catalogue is joined, so a popular item meets it
    once a day.  Items without a product or a brand go to ``other``; a missing price adds 0.
    """
    names = {"pv": "views", "cart": "carts", "fav": "favs", "buy": "buys"}
    per_item = normalized_behavior(behavior).groupBy(F.to_date(from_seconds("ts")).alias("day"), "item_id").agg(
        *[F.count_if(F.col("behavior") == code).alias(name) for code, name in names.items()])
    dim = products.select(F.col("id").alias("item_id"), "brand", F.col("price").cast(MONEY).alias("price"))
    return per_item.join(dim, "item_id", "left").groupBy("day", F.coalesce("brand", F.lit("other")).alias("brand")).agg(
        *[F.sum(name).alias(name) for name in names.values()],
        F.coalesce(F.sum(F.col("buys") * F.col("price")), F.lit(0)).cast(MONEY).alias("revenue"))


def brand_daily_funnel(spark: SparkSession, base: str) -> DataFrame:
    return brand_daily_funnel_frame(read_table(spark, base, "user_behavior"), read_table(spark, base, "products"))


BRAND_DAILY_FUNNEL_SQL = """
SELECT make_timestamp(ts * 1000000)::DATE AS day, coalesce(p.brand, 'other') AS brand,
       count(*) FILTER (b.code = 'pv') AS views, count(*) FILTER (b.code = 'cart') AS carts,
       count(*) FILTER (b.code = 'fav') AS favs, count(*) FILTER (b.code = 'buy') AS buys,
       coalesce(sum(p.price::DECIMAL(18,2)) FILTER (b.code = 'buy'), 0)::DECIMAL(18,2) AS revenue
FROM (SELECT *, lower(trim(behavior)) AS code FROM user_behavior) b LEFT JOIN products p ON p.id = b.item_id
WHERE b.code IN ('pv', 'cart', 'fav', 'buy') GROUP BY ALL
"""


# --- prices at the time of purchase --------------------------------------------------------


def buy_prices_at_purchase_frame(behavior: DataFrame, products: DataFrame, changes: DataFrame) -> DataFrame:
    """Every purchase with its item's catalogue price at that moment.

    The catalogue and its changes form one history per item.  Indexing and deleting say whether
    the item is listed; these two and updates that give a price say what it costs.
    """
    op, price = norm_code("op"), F.struct("price")
    start = products.select(
        F.col("id").alias("item_id"), F.lit(-(1 << 60)).alias("at"), F.lit(0).cast("long").alias("change_seq"),
        F.lit(True).alias("listed"), price.alias("priced"))
    later = changes.where(op.isin("index", "update", "delete")).select(
        F.col("id").alias("item_id"), F.unix_micros("changed_at").alias("at"), "change_seq",
        F.when(op == "index", True).when(op == "delete", False).alias("listed"),
        F.when((op != "update") | F.col("price").isNotNull(), price).alias("priced"))
    buys = _buys(behavior).select("user_id", "item_id", "ts", (F.col("ts") * 1_000_000).alias("at"))
    dated = newest_before(
        buys, start.unionByName(later), ["item_id"], "at", ["listed", "priced"], DAY_S * 1_000_000, ["change_seq"])
    listed = F.coalesce("listed", F.lit(False))
    return dated.select(
        "user_id", "item_id", from_seconds("ts").alias("ts"), listed.alias("listed"), F.when(listed, F.col("priced.price")).alias("price"))


def buy_prices_at_purchase(spark: SparkSession, base: str) -> DataFrame:
    return buy_prices_at_purchase_frame(*[read_table(spark, base, t) for t in ("user_behavior", "products", "product_changes")])


BUY_PRICES_AT_PURCHASE_SQL = """
WITH h AS (
  SELECT id, 0 AS us, 0 AS seq, true AS listed, {'p': price} AS priced FROM products
  UNION ALL
  SELECT id, epoch_us(changed_at), change_seq, CASE o WHEN 'index' THEN true WHEN 'delete' THEN false END,
         CASE WHEN o <> 'update' OR price IS NOT NULL THEN {'p': price} END
  FROM (SELECT *, lower(trim(op)) AS o FROM product_changes) WHERE o IN ('index', 'update', 'delete')),
s AS (
  SELECT id, us, last_value(listed IGNORE NULLS) OVER w AS listed, last_value(priced IGNORE NULLS) OVER w AS priced
  FROM h WINDOW w AS (PARTITION BY id ORDER BY us, seq ROWS UNBOUNDED PRECEDING)
  QUALIFY lead(us) OVER (PARTITION BY id ORDER BY us, seq) IS DISTINCT FROM us)
SELECT b.user_id, b.item_id, make_timestamp(b.ts * 1000000) AS ts, coalesce(s.listed, false) AS listed,
       CASE WHEN s.listed THEN s.priced.p END AS price
FROM (SELECT *, ts * 1000000 AS us FROM user_behavior WHERE lower(trim(behavior)) = 'buy') b
ASOF LEFT JOIN s ON b.item_id = s.id AND b.us >= s.us
"""


# --- carts and purchases -------------------------------------------------------------------


def cart_outcomes_frame(behavior: DataFrame) -> DataFrame:
    """Cart entries per user and item, and how many a purchase used up.  Repeated events count once."""
    events = behavior.select("user_id", "item_id", norm_code("behavior").alias("code"), "ts")
    counts = events.where(F.col("code").isin("cart", "buy")).distinct().groupBy("user_id", "item_id").agg(
        F.count_if(F.col("code") == "cart").alias("carts"), F.count_if(F.col("code") == "buy").alias("buys"))
    bought = F.least("carts", "buys")
    return counts.where("carts > 0").select(
        "user_id", "item_id", "carts", bought.alias("bought"), (F.col("carts") - bought).alias("left_over"))


def cart_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return cart_outcomes_frame(read_table(spark, base, "user_behavior"))


CART_OUTCOMES_SQL = """
SELECT user_id, item_id, count(*) FILTER (code = 'cart') AS carts,
       least(count(*) FILTER (code = 'cart'), count(*) FILTER (code = 'buy')) AS bought,
       greatest(count(*) FILTER (code = 'cart') - count(*) FILTER (code = 'buy'), 0) AS left_over
FROM (SELECT DISTINCT user_id, item_id, lower(trim(behavior)) AS code, ts FROM user_behavior)
GROUP BY user_id, item_id HAVING count(*) FILTER (code = 'cart') > 0
"""


# --- sales by city -------------------------------------------------------------------------


def buys_with_city(behavior: DataFrame, profiles: DataFrame) -> DataFrame:
    """Purchases with the city of the buyer's profile as it was then; ``has_profile`` is false
    where the buyer had none yet."""
    versions = profiles.select("user_id", F.col("valid_from").alias("ts"), F.struct(norm_code("city").alias("city")).alias("profile"))
    buys = newest_before(_buys(behavior).select("user_id", "item_id", "ts"), versions, ["user_id"], "ts", ["profile"], DAY_S)
    return buys.select("user_id", "item_id", "ts", F.col("profile.city").alias("city"), F.col("profile").isNotNull().alias("has_profile"))


def city_daily_sales_frame(buys: DataFrame) -> DataFrame:
    """Purchases and distinct buyers per day and city."""
    per_buyer = buys.groupBy(F.to_date(from_seconds("ts")).alias("day"), "city", "user_id").agg(F.count("*").alias("n"))
    return per_buyer.groupBy("day", "city").agg(F.sum("n").alias("buys"), F.count("user_id").alias("buyers"))


def write_buys_with_city(spark: SparkSession, base: str, path: str) -> None:
    """Write the purchases under ``path``; those made before the buyer had a profile land in the
    side folder ``has_profile=false``."""
    buys = buys_with_city(read_table(spark, base, "user_behavior"), read_table(spark, base, "user_profiles"))
    buys.write.mode("errorifexists").partitionBy("has_profile").parquet(path)


def city_daily_sales(spark: SparkSession, base: str) -> DataFrame:
    path = work_path(spark, "buys_with_city")
    write_buys_with_city(spark, base, path)
    stored = spark.read.schema("user_id long, item_id long, ts long, city string, has_profile boolean").parquet(path)
    return city_daily_sales_frame(stored)


CITY_DAILY_SALES_SQL = """
SELECT make_timestamp(b.ts * 1000000)::DATE AS day, lower(trim(p.city)) AS city, count(*) AS buys, count(DISTINCT b.user_id) AS buyers
FROM (SELECT * FROM user_behavior WHERE lower(trim(behavior)) = 'buy') b
ASOF LEFT JOIN (SELECT DISTINCT user_id, valid_from, city FROM user_profiles) p ON b.user_id = p.user_id AND b.ts >= p.valid_from
GROUP BY ALL
"""


# --- retention -----------------------------------------------------------------------------


def visitor_retention_frame(behavior: DataFrame) -> DataFrame:
    """Per first day, how many of its new visitors are active again each number of days later."""
    days = behavior.where("user_id IS NOT NULL AND ts IS NOT NULL").groupBy("user_id").agg(
        F.collect_set(F.to_date(from_seconds("ts"))).alias("days"))
    active = days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    back = active.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count("*").alias("returned"))
    new = F.max(F.when(F.col("days_later") == 0, F.col("returned"))).over(Window.partitionBy("first_day"))
    return back.withColumn("new_users", new).select(
        "first_day", "days_later", "new_users", "returned", (F.col("returned") / F.col("new_users")).alias("rate"))


def visitor_retention(spark: SparkSession, base: str) -> DataFrame:
    return visitor_retention_frame(read_table(spark, base, "user_behavior"))


VISITOR_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, make_timestamp(ts * 1000000)::DATE AS day FROM user_behavior),
f AS (SELECT user_id, min(day) AS first_day FROM a GROUP BY user_id),
n AS (SELECT first_day, count(*) AS new_users FROM f GROUP BY first_day)
SELECT first_day, (day - first_day)::INTEGER AS days_later, any_value(new_users) AS new_users, count(*) AS returned,
       count(*) / any_value(new_users) AS rate
FROM a JOIN f USING (user_id) JOIN n USING (first_day) GROUP BY ALL
"""
