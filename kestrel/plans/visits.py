"""Site visit-action jobs (visit_actions): parsing the raw action rows, top categories by
clicks, orders and payments, the top sessions of those categories and page conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.text import norm_code
from kestrel.operators.frames import lead_across_buckets
from kestrel.operators.ranking import top_k, top_k_per_group
from kestrel.session import checkpoint_root
from kestrel.sources.tables import SCHEMAS, read_table

MISSING_TEXT = "null"
MISSING_ID = -1
ID_LISTS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]
ACTION_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _actions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "visit_actions")


def parse_visit_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Underscore-separated raw action lines to the declared visit_actions columns.

    The action time holds a space, never an underscore, so the 13 fields split cleanly.
    """
    parts = F.split(F.col(col), "_")
    fields = []
    for i, f in enumerate(SCHEMAS["visit_actions"].fields):
        v = F.get(parts, i)
        fields.append((v.try_cast(f.dataType) if not isinstance(f.dataType, T.StringType) else v).alias(f.name))
    return lines.select(*fields)


def _id_list(col: str) -> F.Column:
    c = F.col(col)
    return F.when(c == MISSING_TEXT, F.lit(None)).otherwise(
        F.transform(F.split(c, ","), lambda x: x.try_cast("bigint"))
    )


def _list_ok(col: str) -> F.Column:
    c = F.col(col)
    return (c == MISSING_TEXT) | c.rlike("^[0-9]+(,[0-9]+)*$")


def _reason() -> F.Column:
    """Why a raw action row does not parse, NULL when it does."""
    ts = F.try_to_timestamp(F.col("action_time"), F.lit(ACTION_TIME_FORMAT))
    lists_ok = _list_ok(ID_LISTS[0])
    for c in ID_LISTS[1:]:
        lists_ok = lists_ok & _list_ok(c)
    return F.when(ts.isNull(), F.lit("bad action_time")).when(~lists_ok, F.lit("bad id list"))


def classify_visit_actions(actions: DataFrame) -> DataFrame:
    """Parsed actions with ``reason`` set when the time or an id list does not parse."""
    ts = F.try_to_timestamp(F.col("action_time"), F.lit(ACTION_TIME_FORMAT))
    keyword = F.when(F.col("search_keyword") != MISSING_TEXT, F.col("search_keyword"))
    click_cat = F.when(F.col("click_category_id") != MISSING_ID, F.col("click_category_id"))
    click_prod = F.when(F.col("click_product_id") != MISSING_ID, F.col("click_product_id"))
    d = actions.select(
        "action_date", "user_id", "session_id", "page_id", ts.alias("action_ts"),
        keyword.alias("search_keyword"), click_cat.alias("click_category_id"),
        click_prod.alias("click_product_id"), *[_id_list(c).alias(c) for c in ID_LISTS], "city_id",
        _reason().alias("reason"),
    )
    action_type = (
        F.when(F.col("search_keyword").isNotNull(), "search")
        .when(F.col("click_category_id").isNotNull(), "click")
        .when(F.col("order_category_ids").isNotNull(), "order")
        .when(F.col("pay_category_ids").isNotNull(), "pay")
    )
    return d.withColumn("action_type", action_type)


CLEAN_COLUMNS = [
    "action_date", "user_id", "session_id", "page_id", "action_ts", "action_type", "search_keyword",
    "click_category_id", "click_product_id", *ID_LISTS, "city_id",
]


def visit_actions_clean_frame(actions: DataFrame) -> DataFrame:
    """Parsed actions; rows that do not parse are left for the quarantine output."""
    return classify_visit_actions(actions).where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def visit_actions_quarantine(actions: DataFrame) -> DataFrame:
    """Raw rows whose time or an id list does not parse, with the reason."""
    return actions.withColumn("reason", _reason()).where(F.col("reason").isNotNull())


def visit_actions_clean(spark: SparkSession, base: str) -> DataFrame:
    return visit_actions_clean_frame(_actions(spark, base))


def _list_sql(c):
    return f"CASE WHEN {c} = 'null' THEN NULL ELSE string_split({c}, ',')::BIGINT[] END AS {c}"


VISIT_ACTIONS_CLEAN_SQL = f"""
SELECT action_date, user_id, session_id, page_id, strptime(action_time, '%Y-%m-%d %H:%M:%S') AS action_ts,
  CASE WHEN search_keyword <> 'null' THEN 'search' WHEN click_category_id <> -1 THEN 'click'
       WHEN order_category_ids <> 'null' THEN 'order' WHEN pay_category_ids <> 'null' THEN 'pay' END AS action_type,
  nullif(search_keyword, 'null') AS search_keyword, nullif(click_category_id, -1) AS click_category_id,
  nullif(click_product_id, -1) AS click_product_id, {_list_sql('order_category_ids')}, {_list_sql('order_product_ids')},
  {_list_sql('pay_category_ids')}, {_list_sql('pay_product_ids')}, city_id
FROM visit_actions
"""


# --- top categories ----------------------------------------------------------------------------


def category_counts(clean: DataFrame) -> DataFrame:
    """Per category id: clicks, orders and payments, every id occurrence counted.

    Each row becomes one array of (category, click, order, pay) flags, exploded once, so the
    actions are read in a single pass and counted with map-side partial aggregation.
    """
    def tagged(ids: F.Column, c: int, o: int, p: int) -> F.Column:
        return F.transform(F.coalesce(ids, F.array().cast("array<bigint>")),
                           lambda x: F.struct(x.alias("category_id"), F.lit(c).alias("c"), F.lit(o).alias("o"),
                                              F.lit(p).alias("p")))

    click = F.when(F.col("click_category_id").isNotNull(), F.array(F.col("click_category_id"))).otherwise(
        F.array().cast("array<bigint>"))
    events = F.concat(tagged(click, 1, 0, 0), tagged(F.col("order_category_ids"), 0, 1, 0),
                      tagged(F.col("pay_category_ids"), 0, 0, 1))
    flat = clean.select(F.explode(events).alias("e")).select("e.*").where(F.col("category_id").isNotNull())
    return flat.groupBy("category_id").agg(
        F.sum("c").cast("bigint").alias("clicks"), F.sum("o").cast("bigint").alias("orders"),
        F.sum("p").cast("bigint").alias("pays"),
    )


def top_categories(counts: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("clicks").desc(), F.col("orders").desc(), F.col("pays").desc(), F.col("category_id").asc()]
    return top_k(counts, order, k).select("category_id", "clicks", "orders", "pays", "rank")


def hot_categories_frame(actions: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` categories by clicks, then orders, then payments.  Every row counts, also one
    whose time or another field does not parse."""
    return top_categories(category_counts(classify_visit_actions(actions)), k)


def hot_categories(spark: SparkSession, base: str) -> DataFrame:
    return hot_categories_frame(_actions(spark, base))


_COUNTS_SQL = """
WITH e AS (
  SELECT click_category_id AS cat, 1 AS c, 0 AS o, 0 AS p FROM visit_actions WHERE click_category_id <> -1
  UNION ALL SELECT unnest(string_split(order_category_ids, ','))::BIGINT, 0, 1, 0 FROM visit_actions WHERE order_category_ids <> 'null'
  UNION ALL SELECT unnest(string_split(pay_category_ids, ','))::BIGINT, 0, 0, 1 FROM visit_actions WHERE pay_category_ids <> 'null'),
n AS (SELECT cat AS category_id, sum(c)::BIGINT AS clicks, sum(o)::BIGINT AS orders, sum(p)::BIGINT AS pays FROM e GROUP BY cat),
t AS (SELECT *, row_number() OVER (ORDER BY clicks DESC, orders DESC, pays DESC, category_id) AS rk FROM n)
"""

HOT_CATEGORIES_SQL = _COUNTS_SQL + "SELECT category_id, clicks, orders, pays, rk::INTEGER AS rank FROM t WHERE rk <= 10"


def hot_categories_weighted_frame(actions: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` categories by 0.2 clicks + 0.3 orders + 0.5 payments, exact in decimal."""
    counts = category_counts(classify_visit_actions(actions))
    tenths = (F.col("clicks") * 2 + F.col("orders") * 3 + F.col("pays") * 5).cast("decimal(21,0)")
    scored = counts.withColumn("score", (tenths / F.lit(10)).cast("decimal(22,1)"))
    ranked = top_k(scored, [F.col("score").desc(), F.col("category_id").asc()], k)
    return ranked.select("category_id", "clicks", "orders", "pays", "score", "rank")


def hot_categories_weighted(spark: SparkSession, base: str) -> DataFrame:
    return hot_categories_weighted_frame(_actions(spark, base))


HOT_CATEGORIES_WEIGHTED_SQL = _COUNTS_SQL + """
, s AS (SELECT *, ((2 * clicks + 3 * orders + 5 * pays) / 10)::DECIMAL(22,1) AS score FROM n)
SELECT category_id, clicks, orders, pays, score, rk::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY score DESC, category_id) AS rk FROM s) WHERE rk <= 10
"""


def hot_category_sessions_frame(actions: DataFrame, k: int = 10, per_category: int = 10) -> DataFrame:
    """For each top category, its ``per_category`` sessions with most clicks on it.

    The parsed actions are materialised once (checkpointed to the shared checkpoint folder,
    so they survive a lost executor and hold no memory afterwards) and feed both the category
    ranking and the session counts; the top-category list has at most ``k`` rows, so joining
    it by broadcast is safe.
    """
    checkpoint_root(actions.sparkSession)
    clean = classify_visit_actions(actions).select(
        "session_id", "click_category_id", "order_category_ids", "pay_category_ids"
    ).checkpoint()
    top = top_categories(category_counts(clean), k).select("category_id")
    clicks = clean.where(F.col("click_category_id").isNotNull()).select(
        F.col("click_category_id").alias("category_id"), "session_id"
    )
    counted = clicks.join(F.broadcast(top), "category_id", "left_semi").groupBy("category_id", "session_id").agg(
        F.count("*").alias("clicks")
    )
    ranked = top_k_per_group(counted, ["category_id"], [F.col("clicks").desc(), F.col("session_id").asc()], per_category)
    return ranked.select("category_id", "session_id", "clicks", "rank")


def hot_category_sessions(spark: SparkSession, base: str) -> DataFrame:
    return hot_category_sessions_frame(_actions(spark, base))


HOT_CATEGORY_SESSIONS_SQL = _COUNTS_SQL + """
, s AS (SELECT click_category_id AS category_id, session_id, count(*) AS clicks FROM visit_actions
        WHERE click_category_id IN (SELECT category_id FROM t WHERE rk <= 10) GROUP BY ALL)
SELECT category_id, session_id, clicks, rk::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY clicks DESC, session_id) AS rk FROM s) WHERE rk <= 10
"""


# --- page conversion ---------------------------------------------------------------------------

# Page path whose single hops are measured.
PAGE_PATH = (1, 2, 3, 4, 5, 6, 7)


def page_conversion_frame(actions: DataFrame, path=PAGE_PATH) -> DataFrame:
    """Per hop (a, b) of the path: hops from a to b inside sessions, views of a and the rate.

    The next row of a session is found per (session, hour of action_time), with the first
    row of the following hour for an hour's last row, so a very long session is spread over
    many tasks.
    """
    a = lead_across_buckets(
        actions.select("session_id", "action_time", "page_id"), ["session_id"], ["action_time", "page_id"],
        ["page_id"], F.substring("action_time", 1, 13), "_next_",
    ).withColumnRenamed("_next_page_id", "_next")
    pairs = list(zip(path[:-1], path[1:]))
    spark = actions.sparkSession
    steps = spark.createDataFrame(pairs, "from_page long, to_page long")
    on_path = F.col("page_id").isin(*path[:-1])
    hops = a.where(on_path & F.col("_next").isNotNull()).groupBy(
        F.col("page_id").alias("from_page"), F.col("_next").alias("to_page")
    ).agg(F.count("*").alias("hops"))
    views = a.where(on_path).groupBy(F.col("page_id").alias("from_page")).agg(F.count("*").alias("views"))
    out = steps.join(hops, ["from_page", "to_page"], "left").join(views, "from_page", "left")
    return out.select(
        "from_page", "to_page", F.coalesce("hops", F.lit(0)).cast("bigint").alias("hops"),
        F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
        F.try_divide(F.coalesce("hops", F.lit(0)).cast("double"), F.col("views")).alias("rate"),
    )


def page_conversion(spark: SparkSession, base: str) -> DataFrame:
    return page_conversion_frame(_actions(spark, base))


PAGE_CONVERSION_SQL = """
WITH a AS (SELECT page_id, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS nxt FROM visit_actions),
p AS (SELECT range AS f, range + 1 AS t FROM range(1, 7))
SELECT p.f AS from_page, p.t AS to_page,
  (SELECT count(*) FROM a WHERE a.page_id = p.f AND a.nxt = p.t) AS hops,
  (SELECT count(*) FROM a WHERE a.page_id = p.f) AS views,
  CASE WHEN (SELECT count(*) FROM a WHERE a.page_id = p.f) = 0 THEN NULL ELSE
    (SELECT count(*) FROM a WHERE a.page_id = p.f AND a.nxt = p.t)::DOUBLE / (SELECT count(*) FROM a WHERE a.page_id = p.f) END AS rate
FROM p
"""


def visit_actions_quarantine_rows(spark: SparkSession, base: str) -> DataFrame:
    """Raw action rows whose time or an id list does not parse, with the reason."""
    return visit_actions_quarantine(_actions(spark, base))


def hot_search_keywords_frame(actions: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most searched keywords of each day; case and padding don't matter, and the text
    'null' as written marks a row without a search."""
    searches = actions.where("search_keyword <> 'null'").select(
        F.col("action_date").alias("day"), norm_code("search_keyword").alias("keyword"), "user_id").where("keyword <> ''")
    per_user = searches.groupBy("day", "keyword", "user_id").agg(F.count("*").alias("n"))
    counts = per_user.groupBy("day", "keyword").agg(F.sum("n").alias("searches"), F.count("user_id").alias("users"))
    return top_k_per_group(counts, ["day"], [F.col("searches").desc(), F.col("keyword")], k)


def hot_search_keywords(spark: SparkSession, base: str) -> DataFrame:
    return hot_search_keywords_frame(_actions(spark, base))


HOT_SEARCH_KEYWORDS_SQL = """
SELECT action_date AS day, lower(trim(search_keyword, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS keyword, count(*) AS searches, count(DISTINCT user_id) AS users,
       (row_number() OVER (PARTITION BY day ORDER BY searches DESC, keyword))::INTEGER AS rank
FROM visit_actions WHERE search_keyword <> 'null' AND keyword <> '' GROUP BY 1, 2 QUALIFY rank <= 3
"""
