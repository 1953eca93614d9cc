"""Advertising click jobs (ad_clicks): parsing the click stream, top ads per area, the
daily click blacklist, per-day counts without blacklisted users, and the recent trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import norm_code, strip_ws
from kestrel.functions.timefmt import from_millis
from kestrel.operators.ranking import top_k_per_group
from kestrel.sources.tables import read_table

CITY_SCHEMA = "cityId bigint, cityName string, area string"
BAN_THRESHOLD = 30


def _clicks(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ad_clicks")


def json_object(text: str) -> F.Column:
    """The whole of ``text`` as a variant, or null unless it is one JSON object and nothing else.

    Parsers stop behind the first value, whatever follows.  So the text is put into a list, in
    front of its own hash, which makes the end unforeseeable; only if the text is one value is the
    hash the second of the list.
    """
    last = F.xxhash64(text)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), last.cast("string"), F.lit("]")))
    opens = F.ltrim(F.col(text), F.lit(" \t\r\n")).startswith("{")
    return F.when((F.try_variant_get(both, "$[1]", "bigint") == last) & opens, F.try_parse_json(F.col(text)))


def with_city(clicks: DataFrame) -> DataFrame:
    """Clicks with the city JSON decoded into ``_city`` (null when malformed)."""
    return clicks.withColumn("_city", F.when(json_object("city").isNotNull(), F.from_json("city", CITY_SCHEMA)))


def _json_type(v: F.Column, *fields: str) -> F.Column:
    """The JSON types of an object's ``fields``, as the schema of an object that has no others."""
    only = F.try_variant_get(v, "$", f"struct<{', '.join(f'{f}: variant' for f in fields)}>")
    return F.schema_of_variant(F.to_variant_object(only))


def ad_clicks_classified(clicks: DataFrame) -> DataFrame:
    """Every click parsed, with ``reason`` set for rows whose city is missing or is not a
    JSON object with an integer cityId and text cityName and area (other fields ignored).

    The city is parsed as a variant, so the JSON type of each field can be checked: a quoted
    number or a decimal is not an integer id, and a number is not a name.  A filter on ``reason``
    parses the city again wherever the reason names it, so the reason names it once.
    """
    c, v = clicks.withColumn("_v", json_object("city")), F.col("_v")
    well_formed = _json_type(v, "area", "cityId", "cityName") == "OBJECT<area: STRING, cityId: BIGINT, cityName: STRING>"
    reason = F.when(F.col("city").isNull(), F.lit("missing city")).when(
        ~F.coalesce(well_formed, F.lit(False)), F.lit("malformed city")
    )
    return c.select(
        from_millis("click_ms").alias("click_ts"), F.to_date(from_millis("click_ms")).alias("day"),
        F.try_variant_get(v, "$.area", "string").alias("area"),
        F.try_variant_get(v, "$.cityId", "bigint").alias("city_id"),
        F.try_variant_get(v, "$.cityName", "string").alias("city_name"),
        strip_ws("user_id").alias("user_id"), "ad_id",
        reason.alias("reason"), "city", F.col("user_id").alias("raw_user_id"), "click_ms",
    )


def ad_clicks_clean_frame(clicks: DataFrame) -> DataFrame:
    """Valid clicks with decoded city fields, trimmed user id and UTC day."""
    return ad_clicks_classified(clicks).where(F.col("reason").isNull()).select(
        "click_ts", "day", "area", "city_id", "city_name", "user_id", "ad_id"
    )


def ad_clicks_quarantine(clicks: DataFrame) -> DataFrame:
    """Raw rows with a missing or malformed city, and why."""
    return ad_clicks_classified(clicks).where(F.col("reason").isNotNull()).select(
        "click_ms", "city", F.col("raw_user_id").alias("user_id"), "ad_id", "reason"
    )


def parse_click_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Tab-separated raw click lines (click_ms, area, city, user_id, ad_id) to typed columns."""
    p = F.split(F.col(col), "\t")
    return lines.select(
        F.get(p, 0).try_cast("bigint").alias("click_ms"), F.get(p, 1).alias("area"),
        F.get(p, 2).alias("city"), F.get(p, 3).alias("user_id"), F.get(p, 4).alias("ad_id"),
    )


def ad_clicks_clean(spark: SparkSession, base: str) -> DataFrame:
    return ad_clicks_clean_frame(_clicks(spark, base))


AD_CLICKS_CLEAN_SQL = """
WITH c AS (SELECT *, CASE WHEN json_valid(city) AND json_type(city) = 'OBJECT' THEN city END AS j FROM ad_clicks)
SELECT epoch_ms(click_ms) AS click_ts, epoch_ms(click_ms)::DATE AS day, j->>'area' AS area, (j->>'cityId')::BIGINT AS city_id,
       j->>'cityName' AS city_name, trim(user_id) AS user_id, ad_id
FROM c WHERE j IS NOT NULL AND json_type(j->'cityId') IN ('UBIGINT', 'BIGINT') AND json_type(j->'cityName') = 'VARCHAR'
  AND json_type(j->'area') = 'VARCHAR'
"""


# --- top ads per area -------------------------------------------------------------------------


def top_ads_per_area_frame(clicks: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most clicked ads in each (trimmed, lower-cased) area."""
    c = clicks.withColumn("area", norm_code("area")).where(F.col("area").isNotNull())
    counts = c.groupBy("area", "ad_id").agg(F.count("*").alias("clicks"))
    return top_k_per_group(counts, ["area"], [F.col("clicks").desc(), F.col("ad_id").asc()], k).select(
        "area", "ad_id", "clicks", "rank"
    )


def top_ads_per_area(spark: SparkSession, base: str) -> DataFrame:
    return top_ads_per_area_frame(_clicks(spark, base))


TOP_ADS_PER_AREA_SQL = """
SELECT area, ad_id, clicks, rk::INTEGER AS rank FROM (
  SELECT lower(trim(area)) AS area, ad_id, count(*) AS clicks,
         row_number() OVER (PARTITION BY lower(trim(area)) ORDER BY count(*) DESC, ad_id) AS rk
  FROM ad_clicks WHERE area IS NOT NULL GROUP BY 1, 2) WHERE rk <= 3
"""


# --- blacklist ------------------------------------------------------------------------------------


def daily_user_ad_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (UTC day, trimmed user, ad): the additive daily count store."""
    return clicks.groupBy(
        F.to_date(from_millis("click_ms")).alias("day"), strip_ws("user_id").alias("user_id"), "ad_id"
    ).agg(F.count("*").alias("clicks"))


def blacklist_from_counts(counts: DataFrame, threshold: int = BAN_THRESHOLD) -> DataFrame:
    """Users whose clicks on one ad in one day exceed ``threshold``: the first such day, the
    smallest crossing ad that day and its count.

    Clicks after a user's ban day are dropped before counting, but that never changes the
    first crossing day, so the blacklist follows from the plain counts.
    """
    crossing = counts.where(F.col("clicks") > threshold)
    first = crossing.groupBy("user_id").agg(F.min(F.struct("day", "ad_id", "clicks")).alias("f"))
    return first.select("user_id", F.col("f.day").alias("ban_day"), F.col("f.ad_id").alias("ad_id"),
                        F.col("f.clicks").alias("day_clicks"))


def ad_blacklist_frame(clicks: DataFrame, threshold: int = BAN_THRESHOLD) -> DataFrame:
    return blacklist_from_counts(daily_user_ad_counts(clicks), threshold)


def ad_blacklist_batch(spark: SparkSession, base: str) -> DataFrame:
    return ad_blacklist_frame(_clicks(spark, base))


_COUNTS_SQL = """
WITH d AS (SELECT epoch_ms(click_ms)::DATE AS day, trim(user_id) AS user_id, ad_id, count(*) AS clicks FROM ad_clicks GROUP BY ALL),
b AS (SELECT user_id, day AS ban_day, ad_id, clicks AS day_clicks FROM d WHERE clicks > 30
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY day, ad_id) = 1)
"""

AD_BLACKLIST_SQL = _COUNTS_SQL + "SELECT * FROM b"


def ad_daily_counts_frame(clicks: DataFrame, threshold: int = BAN_THRESHOLD) -> DataFrame:
    """Clicks per (day, area, city, ad) from the city JSON, without banned users' later days.

    The blacklist holds one row per banned user, far fewer than clicks; it is joined by key
    and adaptive execution broadcasts it only when its measured size is small.
    """
    c = with_city(clicks).where(F.col("_city.cityName").isNotNull() & F.col("_city.area").isNotNull())
    c = c.select(
        F.to_date(from_millis("click_ms")).alias("day"), strip_ws("user_id").alias("user_id"), "ad_id",
        F.col("_city.area").alias("area"), F.col("_city.cityName").alias("city_name"),
    )
    bans = ad_blacklist_frame(clicks, threshold).select("user_id", "ban_day")
    kept = c.join(bans, "user_id", "left").where(F.col("ban_day").isNull() | (F.col("day") <= F.col("ban_day")))
    return kept.groupBy("day", "area", "city_name", "ad_id").agg(F.count("*").alias("clicks"))


def ad_daily_counts_batch(spark: SparkSession, base: str) -> DataFrame:
    return ad_daily_counts_frame(_clicks(spark, base))


AD_DAILY_COUNTS_SQL = _COUNTS_SQL + """
, c AS (SELECT epoch_ms(click_ms)::DATE AS day, trim(user_id) AS user_id, ad_id, city->>'area' AS area, city->>'cityName' AS city_name
        FROM ad_clicks WHERE json_valid(city) AND json_type(city) = 'OBJECT'
          AND json_type(city->'cityName') = 'VARCHAR' AND json_type(city->'area') = 'VARCHAR')
SELECT c.day, c.area, c.city_name, c.ad_id, count(*) AS clicks FROM c LEFT JOIN b USING (user_id)
WHERE b.ban_day IS NULL OR c.day <= b.ban_day GROUP BY ALL
"""


# --- recent trend ---------------------------------------------------------------------------------


def ad_recent_trend_frame(clicks: DataFrame, span_ms: int = 120_000) -> DataFrame:
    """Per ad, clicks per minute over the ``span_ms`` up to the latest click."""
    as_of = clicks.agg(F.max("click_ms")).scalar()
    recent = clicks.where((F.col("click_ms") > as_of - F.lit(span_ms)) & (F.col("click_ms") <= as_of))
    per_min = recent.groupBy("ad_id", F.date_trunc("minute", from_millis("click_ms")).alias("minute")).agg(
        F.count("*").alias("clicks")
    )
    return per_min.groupBy("ad_id").agg(F.sort_array(F.collect_list(F.struct("minute", "clicks"))).alias("trend"))


def ad_recent_trend(spark: SparkSession, base: str) -> DataFrame:
    return ad_recent_trend_frame(_clicks(spark, base))


AD_RECENT_TREND_SQL = """
WITH r AS (SELECT * FROM ad_clicks WHERE click_ms > (SELECT max(click_ms) FROM ad_clicks) - 120000),
m AS (SELECT ad_id, date_trunc('minute', epoch_ms(click_ms)) AS minute, count(*) AS clicks FROM r GROUP BY ALL)
SELECT ad_id, list({'minute': minute, 'clicks': clicks} ORDER BY minute) AS trend FROM m GROUP BY ad_id
"""


def ad_clicks_quarantine_rows(spark: SparkSession, base: str) -> DataFrame:
    """Raw click rows whose city is missing or malformed, with the reason."""
    return ad_clicks_quarantine(_clicks(spark, base))


AD_CLICKS_QUARANTINE_SQL = """
WITH c AS (SELECT *, CASE WHEN json_valid(city) AND json_type(city) = 'OBJECT' THEN city END AS j FROM ad_clicks)
SELECT click_ms, city, user_id, ad_id, CASE WHEN city IS NULL THEN 'missing city' ELSE 'malformed city' END AS reason
FROM c WHERE NOT coalesce(j IS NOT NULL AND json_type(j->'cityId') IN ('UBIGINT', 'BIGINT')
  AND json_type(j->'cityName') = 'VARCHAR' AND json_type(j->'area') = 'VARCHAR', false)
"""
