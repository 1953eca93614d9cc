"""Phone traffic jobs (phone_traffic): per-phone totals from raw tab-separated usage lines,
rejects with a reason, top phones and output buckets by number prefix."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.parse import non_negative_long, tab_fields
from kestrel.operators.ranking import top_k
from kestrel.session import work_path
from kestrel.sources.tables import read_table

# Phone number prefixes with their own output bucket, in bucket order 0..3; others go to 4.
PREFIX_BUCKETS = ("136", "137", "138", "139")


def parse_traffic(lines: DataFrame) -> DataFrame:
    """Each line with phone, up, down and ``reason`` (NULL when valid).

    Valid: at least 6 tab-separated fields after trailing empty ones are dropped, and the
    third and second fields from the end are non-negative integers (up and down bytes).
    """
    f = tab_fields("line")
    d = lines.withColumn("_f", f).withColumn("_n", F.size("_f"))
    up = non_negative_long(F.element_at("_f", -3))
    down = non_negative_long(F.element_at("_f", -2))
    d = d.withColumn("up", F.when(F.col("_n") >= 6, up)).withColumn(
        "down", F.when(F.col("_n") >= 6, down)
    )
    reason = (
        F.when(F.col("_n") < 6, F.lit("fewer than 6 fields"))
        .when(F.col("up").isNull(), F.lit("bad up bytes"))
        .when(F.col("down").isNull(), F.lit("bad down bytes"))
    )
    return d.select(
        "line", F.get("_f", 1).alias("phone"), "up", "down", reason.alias("reason")
    )


def totals_of(parsed: DataFrame) -> DataFrame:
    ok = parsed.where(F.col("reason").isNull())
    return ok.groupBy("phone").agg(F.sum("up").alias("up"), F.sum("down").alias("down")).withColumn(
        "total", F.col("up") + F.col("down")
    )


def traffic_totals_frame(lines: DataFrame) -> DataFrame:
    """Up, down and total bytes per phone over its valid lines."""
    return totals_of(parse_traffic(lines))


def traffic_totals_run(lines: DataFrame, out_dir: str) -> None:
    """Write per-phone totals and the rejected lines with their reason."""
    parsed = parse_traffic(lines).persist()
    try:
        totals_of(parsed).write.mode("errorifexists").parquet(os.path.join(out_dir, "totals"))
        parsed.where(F.col("reason").isNotNull()).select("line", "reason").write.mode(
            "overwrite"
        ).parquet(os.path.join(out_dir, "rejected"))
    finally:
        parsed.unpersist()


def traffic_totals(spark: SparkSession, base: str) -> DataFrame:
    """Totals per phone; the run also writes the rejected lines beside them."""
    out = work_path(spark, "traffic_totals")
    traffic_totals_run(read_table(spark, base, "phone_traffic"), out)
    return spark.read.parquet(os.path.join(out, "totals"))


_TRAFFIC_SQL = """
WITH s AS (SELECT string_split(regexp_replace(line, '\\t+$', ''), chr(9)) AS f FROM phone_traffic),
v AS (SELECT f[2] AS phone, f[len(f) - 2]::BIGINT AS up, f[len(f) - 1]::BIGINT AS down FROM s
      WHERE len(f) >= 6 AND regexp_matches(f[len(f) - 2], '^[0-9]+$') AND regexp_matches(f[len(f) - 1], '^[0-9]+$')),
t AS (SELECT phone, sum(up)::BIGINT AS up, sum(down)::BIGINT AS down, (sum(up) + sum(down))::BIGINT AS total
      FROM v GROUP BY phone)
"""

TRAFFIC_TOTALS_SQL = _TRAFFIC_SQL + "SELECT * FROM t"


def traffic_top_frame(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` phones with the most total bytes, ties to the smaller phone."""
    t = traffic_totals_frame(lines)
    return top_k(t, [F.col("total").desc(), F.col("phone").asc()], k).select(
        "phone", "up", "down", "total", "rank"
    )


def traffic_top(spark: SparkSession, base: str) -> DataFrame:
    return traffic_top_frame(read_table(spark, base, "phone_traffic"))


TRAFFIC_TOP_SQL = _TRAFFIC_SQL + """
SELECT phone, up, down, total, rk::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY total DESC, phone) AS rk FROM t) WHERE rk <= 10
"""


def prefix_bucket(phone) -> F.Column:
    """Output bucket of a phone number by its first three digits."""
    expr = F.lit(len(PREFIX_BUCKETS))
    for i, p in reversed(list(enumerate(PREFIX_BUCKETS))):
        expr = F.when(phone.startswith(p), F.lit(i)).otherwise(expr)
    return expr.cast("int")


def traffic_route_by_prefix_frame(lines: DataFrame) -> DataFrame:
    t = traffic_totals_frame(lines)
    return t.select("phone", prefix_bucket(F.col("phone")).alias("bucket"), "up", "down", "total")


def traffic_route_by_prefix(spark: SparkSession, base: str) -> DataFrame:
    """Totals written to one folder per prefix bucket, read back."""
    out = work_path(spark, "traffic_buckets")
    traffic_route_by_prefix_frame(read_table(spark, base, "phone_traffic")).write.mode(
        "overwrite"
    ).partitionBy("bucket").parquet(out)
    return spark.read.parquet(out).select(
        "phone", F.col("bucket").cast("int"), "up", "down", "total"
    )


TRAFFIC_ROUTE_BY_PREFIX_SQL = _TRAFFIC_SQL + """
SELECT phone, CASE WHEN starts_with(phone, '136') THEN 0 WHEN starts_with(phone, '137') THEN 1
  WHEN starts_with(phone, '138') THEN 2 WHEN starts_with(phone, '139') THEN 3 ELSE 4 END AS bucket,
  up, down, total FROM t
"""


def traffic_rejects_frame(lines: DataFrame) -> DataFrame:
    """Usage lines that do not parse, with the reason."""
    return parse_traffic(lines).where(F.col("reason").isNotNull()).select("line", "reason")


def traffic_rejects(spark: SparkSession, base: str) -> DataFrame:
    return traffic_rejects_frame(read_table(spark, base, "phone_traffic"))
