"""Web access log jobs (access_log): cleaning with rejects, hits per minute, top pages per
day, routing by keyword and compaction of many small log files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.parse import access_time, access_tokens, integer_value, token
from kestrel.operators.prefix import running_sum
from kestrel.operators.ranking import top_k_per_group
from kestrel.session import work_path
from kestrel.sources.sinks import counting, write_report
from kestrel.sources.tables import read_table


def _logs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "access_log")


# --- cleaning ------------------------------------------------------------------------------


def classify_access_lines(logs: DataFrame) -> DataFrame:
    """Every line with its parsed fields and ``reason`` (NULL for a valid line).

    A line is valid when it has more than 11 tokens, its time parses and its status (token 8)
    is an integer below 400.  Valid and invalid lines are disjoint.
    """
    t = access_tokens("line")
    parsed = logs.withColumn("_t", t).withColumn("time", access_time(F.col("_t"))).withColumn(
        "status", integer_value(token(F.col("_t"), 8))
    )
    n = F.size("_t")
    reason = (
        F.when(n <= 11, F.lit("too few tokens"))
        .when(F.col("time").isNull(), F.lit("bad time"))
        .when(F.col("status").isNull(), F.lit("bad status"))
        .when(F.col("status") >= 400, F.lit("error status"))
    )
    tk = F.col("_t")
    agent = F.when(n > 12, F.concat_ws(" ", token(tk, 11), token(tk, 12))).otherwise(token(tk, 11))
    return parsed.select(
        "file", "line_no", "line",
        token(tk, 0).alias("addr"), token(tk, 1).alias("remote_user"), "time",
        token(tk, 6).alias("url"), "status", token(tk, 9).alias("bytes"),
        token(tk, 10).alias("referer"), agent.alias("agent"), reason.alias("reason"),
    )


CLEAN_COLUMNS = ["file", "line_no", "addr", "remote_user", "time", "url", "status", "bytes",
                 "referer", "agent"]


def log_etl_frame(logs: DataFrame) -> DataFrame:
    """Valid access lines as typed fields."""
    return classify_access_lines(logs).where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def log_etl_run(logs: DataFrame, out_dir: str) -> dict[str, int]:
    """Write clean rows and rejected lines with their reason; return the two line counts.

    Each line is parsed once and written once, into the folder ``part=clean`` or
    ``part=rejected``; the counts are gathered meanwhile and stored under ``counts``.
    """
    valid = F.col("reason").isNull()
    classified = classify_access_lines(logs).select(
        *[F.when(valid, F.col(c)).alias(c) if c not in ("file", "line_no") else F.col(c) for c in CLEAN_COLUMNS],
        F.when(~valid, F.col("line")).alias("line"), "reason", F.when(valid, "clean").otherwise("rejected").alias("part"))
    counted, seen = counting(classified, valid=F.count_if(valid), invalid=F.count_if(~valid))
    counted.write.mode("errorifexists").partitionBy("part").parquet(os.path.join(out_dir, "lines"))
    return write_report(logs.sparkSession, os.path.join(out_dir, "counts"), seen.get)


def log_etl(spark: SparkSession, base: str) -> DataFrame:
    """Clean access lines; the run writes clean and rejected lines and reads the clean ones back."""
    out = work_path(spark, "log_etl")
    log_etl_run(_logs(spark, base), out)
    return spark.read.parquet(os.path.join(out, "lines")).where(F.col("part") == "clean").select(*CLEAN_COLUMNS)


_TOKENS_SQL = """
WITH s AS (SELECT file, line_no, line, string_split(rtrim(line, ' '), ' ') AS t FROM access_log),
p AS (SELECT *, CASE WHEN regexp_matches(ltrim_bracket, '^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$')
                     THEN try_strptime(ltrim_bracket, '%d/%b/%Y:%H:%M:%S') END AS time
      FROM (SELECT *, regexp_replace(t[4], '^\\[', '') AS ltrim_bracket FROM s))
"""

LOG_ETL_SQL = _TOKENS_SQL + """
SELECT file, line_no, t[1] AS addr, t[2] AS remote_user, time, t[7] AS url, TRY_CAST(t[9] AS INTEGER) AS status,
       t[10] AS bytes, t[11] AS referer, CASE WHEN len(t) > 12 THEN t[12] || ' ' || t[13] ELSE t[12] END AS agent
FROM p WHERE len(t) > 11 AND time IS NOT NULL AND regexp_matches(t[9], '^[+-]?[0-9]+$')
  AND TRY_CAST(t[9] AS INTEGER) < 400
"""


# --- hits per minute ----------------------------------------------------------------------


def log_hits_per_minute_frame(logs: DataFrame) -> DataFrame:
    """Lines per minute of their time stamp, for every line whose time parses."""
    t = logs.select(access_time(access_tokens("line")).alias("time")).where(F.col("time").isNotNull())
    return t.groupBy(F.date_trunc("minute", "time").alias("minute")).agg(F.count("*").alias("hits"))


def log_hits_per_minute(spark: SparkSession, base: str) -> DataFrame:
    return log_hits_per_minute_frame(_logs(spark, base))


LOG_HITS_PER_MINUTE_SQL = _TOKENS_SQL + """
SELECT date_trunc('minute', time) AS minute, count(*) AS hits FROM p WHERE time IS NOT NULL GROUP BY 1
"""


# --- top pages per day ----------------------------------------------------------------------


def get_requests(logs: DataFrame) -> DataFrame:
    """(time, url) of GET lines with at least 7 tokens and a parsable time."""
    t = logs.select(access_tokens("line").alias("_t"))
    method = F.upper(F.regexp_replace(token(F.col("_t"), 5), '^"', ""))
    return t.where((F.size("_t") >= 7) & (method == "GET")).select(
        access_time(F.col("_t")).alias("time"), token(F.col("_t"), 6).alias("url")
    ).where(F.col("time").isNotNull())


def rank_pages(hits: DataFrame, top: int = 3) -> DataFrame:
    """Rank (day, url, hits) rows inside each day; keep the best ``top``."""
    return top_k_per_group(hits, ["day"], [F.col("hits").desc(), F.col("url").asc()], top).select(
        "day", "url", "hits", "rank"
    )


def hot_pages_frame(logs: DataFrame, top: int = 3) -> DataFrame:
    """Top URLs by GET requests per UTC day."""
    hits = get_requests(logs).groupBy(F.to_date("time").alias("day"), "url").agg(
        F.count("*").alias("hits")
    )
    return rank_pages(hits, top)


def hot_pages_batch(spark: SparkSession, base: str) -> DataFrame:
    return hot_pages_frame(_logs(spark, base))


HOT_PAGES_SQL = _TOKENS_SQL + """
, g AS (SELECT time::DATE AS day, t[7] AS url, count(*) AS hits FROM p
        WHERE len(t) >= 7 AND upper(regexp_replace(t[6], '^"', '')) = 'GET' AND time IS NOT NULL GROUP BY 1, 2)
SELECT day, url, hits, rk::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY hits DESC, url) AS rk FROM g) WHERE rk <= 3
"""


# --- routing by keyword -------------------------------------------------------------------


def log_route_by_keyword_frame(logs: DataFrame, keyword: str = "crawler") -> DataFrame:
    """Distinct lines, each routed to 'match' when it contains ``keyword`` (case-sensitive)."""
    lines = logs.select("line").distinct()
    route = F.when(F.col("line").contains(keyword), F.lit("match")).otherwise(F.lit("other"))
    return lines.select("line", route.alias("route"))


def write_routes(routed: DataFrame, out_dir: str) -> None:
    """One output folder per route (route=match, route=other)."""
    routed.write.mode("errorifexists").partitionBy("route").parquet(out_dir)


def log_route_by_keyword(spark: SparkSession, base: str) -> DataFrame:
    """Route the distinct lines into one folder per route and read both folders back."""
    out = work_path(spark, "log_routes")
    write_routes(log_route_by_keyword_frame(_logs(spark, base)), out)
    return spark.read.parquet(out).select("line", "route")


LOG_ROUTE_BY_KEYWORD_SQL = """
SELECT DISTINCT line, CASE WHEN contains(line, 'crawler') THEN 'match' ELSE 'other' END AS route FROM access_log
"""


# --- compaction -----------------------------------------------------------------------------


def compact_lines(
    lines: DataFrame, out_dir: str, target_bytes: int = 4 << 20, codec: str = "bzip2"
) -> int:
    """Rewrite (file, line_no, line) rows as compressed JSON-lines files of about
    ``target_bytes`` uncompressed each, ordered by file and line_no; returns the file count.

    The number of output files comes from the measured text size (one small aggregate), so
    the output file size does not depend on how many small files came in.
    """
    size = lines.agg(
        F.sum(F.length("line") + F.length("file") + F.lit(40)).alias("b")
    ).first()["b"] or 0
    n_files = max(1, -(-int(size) // target_bytes))
    (
        lines.repartitionByRange(n_files, "file", "line_no")
        .sortWithinPartitions("file", "line_no")
        .write.mode("errorifexists")
        .option("compression", codec)
        .json(out_dir)
    )
    return n_files


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """Read compacted JSON-lines files back with their declared schema."""
    return spark.read.schema("file string, line_no bigint, line string").json(path)


def access_log_compact(spark: SparkSession, base: str) -> DataFrame:
    """Compact the access lines into bzip2 files of about 4 MiB and read them back."""
    out = work_path(spark, "access_log_compact")
    compact_lines(_logs(spark, base), out)
    return read_compacted(spark, out)


def compact_text_files(
    spark: SparkSession, src: str, out_dir: str, target_bytes: int = 4 << 20, codec: str = "bzip2"
) -> int:
    """Compact a folder of many small raw text log files, keeping each line's file and number.

    Small files are packed into few read tasks (the per-file open cost is set low while
    reading).  A line's number is its running count inside its file, ordered by the byte
    offset of its split and its position in that split, so large files split over many tasks
    keep their numbering.
    """
    key = "spark.sql.files.openCostInBytes"
    old = spark.conf.get(key)
    spark.conf.set(key, "8192")
    try:
        raw = spark.read.text(src).select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("blk"),
            F.monotonically_increasing_id().alias("mid"),
            F.col("value").alias("line"),
            F.lit(1).alias("one"),
        )
        numbered = running_sum(raw, ["file"], ["blk", "mid"], "one", F.col("blk"), "line_no")
        lines = numbered.select("file", F.col("line_no").cast("bigint"), "line")
        return compact_lines(lines, out_dir, target_bytes, codec)
    finally:
        spark.conf.set(key, old)


def log_etl_rejects_frame(logs: DataFrame) -> DataFrame:
    """Access lines that fail cleaning, with the first reason found."""
    return classify_access_lines(logs).where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")


def log_etl_rejects(spark: SparkSession, base: str) -> DataFrame:
    return log_etl_rejects_frame(_logs(spark, base))
