"""Live site traffic: page views and unique visitors since midnight, minute by minute.

Spark's state store keeps two kinds of running facts: how many views a minute has, and in which
minute of a day a user was first seen.  Both only ever move one way (counts grow, first minutes
move back when late rows come), so every version that a batch publishes can simply be added to
the table of facts, and a batch that runs twice changes nothing.  Adding up first visits minute
by minute then gives the unique visitors without counting anyone twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.text import norm_code
from kestrel.functions.timefmt import from_seconds
from kestrel.session import work_path
from kestrel.sources.tables import stream_table
from kestrel.streaming.incremental import BatchStore, newest_versions

FACTS = "day date, user_id long, minute timestamp, views long, first_minute timestamp"


def visit_facts(behavior: DataFrame) -> DataFrame:
    """Views per minute (rows without a user) and first minute per day and user (rows without a
    minute) in one aggregation.  Rows of a busy user are combined before they are shuffled."""
    views = behavior.where(norm_code("behavior") == "pv").select("user_id", F.date_trunc("minute", from_seconds("ts")).alias("seen"))
    both = views.select(F.to_date("seen").alias("day"), "seen", F.explode(F.array(
        F.struct(F.lit(None).cast("long").alias("user_id"), F.col("seen").alias("minute")),
        F.struct(F.col("user_id").alias("user_id"), F.lit(None).cast("timestamp").alias("minute")))).alias("k"))
    return both.groupBy("day", "k.user_id", "k.minute").agg(F.count("*").alias("views"), F.min("seen").alias("first_minute"))


def running_visitors(facts: DataFrame) -> DataFrame:
    """``day``, ``minute``, ``views`` and ``visitors`` from facts in any number of versions."""
    newest = facts.groupBy("day", "user_id", "minute").agg(F.max("views").alias("views"), F.min("first_minute").alias("first_minute"))
    is_minute = F.col("minute").isNotNull()
    minutes = newest.groupBy("day", F.col("first_minute").alias("minute")).agg(
        F.sum(F.when(is_minute, F.col("views"))).alias("views"), F.count(F.when(~is_minute, 1)).alias("visitors"))
    so_far = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)  # 1,440 rows at most
    return minutes.select("day", "minute", F.sum("views").over(so_far).alias("views"), F.sum("visitors").over(so_far).alias("visitors"))


def site_running_uv_stream(spark: SparkSession, base: str, out_dir: str, max_files: int | None = None,
                           processing_time: str | None = None, wait: bool = True):
    """Keep the screen current from the behaviour stream: a batch refreshes the days it has rows of."""
    facts_dir = os.path.join(out_dir, "facts")
    screen = BatchStore(spark, os.path.join(out_dir, "screen"))

    def process(changed: DataFrame, batch_id: int) -> None:
        changed.repartition("day", F.pmod(F.xxhash64("user_id", "minute"), F.lit(16))).write.mode("append").partitionBy("day").parquet(facts_dir)
        days = [r.day for r in changed.select("day").distinct().collect()]
        if days:
            facts = spark.read.schema(FACTS).parquet(facts_dir).where(F.col("day").isin(days))
            screen.write(running_visitors(facts), batch_id)

    facts = visit_facts(stream_table(spark, base, "user_behavior", max_files))
    w = facts.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
    w = w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=True)
    q = w.start()
    if wait:
        q.awaitTermination()
    return q


def site_running_uv_table(spark: SparkSession, out_dir: str) -> DataFrame:
    screen = BatchStore(spark, os.path.join(out_dir, "screen")).read("day date, minute timestamp, views long, visitors long")
    return newest_versions(screen, ["day"]).select("minute", "views", "visitors")


def site_running_uv(spark: SparkSession, base: str) -> DataFrame:
    """Views and visitors from midnight to the end of every minute that had a view."""
    out = work_path(spark, "site_running_uv")
    site_running_uv_stream(spark, base, out)
    return site_running_uv_table(spark, out)


SITE_RUNNING_UV_SQL = """
WITH pv AS (SELECT user_id, date_trunc('minute', epoch_ms(ts * 1000)) AS minute FROM user_behavior WHERE lower(trim(behavior)) = 'pv'),
f AS (SELECT minute::DATE AS day, user_id, min(minute) AS minute FROM pv GROUP BY 1, 2),
v AS (SELECT minute, count(*) AS n FROM pv GROUP BY 1),
u AS (SELECT minute, count(*) AS n FROM f GROUP BY 1)
SELECT v.minute, sum(v.n) OVER w AS views, sum(coalesce(u.n, 0)) OVER w AS visitors
FROM v LEFT JOIN u USING (minute) WINDOW w AS (PARTITION BY v.minute::DATE ORDER BY v.minute)
"""
