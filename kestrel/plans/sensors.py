"""Temperature sensor jobs (sensor_readings): alerts, rolling and trailing statistics,
time and count windows, sessions, and the handling of late readings.

A reading is one (sensor_id, event_ms); resent rows count once and rows without a
temperature are ignored, except in the jobs that classify every arriving row on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.timefmt import floor_to, from_millis
from kestrel.operators.folds import drift_alerts, rising_timers
from kestrel.operators.frames import lag_across_buckets, running_extreme, trailing_range, trailing_rows
from kestrel.operators.prefix import running_sum
from kestrel.operators.windows import sliding_slots
from kestrel.sources.tables import read_table


def readings_of(raw: DataFrame) -> DataFrame:
    """(sensor_id, event_ms, temp): one row per reading, null temperatures dropped."""
    return (
        raw.where(F.col("temperature").isNotNull())
        .groupBy("sensor_id", "event_ms")
        .agg(F.max("temperature").alias("temp"))
    )


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_readings")


def _readings(spark: SparkSession, base: str) -> DataFrame:
    return readings_of(_raw(spark, base))


_HOUR_MS = 3_600_000

_R = """(SELECT sensor_id, event_ms, max(temperature) AS temp FROM sensor_readings
         WHERE temperature IS NOT NULL GROUP BY ALL)"""


def _by_sensor(frame=None):
    w = Window.partitionBy("sensor_id").orderBy("event_ms")
    return w if frame is None else w.rowsBetween(*frame)


# --- alerts ---------------------------------------------------------------------------------


def sensor_alert_jump_frame(raw: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Readings differing from the sensor's previous reading by more than ``threshold``."""
    r = lag_across_buckets(readings_of(raw), ["sensor_id"], "event_ms", ["temp"], floor_to("event_ms", _HOUR_MS))
    return r.where(F.abs(F.col("temp") - F.col("prev_temp")) > threshold).select(
        "sensor_id", from_millis("event_ms").alias("event_ts"), "prev_temp", "temp",
        (F.col("temp") - F.col("prev_temp")).alias("diff"),
    )


def sensor_alert_jump(spark: SparkSession, base: str) -> DataFrame:
    return sensor_alert_jump_frame(_raw(spark, base))


SENSOR_ALERT_JUMP_SQL = f"""
SELECT sensor_id, epoch_ms(event_ms) AS event_ts, prev_temp, temp, temp - prev_temp AS diff FROM (
  SELECT *, lag(temp) OVER (PARTITION BY sensor_id ORDER BY event_ms) AS prev_temp FROM {_R})
WHERE abs(temp - prev_temp) > 10
"""


def sensor_alert_drift_frame(raw: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Readings drifting more than ``threshold`` from a baseline that moves only on alerts."""
    return drift_alerts(readings_of(raw), threshold).select(
        "sensor_id", from_millis("event_ms").alias("event_ts"), "baseline", "temp"
    )


def sensor_alert_drift(spark: SparkSession, base: str) -> DataFrame:
    return sensor_alert_drift_frame(_raw(spark, base))


def sensor_rising_timer_frame(raw: DataFrame, delay_ms: int = 10_000) -> DataFrame:
    """Alerts when a sensor's temperature does not fall for ``delay_ms`` after a rise.

    Timers due after the table's latest event time have not fired yet.
    """
    fired = rising_timers(readings_of(raw), delay_ms, raw.agg(F.max("event_ms")).scalar())
    return fired.select("sensor_id", from_millis("alert_ms").alias("alert_ts"))


def sensor_rising_timer(spark: SparkSession, base: str) -> DataFrame:
    return sensor_rising_timer_frame(_raw(spark, base))


# --- rolling and trailing statistics ----------------------------------------------------------


def sensor_rolling_min_frame(raw: DataFrame) -> DataFrame:
    """Every reading with the lowest temperature of its sensor so far."""
    r = running_extreme(readings_of(raw), ["sensor_id"], "event_ms", "temp", floor_to("event_ms", _HOUR_MS),
                        "min_so_far", "min")
    return r.select("sensor_id", from_millis("event_ms").alias("event_ts"), "temp", "min_so_far")


def sensor_rolling_min(spark: SparkSession, base: str) -> DataFrame:
    return sensor_rolling_min_frame(_raw(spark, base))


SENSOR_ROLLING_MIN_SQL = f"""
SELECT sensor_id, epoch_ms(event_ms) AS event_ts, temp,
       min(temp) OVER (PARTITION BY sensor_id ORDER BY event_ms ROWS UNBOUNDED PRECEDING) AS min_so_far
FROM {_R}
"""


def sensor_latest_hash_frame(raw: DataFrame) -> DataFrame:
    """(sensor_id, 'temperature', latest temperature by event time): the store's content."""
    return readings_of(raw).groupBy("sensor_id").agg(
        F.lit("temperature").alias("field"), F.max_by("temp", "event_ms").alias("value")
    )


def sensor_latest_hash(spark: SparkSession, base: str) -> DataFrame:
    return sensor_latest_hash_frame(_raw(spark, base))


SENSOR_LATEST_HASH_SQL = f"""
SELECT sensor_id, 'temperature' AS field, arg_max(temp, event_ms) AS value FROM {_R} GROUP BY sensor_id
"""


def sensor_trailing_minute_frame(raw: DataFrame, span_ms: int = 60_000) -> DataFrame:
    """Every reading with count, mean, min and max over its sensor's trailing ``span_ms``."""
    aggs = {"frame_readings": F.count("*"), "avg_temp": F.avg("temp"), "min_temp": F.min("temp"),
            "max_temp": F.max("temp")}
    r = trailing_range(readings_of(raw), ["sensor_id"], "event_ms", span_ms, aggs, max(10 * span_ms, _HOUR_MS))
    return r.select("sensor_id", from_millis("event_ms").alias("event_ts"), "temp", *aggs)


def sensor_trailing_minute(spark: SparkSession, base: str) -> DataFrame:
    return sensor_trailing_minute_frame(_raw(spark, base))


SENSOR_TRAILING_MINUTE_SQL = f"""
SELECT sensor_id, epoch_ms(event_ms) AS event_ts, temp, count(*) OVER w AS frame_readings,
       avg(temp) OVER w AS avg_temp, min(temp) OVER w AS min_temp, max(temp) OVER w AS max_temp
FROM {_R} WINDOW w AS (PARTITION BY sensor_id ORDER BY event_ms RANGE BETWEEN 60000 PRECEDING AND CURRENT ROW)
"""


def sensor_trailing_rows_frame(raw: DataFrame, preceding: int = 10) -> DataFrame:
    """Every reading with the mean of it and its sensor's ``preceding`` earlier readings."""
    aggs = {"frame_readings": F.count("*"), "avg_temp": F.avg("temp")}
    r = trailing_rows(readings_of(raw), ["sensor_id"], "event_ms", preceding, aggs, floor_to("event_ms", _HOUR_MS))
    return r.select("sensor_id", from_millis("event_ms").alias("event_ts"), "temp", *aggs)


def sensor_trailing_rows(spark: SparkSession, base: str) -> DataFrame:
    return sensor_trailing_rows_frame(_raw(spark, base))


SENSOR_TRAILING_ROWS_SQL = f"""
SELECT sensor_id, epoch_ms(event_ms) AS event_ts, temp, count(*) OVER w AS frame_readings, avg(temp) OVER w AS avg_temp
FROM {_R} WINDOW w AS (PARTITION BY sensor_id ORDER BY event_ms ROWS BETWEEN 10 PRECEDING AND CURRENT ROW)
"""


# --- time windows ------------------------------------------------------------------------------


def sensor_window_assign_frame(raw: DataFrame, size_ms: int = 5000) -> DataFrame:
    """Every row tagged with its tumbling window's start, end and window time (end - 1 ms)."""
    start = floor_to("event_ms", size_ms)
    return raw.select(
        "sensor_id", "event_ms", "temperature", from_millis(start).alias("window_start"),
        from_millis(start + F.lit(size_ms)).alias("window_end"),
        from_millis(start + F.lit(size_ms - 1)).alias("window_time"),
    )


def sensor_window_assign(spark: SparkSession, base: str) -> DataFrame:
    return sensor_window_assign_frame(_raw(spark, base))


SENSOR_WINDOW_ASSIGN_SQL = """
SELECT sensor_id, event_ms, temperature, epoch_ms((event_ms // 5000) * 5000) AS window_start,
       epoch_ms((event_ms // 5000) * 5000 + 5000) AS window_end, epoch_ms((event_ms // 5000) * 5000 + 4999) AS window_time
FROM sensor_readings
"""


def window_stats_of(readings: DataFrame, size_ms: int = 5000) -> DataFrame:
    """Count, min and max temperature per sensor and tumbling window."""
    g = readings.groupBy("sensor_id", floor_to("event_ms", size_ms).alias("_w")).agg(
        F.count("*").alias("readings"), F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
    )
    return g.select(
        "sensor_id", from_millis("_w").alias("window_start"),
        from_millis(F.col("_w") + F.lit(size_ms)).alias("window_end"),
        "readings", "min_temp", "max_temp",
    )


def sensor_window_stats_frame(raw: DataFrame, size_ms: int = 5000) -> DataFrame:
    return window_stats_of(readings_of(raw), size_ms)


def sensor_window_stats_batch(spark: SparkSession, base: str) -> DataFrame:
    return sensor_window_stats_frame(_raw(spark, base))


SENSOR_WINDOW_STATS_SQL = f"""
SELECT sensor_id, epoch_ms((event_ms // 5000) * 5000) AS window_start, epoch_ms((event_ms // 5000) * 5000 + 5000) AS window_end,
       count(*) AS readings, min(temp) AS min_temp, max(temp) AS max_temp
FROM {_R} GROUP BY sensor_id, event_ms // 5000
"""


def sensor_sliding_avg_frame(raw: DataFrame, size_ms: int = 10_000, slide_ms: int = 5000) -> DataFrame:
    """Mean temperature per sensor over sliding windows, from per-slot sums and counts."""
    slots = sliding_slots(
        readings_of(raw), "event_ms", ["sensor_id"], size_ms, slide_ms,
        [F.count("*").alias("c"), F.sum("temp").alias("s")],
    )
    g = slots.groupBy("sensor_id", "window_start").agg(F.sum("c").alias("readings"), F.sum("s").alias("s"))
    return g.select(
        "sensor_id", from_millis("window_start").alias("window_start"),
        from_millis(F.col("window_start") + F.lit(size_ms)).alias("window_end"),
        "readings", (F.col("s") / F.col("readings")).alias("avg_temp"),
    )


def sensor_sliding_avg(spark: SparkSession, base: str) -> DataFrame:
    return sensor_sliding_avg_frame(_raw(spark, base))


SENSOR_SLIDING_AVG_SQL = f"""
WITH w AS (SELECT sensor_id, (event_ms // 5000 - k) * 5000 AS ws, temp FROM {_R}, range(0, 2) t(k))
SELECT sensor_id, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, count(*) AS readings,
       avg(temp) AS avg_temp FROM w GROUP BY sensor_id, ws
"""


def sensor_monotone_windows_frame(raw: DataFrame, size_ms: int = 5000) -> DataFrame:
    """Sensor windows whose temperatures never fall in event-time order."""
    r = readings_of(raw).withColumn("_w", floor_to("event_ms", size_ms))
    w = Window.partitionBy("sensor_id", "_w").orderBy("event_ms")
    falls = (F.col("temp") < F.lag("temp").over(w)).cast("int")
    g = r.withColumn("_f", F.coalesce(falls, F.lit(0))).groupBy("sensor_id", "_w").agg(
        F.count("*").alias("readings"), F.max("_f").alias("_any_fall")
    )
    return g.where(F.col("_any_fall") == 0).select(
        "sensor_id", from_millis("_w").alias("window_start"),
        from_millis(F.col("_w") + F.lit(size_ms)).alias("window_end"), "readings",
    )


def sensor_monotone_windows(spark: SparkSession, base: str) -> DataFrame:
    return sensor_monotone_windows_frame(_raw(spark, base))


SENSOR_MONOTONE_WINDOWS_SQL = f"""
WITH f AS (SELECT sensor_id, event_ms // 5000 AS w,
             CASE WHEN temp < lag(temp) OVER (PARTITION BY sensor_id, event_ms // 5000 ORDER BY event_ms) THEN 1 ELSE 0 END AS fall
           FROM {_R})
SELECT sensor_id, epoch_ms(w * 5000) AS window_start, epoch_ms(w * 5000 + 5000) AS window_end, count(*) AS readings
FROM f GROUP BY sensor_id, w HAVING max(fall) = 0
"""


def numbered_sessions(raw: DataFrame, gap_ms: int, bucket_ms: int = 3_600_000) -> DataFrame:
    """Readings with ``_sid``, the number of their session: consecutive readings of a sensor at
    most ``gap_ms`` apart share one."""
    r = readings_of(raw).withColumn("_t", F.col("event_ms"))
    r = lag_across_buckets(r, ["sensor_id"], "event_ms", ["_t"], floor_to("event_ms", bucket_ms), "_prev")
    starts = r.withColumn(
        "_new", (F.col("_prev_t").isNull() | (F.col("event_ms") - F.col("_prev_t") > gap_ms)).cast("long")
    ).drop("_t", "_prev_t")
    return running_sum(starts, ["sensor_id"], ["event_ms"], "_new", floor_to("event_ms", bucket_ms), "_sid")


def sensor_sessions_frame(raw: DataFrame, gap_ms: int = 5000, bucket_ms: int = 3_600_000) -> DataFrame:
    """Sessions per sensor: consecutive readings at most ``gap_ms`` apart share one."""
    numbered = numbered_sessions(raw, gap_ms, bucket_ms)
    g = numbered.groupBy("sensor_id", "_sid").agg(
        F.min("event_ms").alias("_s"), F.max("event_ms").alias("_e"),
        F.count("*").alias("readings"), F.max("temp").alias("max_temp"),
    )
    return g.select(
        "sensor_id", from_millis("_s").alias("session_start"),
        from_millis(F.col("_e") + F.lit(gap_ms)).alias("session_end"), "readings", "max_temp",
    )


def sensor_sessions(spark: SparkSession, base: str) -> DataFrame:
    return sensor_sessions_frame(_raw(spark, base))


SENSOR_SESSIONS_SQL = f"""
WITH a AS (SELECT *, CASE WHEN event_ms - lag(event_ms) OVER (PARTITION BY sensor_id ORDER BY event_ms) <= 5000 THEN 0 ELSE 1 END AS nw FROM {_R}),
b AS (SELECT *, sum(nw) OVER (PARTITION BY sensor_id ORDER BY event_ms ROWS UNBOUNDED PRECEDING) AS sid FROM a)
SELECT sensor_id, epoch_ms(min(event_ms)) AS session_start, epoch_ms(max(event_ms) + 5000) AS session_end,
       count(*) AS readings, max(temp) AS max_temp FROM b GROUP BY sensor_id, sid
"""


def hottest_of_sessions_frame(raw: DataFrame, gap_ms: int = 3000) -> DataFrame:
    """The hottest reading of each session, the earliest among equals."""
    hottest = F.max(F.struct("temp", (-F.col("event_ms")).alias("earliest")))
    g = numbered_sessions(raw, gap_ms).groupBy("sensor_id", "_sid").agg(
        F.min("event_ms").alias("_s"), F.max("event_ms").alias("_e"), F.count("*").alias("readings"), hottest.alias("_h"))
    return g.select(
        "sensor_id", from_millis("_s").alias("session_start"), from_millis(F.col("_e") + gap_ms).alias("session_end"), "readings",
        F.col("_h.temp").alias("max_temp"), from_millis(-F.col("_h.earliest")).alias("max_ts"))


def hottest_of_sessions(spark: SparkSession, base: str) -> DataFrame:
    return hottest_of_sessions_frame(_raw(spark, base))


HOTTEST_OF_SESSIONS_SQL = f"""
WITH a AS (SELECT *, CASE WHEN event_ms - lag(event_ms) OVER (PARTITION BY sensor_id ORDER BY event_ms) <= 3000 THEN 0 ELSE 1 END AS nw FROM {_R}),
b AS (SELECT *, sum(nw) OVER (PARTITION BY sensor_id ORDER BY event_ms ROWS UNBOUNDED PRECEDING) AS sid FROM a)
SELECT sensor_id, epoch_ms(min(event_ms)) AS session_start, epoch_ms(max(event_ms) + 3000) AS session_end, count(*) AS readings,
       max(temp) AS max_temp, epoch_ms(min(event_ms) FILTER (WHERE temp = mx)) AS max_ts
FROM (SELECT *, max(temp) OVER (PARTITION BY sensor_id, sid) AS mx FROM b) GROUP BY sensor_id, sid
"""


# --- count windows --------------------------------------------------------------------------


def numbered_readings(raw: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """Readings numbered 1, 2, 3 ... per sensor in event order (two-level running count)."""
    r = readings_of(raw).withColumn("_one", F.lit(1).cast("long"))
    return running_sum(r, ["sensor_id"], ["event_ms"], "_one", floor_to("event_ms", bucket_ms), "n").drop("_one")


def _blocks(raw: DataFrame, size: int) -> DataFrame:
    n = numbered_readings(raw)
    return n.groupBy("sensor_id", F.floor((F.col("n") - 1) / size).alias("block")).agg(
        F.count("*").alias("cnt"), F.sum("temp").alias("temp_sum"),
        F.min("event_ms").alias("first_ms"), F.max("event_ms").alias("last_ms"),
    )


def sensor_count_window_tumbling_frame(raw: DataFrame, size: int = 5) -> DataFrame:
    """Temperature sums over each complete run of ``size`` consecutive readings per sensor."""
    b = _blocks(raw, size).where(F.col("cnt") == size)
    return b.select(
        "sensor_id", (F.col("block") + 1).cast("bigint").alias("window_no"),
        from_millis("first_ms").alias("first_event"), from_millis("last_ms").alias("last_event"),
        "temp_sum",
    )


def sensor_count_window_tumbling(spark: SparkSession, base: str) -> DataFrame:
    return sensor_count_window_tumbling_frame(_raw(spark, base))


SENSOR_COUNT_WINDOW_TUMBLING_SQL = f"""
WITH n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY event_ms) AS n FROM {_R})
SELECT sensor_id, (n - 1) // 5 + 1 AS window_no, epoch_ms(min(event_ms)) AS first_event, epoch_ms(max(event_ms)) AS last_event,
       sum(temp) AS temp_sum FROM n GROUP BY sensor_id, (n - 1) // 5 HAVING count(*) = 5
"""


def sensor_count_window_sliding_frame(raw: DataFrame, size: int = 10, every: int = 5) -> DataFrame:
    """Every ``every`` readings per sensor, the sum over its last ``size`` readings.

    Readings are cut into blocks of ``every``; a window is its block plus the blocks before it
    that it covers, joined on block number, so no task sees a whole sensor's history.
    """
    if size % every:
        raise ValueError("size must be a multiple of every")
    span = size // every
    b = _blocks(raw, every).where(F.col("cnt") == every).select("sensor_id", "block", "cnt", "temp_sum")
    prev = b.select(
        "sensor_id",
        F.explode(F.sequence(F.col("block") + 1, F.col("block") + F.lit(span - 1))).alias("block")
        if span > 1 else F.col("block"),
        F.col("cnt").alias("_pc"), F.col("temp_sum").alias("_ps"),
    )
    if span > 1:
        extra = prev.groupBy("sensor_id", "block").agg(F.sum("_pc").alias("_pc"), F.sum("_ps").alias("_ps"))
        b = b.join(extra, ["sensor_id", "block"], "left")
    else:
        b = b.withColumn("_pc", F.lit(None).cast("long")).withColumn("_ps", F.lit(None).cast("double"))
    return b.select(
        "sensor_id", ((F.col("block") + 1) * every).cast("bigint").alias("end_no"),
        (F.col("cnt") + F.coalesce("_pc", F.lit(0))).alias("readings"),
        (F.col("temp_sum") + F.coalesce("_ps", F.lit(0.0))).alias("temp_sum"),
    )


def sensor_count_window_sliding(spark: SparkSession, base: str) -> DataFrame:
    return sensor_count_window_sliding_frame(_raw(spark, base))


SENSOR_COUNT_WINDOW_SLIDING_SQL = f"""
WITH n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY event_ms) AS n FROM {_R}),
w AS (SELECT sensor_id, n, count(*) OVER x AS readings, sum(temp) OVER x AS temp_sum FROM n
      WINDOW x AS (PARTITION BY sensor_id ORDER BY n ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT sensor_id, n AS end_no, readings, temp_sum FROM w WHERE n % 5 = 0
"""


# --- late readings -----------------------------------------------------------------------------


def with_prior_max_event(raw: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """Each row with ``prior_max``: the largest event_ms among rows that arrived strictly
    earlier (smaller ingest_ms), over all sensors.

    A prefix maximum over arrival order, in two levels: per-minute maxima get a prefix over
    the small minute table, and rows add the prefix inside their own minute.
    """
    per_ingest = raw.groupBy("ingest_ms").agg(F.max("event_ms").alias("_m")).withColumn(
        "_b", floor_to("ingest_ms", bucket_ms)
    )
    per_bucket = per_ingest.groupBy("_b").agg(F.max("_m").alias("_bm")).withColumn(
        "_before",
        F.max("_bm").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
    ).drop("_bm")
    inside = per_ingest.withColumn(
        "_in",
        F.max("_m").over(
            Window.partitionBy("_b").orderBy("ingest_ms").rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    prior = inside.join(per_bucket, "_b").select(
        "ingest_ms", F.greatest("_in", "_before").alias("prior_max")
    )
    return raw.join(prior, "ingest_ms", "left")


def late_flag(size_ms: int = 5000, delay_ms: int = 3000, lateness_ms: int = 2000):
    """True when the row's window closed, lateness included, before the row arrived."""
    window_end = floor_to("event_ms", size_ms) + F.lit(size_ms)
    return F.col("prior_max").isNotNull() & (
        window_end + F.lit(lateness_ms) <= F.col("prior_max") - F.lit(delay_ms)
    )


def sensor_late_rows_frame(raw: DataFrame) -> DataFrame:
    """Rows arriving after their 5 s window closed (3 s delay, 2 s allowed lateness)."""
    r = with_prior_max_event(raw).where(late_flag())
    return r.select(
        "sensor_id", "event_ms", "ingest_ms", "temperature",
        from_millis(floor_to("event_ms", 5000)).alias("window_start"),
    )


def sensor_late_rows_batch(spark: SparkSession, base: str) -> DataFrame:
    return sensor_late_rows_frame(_raw(spark, base))


_LATE = """
WITH p AS (SELECT ingest_ms, max(event_ms) AS m FROM sensor_readings GROUP BY ingest_ms),
q AS (SELECT ingest_ms, max(m) OVER (ORDER BY ingest_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM p),
r AS (SELECT s.*, q.pm, (s.event_ms // 5000) * 5000 AS ws FROM sensor_readings s JOIN q USING (ingest_ms)),
l AS (SELECT *, pm IS NOT NULL AND ws + 5000 + 2000 <= pm - 3000 AS late FROM r)
"""

SENSOR_LATE_ROWS_SQL = _LATE + """
SELECT sensor_id, event_ms, ingest_ms, temperature, epoch_ms(ws) AS window_start FROM l WHERE late
"""


def sensor_allowed_lateness_frame(raw: DataFrame) -> DataFrame:
    """Final per-sensor 5 s window maxima over readings that were not too late."""
    kept = with_prior_max_event(raw).where(~late_flag()).drop("prior_max")
    g = readings_of(kept).groupBy("sensor_id", floor_to("event_ms", 5000).alias("_w")).agg(
        F.count("*").alias("readings"), F.max("temp").alias("max_temp")
    )
    return g.select(
        "sensor_id", from_millis("_w").alias("window_start"),
        from_millis(F.col("_w") + F.lit(5000)).alias("window_end"), "readings", "max_temp",
    )


def sensor_allowed_lateness_batch(spark: SparkSession, base: str) -> DataFrame:
    return sensor_allowed_lateness_frame(_raw(spark, base))


SENSOR_ALLOWED_LATENESS_SQL = _LATE + """
, k AS (SELECT sensor_id, event_ms, max(temperature) AS temp FROM l WHERE NOT late AND temperature IS NOT NULL GROUP BY ALL)
SELECT sensor_id, epoch_ms((event_ms // 5000) * 5000) AS window_start, epoch_ms((event_ms // 5000) * 5000 + 5000) AS window_end,
       count(*) AS readings, max(temp) AS max_temp FROM k GROUP BY sensor_id, event_ms // 5000
"""


def sensor_sessions_native(raw: DataFrame, gap_ms: int = 5000) -> DataFrame:
    """Sessions through Spark's session windows, usable on streams with a watermark.

    Spark merges session windows [t, t + gap) that overlap or touch, so readings at most
    ``gap_ms`` apart share a session, as in the batch form; the test pins the case of
    readings exactly one gap apart.
    """
    r = readings_of(raw).withColumn("_t", from_millis("event_ms"))
    g = r.groupBy("sensor_id", F.session_window("_t", f"{gap_ms} milliseconds").alias("_s")).agg(
        F.min("event_ms").alias("_first"), F.max("event_ms").alias("_last"), F.count("*").alias("readings"),
        F.max("temp").alias("max_temp"),
    )
    return g.select(
        "sensor_id", from_millis("_first").alias("session_start"),
        from_millis(F.col("_last") + F.lit(gap_ms)).alias("session_end"), "readings", "max_temp",
    )
