"""Alerts whose state depends on every earlier reading of a sensor, without one long scan.

A baseline that moves on alerts, or a timer armed and cancelled by readings, seems to need a
sensor's readings one after the other.  Both can be cut into pieces that many tasks work on:

* What a day of readings does to a baseline depends only on where the baseline comes in, and
  only its new highs and lows can be the first to leave the band around it.  So each day is
  summed up by these few readings, the short list of days is followed in order, and then every
  day is searched for alerts from its own starting point.
* A fall in temperature clears the timer, so the stretches between falls are independent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.timefmt import floor_to
from kestrel.operators.frames import lag_across_buckets
from kestrel.operators.prefix import running_sum

# The smallest positive double, the "previous temperature" before a sensor's first reading.
SMALLEST_POSITIVE = 5e-324
DAY_MS = 86_400_000


def next_outside(values: np.ndarray, base: float, start: int, threshold: float) -> int:
    """Index of the first value from ``start`` on that is more than ``threshold`` away from
    ``base``; the length if there is none."""
    width = 64
    while start < len(values):
        far = np.abs(values[start : start + width] - base) > threshold
        if far.any():
            return start + int(far.argmax())
        start, width = start + width, width * 2
    return len(values)


def _day_summary(threshold: float):
    def summary(day: pd.DataFrame) -> pd.DataFrame:
        v = day.sort_values("event_ms")["temp"].to_numpy(dtype=np.float64)
        highs, lows = np.maximum.accumulate(v), np.minimum.accumulate(v)
        records = np.flatnonzero(np.r_[True, (highs[1:] > highs[:-1]) | (lows[1:] < lows[:-1])])
        last: dict[int, float] = {}  # the baseline at the end of the day, if this reading became one
        for record in records[::-1].tolist():
            chain, at = [], record
            while at < len(v) and at not in last:
                chain.append(at)
                at = next_outside(v, v[at], at + 1, threshold)
            final = last[at] if at < len(v) else v[chain[-1]]
            last.update(dict.fromkeys(chain, final))
        return pd.DataFrame({"sensor_id": [day["sensor_id"].iloc[0]], "day": [day["day"].iloc[0]],
                             "leaders": [v[records].tolist()], "finals": [[last[r] for r in records.tolist()]]})

    return summary


def _incoming_baselines(threshold: float):
    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sensor, base = None, None
        for batch in batches:
            found = []
            for s, leaders, finals in zip(batch["sensor_id"], batch["leaders"], batch["finals"], strict=True):
                if s != sensor:
                    sensor, base = s, None
                found.append(base)
                at = 0 if base is None else next_outside(np.asarray(leaders), base, 0, threshold)
                base = finals[at] if at < len(finals) else base
            yield pd.DataFrame({"sensor_id": batch["sensor_id"], "day": batch["day"], "incoming": pd.Series(found, dtype="float64")})

    return follow


def _alerts_of_day(threshold: float):
    def alerts(day: pd.DataFrame) -> pd.DataFrame:
        day = day.sort_values("event_ms")
        v, base, at, found = day["temp"].to_numpy(dtype=np.float64), day["incoming"].iloc[0], 0, []
        if np.isnan(base):  # the sensor's first reading is the first baseline
            base, at = v[0], 1
        while (at := next_outside(v, base, at, threshold)) < len(v):
            found.append((at, base))
            base, at = v[at], at + 1
        rows = day.iloc[[i for i, _ in found]]
        return pd.DataFrame({"sensor_id": rows["sensor_id"], "event_ms": rows["event_ms"],
                             "baseline": np.array([b for _, b in found], dtype=np.float64), "temp": rows["temp"]})

    return alerts


def drift_alerts(readings: DataFrame, threshold: float, piece_ms: int = DAY_MS) -> DataFrame:
    """Readings more than ``threshold`` away from a baseline, which starts as the sensor's first
    reading and moves to each reading that alerts.

    Input: one row per sensor_id and event_ms, with temp.  Output: sensor_id, event_ms,
    baseline, temp.  No task holds more of a sensor than ``piece_ms`` of its readings.
    """
    r = readings.withColumn("day", floor_to("event_ms", piece_ms))
    summaries = r.groupBy("sensor_id", "day").applyInPandas(
        _day_summary(threshold), "sensor_id string, day long, leaders array<double>, finals array<double>")
    incoming = summaries.repartition("sensor_id").sortWithinPartitions("sensor_id", "day").mapInPandas(
        _incoming_baselines(threshold), "sensor_id string, day long, incoming double")
    return r.join(incoming, ["sensor_id", "day"]).groupBy("sensor_id", "day").applyInPandas(
        _alerts_of_day(threshold), "sensor_id string, event_ms long, baseline double, temp double")


def _fired(delay_ms: int):
    def fire(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stretch, due = None, None
        for batch in batches:
            keep, alerts = [], []
            for i, (sensor, number, t) in enumerate(zip(batch["sensor_id"], batch["stretch"], batch["event_ms"], strict=True)):
                if (sensor, number) != stretch or t > due:
                    stretch, due = (sensor, number), t + delay_ms
                    keep.append(i)
                    alerts.append(due)
            yield pd.DataFrame({"sensor_id": batch["sensor_id"].iloc[keep], "alert_ms": np.array(alerts, dtype=np.int64)})

    return fire


def rising_timers(readings: DataFrame, delay_ms: int, as_of: Column, piece_ms: int = DAY_MS) -> DataFrame:
    """When timers fire that a rise arms and a fall before or at their due time cancels.

    Input: one row per sensor_id and event_ms, with temp.  A rise arms a timer due ``delay_ms``
    later unless one is armed; an equal reading changes nothing; timers due after ``as_of`` are
    left out.  Output: sensor_id, alert_ms.  Readings are numbered by the falls before them, and
    only rises that no fall follows in time reach the step that picks which of them arm a timer.
    """
    piece = floor_to("event_ms", piece_ms)
    r = lag_across_buckets(readings.select("sensor_id", "event_ms", "temp"), ["sensor_id"], "event_ms", ["temp"], piece)
    before = F.coalesce("prev_temp", F.lit(SMALLEST_POSITIVE))
    r = r.withColumn("fall", (F.col("temp") < before).cast("long")).withColumn("rise", F.col("temp") > before)
    r = running_sum(r, ["sensor_id"], ["event_ms"], "fall", piece, "stretch")
    falls = r.where("fall = 1").select("sensor_id", (F.col("stretch") - 1).alias("stretch"), F.col("event_ms").alias("ends"))
    due = F.col("event_ms") + delay_ms
    rises = r.where("rise").select("sensor_id", "stretch", "event_ms").join(falls, ["sensor_id", "stretch"], "left")
    lasting = rises.where((F.col("ends").isNull() | (due < F.col("ends"))) & (due <= as_of)).drop("ends")
    keys = ["sensor_id", "stretch"]
    return lasting.repartition(*keys).sortWithinPartitions(*keys, "event_ms").mapInPandas(_fired(delay_ms), "sensor_id string, alert_ms long")
