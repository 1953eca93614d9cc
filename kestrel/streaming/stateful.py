"""Stateful stream operators on Spark's state store with event-time timers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kestrel.operators.folds import SMALLEST_POSITIVE

_STATE = "prev double, due long, done long, pending_t array<long>, pending_v array<double>"
_OUT = "sensor_id string, alert_ms long"


def _rising_timer_group(delay_ms: int):
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            prev, due, done, pend_t, pend_v = state.get
            pending = dict(zip(pend_t or [], pend_v or []))
        else:
            prev, due, done, pending = SMALLEST_POSITIVE, None, None, {}
        for pdf in batches:
            for t, v in zip(pdf["event_ms"].to_numpy(), pdf["temperature"].to_numpy(dtype=np.float64)):
                t = int(t)
                if done is None or t > done:
                    pending.setdefault(t, float(v))
        wm = state.getCurrentWatermarkMs()
        fired = []
        for t in sorted(x for x in pending if x <= wm):
            v = pending.pop(t)
            if due is not None and t > due:
                fired.append(due)
                due = None
            if v > prev:
                if due is None:
                    due = t + delay_ms
            elif v < prev:
                due = None
            prev, done = v, t
        if due is not None and due <= wm and not any(x <= due for x in pending):
            fired.append(due)
            due = None
        wake = [x for x in pending] + ([due] if due is not None else [])
        if wake:
            state.update((prev, due, done, list(pending), list(pending.values())))
            state.setTimeoutTimestamp(max(min(wake), wm + 1))
        else:
            state.remove()
        yield pd.DataFrame({"sensor_id": [key[0]] * len(fired), "alert_ms": np.array(fired, dtype=np.int64)})

    return step


def rising_timer_stateful(readings: DataFrame, delay_ms: int = 10_000, watermark: str = "1 hour") -> DataFrame:
    """Rising-temperature timers as a stateful stream: per sensor, readings wait in state
    until the watermark passes them, are then folded in event order, and an event-time timer
    wakes the sensor when its pending reading or armed timer comes due.

    Exact when no reading arrives later than the watermark delay; readings older than what a
    sensor has already folded are ignored.  Input: a stream with sensor_id, event_ms,
    temperature.  Output (append): sensor_id, alert_ms.
    """
    r = readings.where(F.col("temperature").isNotNull()).withColumn("event_time", F.timestamp_millis("event_ms"))
    return (
        r.withWatermark("event_time", watermark)
        .groupBy("sensor_id")
        .applyInPandasWithState(_rising_timer_group(delay_ms), _OUT, _STATE, "append",
                                GroupStateTimeout.EventTimeTimeout)
    )
