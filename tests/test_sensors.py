"""Sensor alerts and windows on small hand-built readings, and the folds against a plain
Python scan of the sf0.01 readings."""

import os
import random

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kestrel.operators.folds import drift_alerts, rising_timers
from kestrel.plans import sensors

SCHEMA = "sensor_id string, event_ms long, ingest_ms long, temperature double"


def _rows(spark, temps, step_ms=1000, sensor="s1"):
    rows = [(sensor, i * step_ms, i * step_ms, float(t)) for i, t in enumerate(temps)]
    return spark.createDataFrame(rows, SCHEMA)


def test_jump_alerts_on_previous_reading(spark):
    got = sensors.sensor_alert_jump_frame(_rows(spark, [20, 28, 36, 25])).collect()
    assert [(r.prev_temp, r.temp, r.diff) for r in got] == [(36.0, 25.0, -11.0)]


def test_drift_moves_baseline_only_on_alert(spark):
    got = sensors.sensor_alert_drift_frame(_rows(spark, [20, 28, 36, 25])).orderBy("event_ts").collect()
    assert [(r.baseline, r.temp) for r in got] == [(20.0, 36.0), (36.0, 25.0)]


def test_rising_timer_fires_once(spark):
    rows = [("s", 0, 0, 5.0), ("s", 4000, 1, 5.0), ("s", 12000, 2, 6.0), ("s", 15000, 3, 4.0)]
    got = sensors.sensor_rising_timer_frame(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.alert_ts.timestamp() for r in got] == [10.0]


def test_rising_timer_due_after_table_end_does_not_fire(spark):
    rows = [("s", 0, 0, 5.0), ("s", 9000, 1, 6.0)]
    assert sensors.sensor_rising_timer_frame(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_resends_and_nulls_count_once(spark):
    rows = [("s", 0, 0, 20.0), ("s", 0, 5, 20.0), ("s", 1000, 6, None), ("s", 2000, 7, 31.0)]
    got = sensors.sensor_alert_jump_frame(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.prev_temp, r.temp) for r in got] == [(20.0, 31.0)]


def test_count_window_sliding_example(spark):
    got = sensors.sensor_count_window_sliding_frame(_rows(spark, range(1, 16))).orderBy("end_no").collect()
    assert [(r.end_no, r.readings, r.temp_sum) for r in got] == [(5, 5, 15.0), (10, 10, 55.0), (15, 10, 105.0)]


def test_count_window_tumbling_drops_incomplete_run(spark):
    got = sensors.sensor_count_window_tumbling_frame(_rows(spark, range(1, 13))).orderBy("window_no").collect()
    assert [(r.window_no, r.temp_sum) for r in got] == [(1, 15.0), (2, 40.0)]


def test_late_rows_example(spark):
    # one row per arrival at event seconds 1, 8, 2, 10, 3
    rows = [("s", sec * 1000, i, 1.0) for i, sec in enumerate([1, 8, 2, 10, 3])]
    got = sensors.sensor_late_rows_frame(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.event_ms for r in got] == [3000]


def test_sessions_split_on_gap(spark):
    rows = [("s", t, t, 1.0) for t in [0, 5000, 10001, 12000]]
    got = sensors.sensor_sessions_frame(spark.createDataFrame(rows, SCHEMA)).orderBy("session_start").collect()
    assert [(r.readings, r.session_end.timestamp()) for r in got] == [(2, 10.0), (2, 17.0)]


def _readings_by_sensor(path):
    t = pq.read_table(path).to_pandas()
    t = t[t.temperature.notna()].groupby(["sensor_id", "event_ms"], as_index=False).temperature.max()
    return t.sort_values(["sensor_id", "event_ms"]), int(pq.read_table(path).column("event_ms").to_pandas().max())


def _scan_drift(df):
    out = []
    for sid, g in df.groupby("sensor_id"):
        base = None
        for t, v in zip(g.event_ms, g.temperature):
            if base is None:
                base = v
            elif abs(v - base) > 10:
                out.append((sid, t, base, v))
                base = v
    return sorted(out)


def _scan_timer(df, as_of):
    out = []
    for sid, g in df.groupby("sensor_id"):
        prev, due = 5e-324, None
        for t, v in zip(g.event_ms, g.temperature):
            if due is not None and t > due:
                out.append((sid, due))
                due = None
            if v > prev and due is None:
                due = t + 10000
            elif v < prev:
                due = None
            prev = v
        if due is not None and due <= as_of:
            out.append((sid, due))
    return sorted(out)


@pytest.fixture(scope="module")
def sf_readings(sf001):
    return _readings_by_sensor(os.path.join(sf001, "sensor_readings.parquet"))


def test_drift_matches_python_scan(spark, sf001, sf_readings):
    df, _ = sf_readings
    got = sorted(
        (r.sensor_id, int(r.event_ts.timestamp() * 1000), r.baseline, r.temp)
        for r in sensors.sensor_alert_drift(spark, sf001).collect()
    )
    want = _scan_drift(df)
    assert want and got == want


def test_rising_timer_matches_python_scan(spark, sf001, sf_readings):
    df, as_of = sf_readings
    got = sorted(
        (r.sensor_id, int(round(r.alert_ts.timestamp() * 1000)))
        for r in sensors.sensor_rising_timer(spark, sf001).collect()
    )
    want = _scan_timer(df, as_of)
    assert want and got == want


def test_native_session_windows_agree(spark, sf001):
    from conftest import rows_of_spark

    # readings exactly one gap apart share a session
    rows = [("s", t, t, 1.0) for t in [0, 5000, 10001, 12000]]
    df = spark.createDataFrame(rows, SCHEMA)
    assert rows_of_spark(sensors.sensor_sessions_native(df)) == rows_of_spark(sensors.sensor_sessions_frame(df))
    raw = sensors._raw(spark, sf001)
    assert rows_of_spark(sensors.sensor_sessions_native(raw)) == rows_of_spark(sensors.sensor_sessions_frame(raw))


@pytest.mark.parametrize("piece_ms", [3_000, 40_000, 86_400_000])
def test_pieces_of_a_busy_sensor_give_the_alerts_of_one_scan(spark, piece_ms):
    rng, rows = random.Random(17), []
    for sensor, step in (("busy", 1), ("slow", 4), ("flat", 0)):
        value = 20
        for k in range(1500):
            value += rng.choice([-9 * step, 0, 0, 0, step, step, 3 * step, 4 * step])
            rows.append((sensor, 1000 * k + rng.randrange(900), float(value)))
    df = pd.DataFrame(rows, columns=["sensor_id", "event_ms", "temperature"])
    readings = spark.createDataFrame(rows, "sensor_id string, event_ms long, temp double")
    drift = sorted(map(tuple, drift_alerts(readings, 10.0, piece_ms).collect()))
    assert drift == sorted(_scan_drift(df)) and len(drift) > 50
    as_of = int(df.event_ms.max())
    timers = sorted(map(tuple, rising_timers(readings, 10_000, F.lit(as_of), piece_ms).collect()))
    assert timers == sorted(_scan_timer(df, as_of)) and len(timers) > 20
