"""Physical plans of the batch jobs: no cartesian products or nested-loop joins, and no
row-at-a-time Python evaluation (Arrow-batched Python is allowed for the ordered folds)."""

import pytest

from oracle_cases import CASES
from kestrel.plans import catalog, sensors, text, visits

EXTRA = [
    ("sensor_alert_drift", sensors.sensor_alert_drift),
    ("sensor_rising_timer", sensors.sensor_rising_timer),
    ("search_term", catalog.search_term),
    ("search_fuzzy", catalog.search_fuzzy),
    ("search_highlight", catalog.search_highlight),
    ("search_page", catalog.search_page),
    ("inverted_index", text.inverted_index),
    ("hot_category_sessions", visits.hot_category_sessions),
]
JOBS = [(n, j) for n, j, _ in CASES] + EXTRA


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_plan_has_no_pair_explosion_or_row_python(spark, sf001, name, job):
    df = job(spark, sf001)
    df.count()
    plan = _plan(df)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, f"{name}: {bad}"


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    df = catalog.search_range(spark, sf001)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(price), GreaterThanOrEqual(price,10.0), LessThanOrEqual(price,50.0)]" in plan
    assert "ReadSchema: struct<id:bigint,price:double>" in plan
