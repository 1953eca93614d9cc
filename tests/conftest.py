"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB oracle."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import pytest

from kestrel.session import build_local_session

OWN_TABLES = (
    "user_behavior visit_actions ad_clicks access_log phone_traffic sensor_readings shop_orders "
    "order_reviews products product_changes posts follows user_profiles"
).split()


@pytest.fixture(scope="session")
def spark():
    session = build_local_session("4", 4)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    duckdb = pytest.importorskip("duckdb")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in OWN_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


def _norm(v, struct_dicts=False):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dict):
        if struct_dicts:
            return tuple(_norm(x, True) for x in v.values())
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, struct_dicts) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql):
    rows = con.execute(sql).fetchall()
    return sorted((tuple(_norm(x, True) for x in r) for r in rows), key=repr)


def assert_same_rows(got, want, limit=5):
    if got == want:
        return
    gs, ws = set(got), set(want)
    extra = [r for r in got if r not in ws][:limit]
    missing = [r for r in want if r not in gs][:limit]
    raise AssertionError(
        f"rows differ: got {len(got)}, want {len(want)}\nextra: {extra}\nmissing: {missing}"
    )
