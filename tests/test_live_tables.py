"""Streams whose published rows change when later or late rows arrive, across restarts."""

import os
import subprocess
import sys

import pytest

from conftest import assert_same_rows, rows_of_duck, rows_of_spark
from kestrel.session import work_path
from kestrel.sources.tables import SCHEMAS, read_table
from kestrel.streaming import jobs, site_visits


def add(spark, base, table, rows):
    """One more file of ``table`` under ``base``."""
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(os.path.join(base, f"{table}.parquet"))


@pytest.fixture
def scattered(spark, sf001):
    """The tables in several files, each with rows from the whole period."""
    base = work_path(spark, "scattered")
    for table in ("user_behavior", "shop_orders", "order_reviews"):
        read_table(spark, sf001, table).repartition(3).write.parquet(os.path.join(base, f"{table}.parquet"))
    return base


def test_late_views_move_a_first_visit_back(spark):
    base, out = work_path(spark, "late_views"), work_path(spark, "screen")
    day = 1_709_251_200  # the first second of a day
    view = lambda user, minute, kind="pv": (user, 1, None, kind, day + 60 * minute + 5)

    def run():
        site_visits.site_running_uv_stream(spark, base, out, max_files=1)
        return sorted(((r.minute.hour * 60 + r.minute.minute), r.views, r.visitors) for r in site_visits.site_running_uv_table(spark, out).collect())

    add(spark, base, "user_behavior", [view(1, 10), view(1, 12), view(2, 12, " PV "), view(3, 12, "buy"), view(3, 12, None)])
    assert run() == [(10, 1, 1), (12, 3, 2)]
    add(spark, base, "user_behavior", [view(2, 3), view(1, 12)])
    assert run() == [(3, 1, 1), (10, 2, 2), (12, 5, 2)]


def test_visitors_from_scattered_files_equal_the_batch_result(spark, duck, scattered):
    out = work_path(spark, "screen")
    site_visits.site_running_uv_stream(spark, scattered, out, max_files=1)
    assert_same_rows(rows_of_spark(site_visits.site_running_uv_table(spark, out)), rows_of_duck(duck, site_visits.SITE_RUNNING_UV_SQL))


def test_an_archived_hour_is_one_file_however_many_files_its_rows_came_in(spark, scattered):
    out = work_path(spark, "archive")
    jobs.behavior_archive_stream(spark, scattered, out)
    table = jobs.behavior_archive_table(spark, out)
    files = spark.read.parquet(os.path.join(out, "archive")).inputFiles()
    assert len(files) == table.select("dt", "hour").distinct().count()
    assert table.count() == read_table(spark, scattered, "user_behavior").count()
