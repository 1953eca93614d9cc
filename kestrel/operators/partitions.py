"""Per-partition work: profiles of the physical layout, and iterator functions with a
set-up step run once per task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tasks_for(table: DataFrame, rows_per_task: int = 500_000) -> int:
    """How many tasks a shuffle of ``table`` needs so that each gets about ``rows_per_task`` rows.
    For a table stored as Parquet the rows are counted from the files' footers."""
    return table.count() // rows_per_task + 1


def partition_profile(df: DataFrame, value: str) -> DataFrame:
    """Rows, max and sum of ``value`` per physical partition (the layout, not the data, decides
    the grouping; for inspection only)."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(
        F.count("*").alias("rows"), F.max(value).alias("max"), F.sum(value).alias("sum")
    )


def map_partitions(df: DataFrame, setup: Callable[[], object],
                   fn: Callable[[object, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn(resource, batch)`` to every Arrow batch, with ``setup()`` run once per task
    (a compiled pattern, a model, a connection) instead of once per row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup()
        for batch in batches:
            yield fn(resource, batch)

    return df.mapInPandas(run, schema)
