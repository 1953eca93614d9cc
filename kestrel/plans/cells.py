"""Versioned wide-column cells built from the behaviour log.

A cell is (row_key, family, qualifier) and holds values by version, newest first.  The table
is stored long-form, one row per (cell, version), range-partitioned and sorted by row key so a
lookup by row key reads only the row groups whose key range covers it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.partitions import tasks_for
from kestrel.operators.ranking import top_k_per_group
from kestrel.sources.fs import new_attempt, newest_complete
from kestrel.plans.behavior import normalized_behavior
from kestrel.session import work_path
from kestrel.sources.tables import read_table

CELL_KEY = ["row_key", "family", "qualifier"]
CELL_COLUMNS = [*CELL_KEY, "version", "value"]
MAX_VERSIONS = 1000
FAMILY = "behavior"


def behavior_puts(behavior: DataFrame) -> DataFrame:
    """One put per (cell, version): row key = user id, qualifier = behaviour code, version =
    ts in milliseconds, value = item id; puts to the same cell and version keep the largest."""
    put = ["user_id", "behavior", "ts"]
    # hardly any puts share a version, so combining them before the shuffle would only fill memory;
    # the rows take their wide text form after it, as tasks may hold all they read until it is sent
    spread = normalized_behavior(behavior).select(*put, "item_id").repartition(tasks_for(behavior), *put)
    return spread.groupBy(*put).agg(F.max("item_id").alias("item_id")).select(
        F.col("user_id").cast("string").alias("row_key"), F.lit(FAMILY).alias("family"), F.col("behavior").alias("qualifier"),
        (F.col("ts") * 1000).alias("version"), F.col("item_id").cast("string").alias("value"))


def keep_versions(puts: DataFrame, max_versions: int = MAX_VERSIONS) -> DataFrame:
    """The newest ``max_versions`` versions of every cell."""
    return top_k_per_group(puts, CELL_KEY, [F.col("version").desc()], max_versions).select(*CELL_COLUMNS)


def behavior_cells_put_frame(behavior: DataFrame) -> DataFrame:
    return keep_versions(behavior_puts(behavior))


def write_cells(cells: DataFrame, root: str, files: int | None = None) -> str:
    """Write a new version of the cell table under ``root``, range-partitioned and sorted by
    cell key, and return its folder.  Readers use the newest complete version, so a rerun over
    the same input leaves the table's content unchanged and no earlier version is removed."""
    n = files or max(1, cells.sparkSession.sparkContext.defaultParallelism)
    path = os.path.join(root, f"version={new_attempt()}")
    (
        cells.repartitionByRange(n, "row_key")
        .sortWithinPartitions(*CELL_KEY, F.col("version").desc())
        .write.mode("errorifexists")
        .parquet(path)
    )
    return path


def _files_for(table: DataFrame) -> int:
    """Files, and so sorting tasks, for cells made from a stored table."""
    return max(table.sparkSession.sparkContext.defaultParallelism, tasks_for(table))


def read_cells(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of the cell table."""
    return spark.read.parquet(newest_complete(spark, root))


def behavior_cells_put(spark: SparkSession, base: str) -> DataFrame:
    """Load the behaviour log into the cell table and read the table back."""
    return read_cells(spark, _behavior_table(spark, base))


_PUTS_SQL = """
WITH p AS (SELECT user_id::VARCHAR AS row_key, 'behavior' AS family, lower(trim(behavior)) AS qualifier,
                  ts * 1000 AS version, max(item_id)::VARCHAR AS value
           FROM user_behavior WHERE lower(trim(behavior)) IN ('pv','cart','fav','buy') GROUP BY ALL)
"""

BEHAVIOR_CELLS_PUT_SQL = _PUTS_SQL + """
SELECT row_key, family, qualifier, version, value FROM p
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) <= 1000
"""


def latest_cells(cells: DataFrame) -> DataFrame:
    """The value at the largest version of every cell."""
    return cells.groupBy(*CELL_KEY).agg(
        F.max("version").alias("version"), F.max_by("value", "version").alias("value")
    )


def behavior_cells_scan_frame(cells: DataFrame) -> DataFrame:
    """Per row key, family -> qualifier -> latest value."""
    latest = latest_cells(cells)
    per_family = latest.groupBy("row_key", "family").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("q")
    )
    return per_family.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("family", "q"))).alias("cells")
    )


def behavior_cells_scan(spark: SparkSession, base: str) -> DataFrame:
    return behavior_cells_scan_frame(behavior_puts(read_table(spark, base, "user_behavior")))


# Row keys and qualifiers fetched by the lookup job.
GET_ROW_KEYS = ("9000000007", "1", "2", "3")
GET_QUALIFIERS = ("buy", "cart")


def behavior_cells_get_frame(cells: DataFrame, row_keys=GET_ROW_KEYS, family=FAMILY,
                             qualifiers=GET_QUALIFIERS) -> DataFrame:
    """Latest version and value of the requested cells; missing cells give no row."""
    want = cells.where(
        F.col("row_key").isin(*row_keys) & (F.col("family") == family) & F.col("qualifier").isin(*qualifiers)
    )
    return latest_cells(want).select("row_key", "qualifier", "version", "value")


def behavior_cells_get(spark: SparkSession, base: str) -> DataFrame:
    return behavior_cells_get_frame(behavior_puts(read_table(spark, base, "user_behavior")))


BEHAVIOR_CELLS_GET_SQL = _PUTS_SQL + """
SELECT row_key, qualifier, max(version) AS version, arg_max(value, version) AS value FROM p
WHERE row_key IN ('9000000007', '1', '2', '3') AND family = 'behavior' AND qualifier IN ('buy', 'cart') GROUP BY ALL
"""


# --- copying, deleting and key scans over stored tables -------------------------------------


def copy_columns(spark: SparkSession, source: str, target: str, qualifiers=GET_QUALIFIERS) -> None:
    """Copy the chosen columns of the cell table under ``source``, all versions, to ``target``."""
    cells = read_cells(spark, source)
    write_cells(cells.where(F.col("qualifier").isin(*qualifiers)), target, _files_for(cells))


def delete_cells(spark: SparkSession, root: str, row_keys=(), columns=()) -> None:
    """Delete whole rows, and single columns given as (row key, family, qualifier), with all their
    versions.  The remaining cells become the table's newest version; what is absent stays so."""
    gone = F.col("row_key").isin(*row_keys)
    for cell in columns:
        gone |= F.struct(*CELL_KEY) == F.struct(*map(F.lit, cell))
    cells = read_cells(spark, root)
    write_cells(cells.where(~gone), root, _files_for(cells))


def _behavior_table(spark: SparkSession, base: str) -> str:
    root = work_path(spark, "behavior_cells")
    behavior = read_table(spark, base, "user_behavior")
    write_cells(behavior_cells_put_frame(behavior), root, _files_for(behavior))
    return root


def behavior_cells_copy(spark: SparkSession, base: str) -> DataFrame:
    """Purchases and carts of the behaviour cells as a table of their own."""
    target = work_path(spark, "behavior_cells_copy")
    copy_columns(spark, _behavior_table(spark, base), target)
    return read_cells(spark, target)


BEHAVIOR_CELLS_COPY_SQL = BEHAVIOR_CELLS_PUT_SQL.replace("FROM p\n", "FROM p WHERE qualifier IN ('buy', 'cart')\n")

# Rows and columns that the deletion job removes.
DELETED_ROWS = ("9000000007", "1")
DELETED_COLUMNS = (("8", FAMILY, "cart"), ("15", FAMILY, "cart"))


def behavior_cells_delete(spark: SparkSession, base: str) -> DataFrame:
    """The behaviour cells after deleting the listed rows and columns from the stored table."""
    root = _behavior_table(spark, base)
    delete_cells(spark, root, DELETED_ROWS, DELETED_COLUMNS)
    return read_cells(spark, root)


BEHAVIOR_CELLS_DELETE_SQL = BEHAVIOR_CELLS_PUT_SQL.replace(
    "FROM p\n", "FROM p WHERE row_key NOT IN ('9000000007', '1') AND NOT (row_key IN ('8', '15') AND qualifier = 'cart')\n")


def post_cells(posts: DataFrame) -> DataFrame:
    """One cell per author and time, keyed ``<author>_<ts_ms>``; of different posts under one key
    the smallest text stays."""
    key = F.concat_ws("_", "author", F.col("ts_ms").cast("string"))
    return posts.groupBy(key.alias("row_key"), F.lit("post").alias("family"), F.lit("content").alias("qualifier"),
                         F.col("ts_ms").alias("version")).agg(F.min("content").alias("value"))


def scan_key_prefix(cells: DataFrame, prefix: str) -> DataFrame:
    """Cells whose row key starts with ``prefix``; the filter reaches the sorted files."""
    return cells.where(F.col("row_key").startswith(prefix))


def post_cells_key_scan(spark: SparkSession, base: str, prefix: str = "1000042_") -> DataFrame:
    """Store the posts as cells and read those of one author by their key."""
    root = work_path(spark, "post_cells")
    write_cells(post_cells(read_table(spark, base, "posts")), root)
    return scan_key_prefix(read_cells(spark, root), prefix).select(
        "row_key", F.timestamp_millis("version").alias("post_ts"), F.col("value").alias("content"))


POST_CELLS_KEY_SCAN_SQL = """
SELECT author || '_' || ts_ms AS row_key, epoch_ms(ts_ms) AS post_ts, min(content) AS content
FROM posts WHERE starts_with(author || '_' || ts_ms, '1000042_') GROUP BY ALL
"""
