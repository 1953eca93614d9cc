"""Declared schemas of the platform's raw tables and their batch and stream readers.

Tables are read with a declared schema, never inferred, so a stream and a batch over the same
folder see the same columns and types.  Every reader selects only the columns a job names, so
Parquet reads only those column chunks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "user_behavior": _schema(
        ("user_id", _L), ("item_id", _L), ("category_id", _I), ("behavior", _S), ("ts", _L)
    ),
    "visit_actions": _schema(
        ("action_date", _S), ("user_id", _L), ("session_id", _S), ("page_id", _L),
        ("action_time", _S), ("search_keyword", _S), ("click_category_id", _L),
        ("click_product_id", _L), ("order_category_ids", _S), ("order_product_ids", _S),
        ("pay_category_ids", _S), ("pay_product_ids", _S), ("city_id", _L),
    ),
    "ad_clicks": _schema(
        ("click_ms", _L), ("area", _S), ("city", _S), ("user_id", _S), ("ad_id", _S)
    ),
    "access_log": _schema(("file", _S), ("line_no", _L), ("line", _S)),
    "phone_traffic": _schema(("line", _S)),
    "sensor_readings": _schema(
        ("sensor_id", _S), ("event_ms", _L), ("ingest_ms", _L), ("temperature", _D)
    ),
    "shop_orders": _schema(
        ("order_id", _S), ("user_id", _S), ("category", _S), ("money", _D),
        ("create_ms", _L), ("status", _S),
    ),
    "order_reviews": _schema(
        ("order_id", _S), ("user_id", _S), ("review_ms", _L), ("rating", _I), ("comment", _S)
    ),
    "products": _schema(
        ("id", _L), ("title", _S), ("category", _S), ("brand", _S), ("price", _D),
        ("stock", _I), ("images", _S),
    ),
    "product_changes": _schema(
        ("change_seq", _L), ("changed_at", _TS), ("op", _S), ("id", _L), ("title", _S),
        ("category", _S), ("brand", _S), ("price", _D), ("stock", _I),
    ),
    "posts": _schema(("author", _S), ("ts_ms", _L), ("content", _S), ("tags", _S)),
    "user_profiles": _schema(("user_id", _L), ("valid_from", _L), ("name", _S), ("age", _I), ("city", _S)),
    "follows": _schema(("follower", _S), ("followee", _S), ("ts_ms", _L), ("op", _S)),
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the folder ``base``."""
    return os.path.join(base, f"{name}.parquet")


def use_utc(spark: SparkSession) -> None:
    """Every job states days, hours and minutes in UTC, so the session clock must be UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one raw table with its declared schema."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def stream_table(
    spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream read of one raw table: each new Parquet file of the table is new input.

    A table stored as a folder streams the folder; a table stored as a single file streams
    its parent folder filtered to that file name.
    """
    return stream_parquet(spark, table_path(base, name), SCHEMAS[name], max_files_per_trigger)


def stream_parquet(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a Parquet folder (or one Parquet file) with a declared schema."""
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())
