"""Sinks: routed outputs, figures gathered while writing, additive stores, per-partition
writers, and message encodings for a topic."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def route_by_prefix(col: Column, prefixes: Sequence[str]) -> Column:
    """Route index of a text: the position of its first matching prefix, else len(prefixes)."""
    expr = F.lit(len(prefixes))
    for i, p in reversed(list(enumerate(prefixes))):
        expr = F.when(col.startswith(p), F.lit(i)).otherwise(expr)
    return expr.cast("int")


def route_by_map(col: Column, mapping: dict, default) -> Column:
    """Route by exact key lookup in ``mapping``, ``default`` when absent."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(m, col), F.lit(default))


def counting(df: DataFrame, **counts: Column) -> tuple[DataFrame, Observation]:
    """``df`` that gathers ``counts`` (aggregates by name) whenever it is next computed; they are
    then in the observation's ``get``, without a pass of their own."""
    seen = Observation()
    return df.observe(seen, *[value.alias(name) for name, value in counts.items()]), seen


def write_report(spark: SparkSession, path: str, figures: dict[str, int]) -> dict[str, int]:
    """Store a run's figures as one JSON line under ``path`` and return them."""
    schema = ", ".join(f"{name} long" for name in figures)
    spark.createDataFrame([tuple(figures.values())], schema).coalesce(1).write.mode("errorifexists").json(path)
    return figures


def additive_upsert(previous: DataFrame | None, delta: DataFrame, keys: Sequence[str],
                    counts: Sequence[str], path: str) -> DataFrame:
    """Add ``delta``'s counts to the stored ones (inserting new keys) and write the result as
    a new snapshot at ``path``, never overwriting the snapshot being read."""
    rows = delta if previous is None else previous.select(*keys, *counts).unionByName(delta.select(*keys, *counts))
    merged = rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts])
    merged.write.mode("errorifexists").parquet(path)
    return merged.sparkSession.read.parquet(path)


def foreach_partition_writer(df: DataFrame, open_fn: Callable[[], object],
                             write_fn: Callable[[object, dict], None],
                             close_fn: Callable[[object], None]) -> None:
    """Custom sink on the executors: open once per partition, write each row, close."""

    def run(rows):
        handle = open_fn()
        try:
            for r in rows:
                write_fn(handle, r.asDict())
        finally:
            close_fn(handle)

    df.foreachPartition(run)


def to_messages(df: DataFrame, key: str, value_cols: Sequence[str] | None = None) -> DataFrame:
    """(key, value) message columns: the key as text, the value as a JSON object (NULL
    fields left out), ready for a topic sink."""
    cols = value_cols or df.columns
    return df.select(F.col(key).cast("string").alias("key"), F.to_json(F.struct(*cols)).alias("value"))


def from_messages(messages: DataFrame, schema: str) -> DataFrame:
    """Decode JSON message values with a declared schema; unknown fields are ignored."""
    return messages.select("key", F.from_json(F.col("value").cast("string"), schema).alias("v")).select("key", "v.*")


def stamp_messages(df: DataFrame, value: str, ts: str, name: str = "stamped") -> DataFrame:
    """Prefix each value with '<epoch_ms>,' and count the rows and those with no value as
    observed metrics (``observation.get`` after an action)."""
    out = df.withColumn("value", F.concat_ws(",", F.unix_millis(F.col(ts)).cast("string"), F.col(value)))
    return out.observe(name, F.count(F.lit(1)).alias("messages"), F.count_if(F.col(value).isNull()).alias("empty"))
