"""Catalog tables and views over stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def save_table(df: DataFrame, name: str, location: str, fmt: str = "parquet", mode: str = "overwrite",
               partition_by: list[str] | None = None) -> DataFrame:
    """Save ``df`` as an external catalog table stored at ``location`` and return it as read
    back through the catalog."""
    w = df.write.mode(mode).format(fmt).option("path", location)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(name)
    return df.sparkSession.table(name)


def create_table(spark: SparkSession, name: str, schema: str, location: str, fmt: str = "parquet") -> None:
    """Create an empty external table with a declared schema (SQL DDL)."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING {fmt} LOCATION '{location}'")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table from the catalog (an external table's files stay)."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def table_names(spark: SparkSession) -> list[str]:
    return sorted(t.name for t in spark.catalog.listTables())
