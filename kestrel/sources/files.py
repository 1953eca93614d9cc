"""File-level sources: inventories, whole files, key-value text, line chunks, sequence files,
recompression and JDBC tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.text import split_drop_trailing


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root``, recursively: path, size in bytes, modification time.

    Only file metadata is read; the ``content`` column of the binary-file source is never
    selected, so no file body is opened.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select("path", F.col("length").alias("size"), F.col("modificationTime").alias("modified"))


def arrival_numbers(spark: SparkSession, root: str) -> DataFrame:
    """The files of a table numbered from 0 in the order in which they arrived."""
    files = spark.read.format("binaryFile").load(root).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("_arrived"))
    number = F.row_number().over(Window.orderBy("_arrived", "file")) - 1
    return files.select("file", number.cast("long").alias("arrival"))


def whole_files(spark: SparkSession, pattern: str, binary: bool = False) -> DataFrame:
    """One (path, content) row per file matching ``pattern``."""
    if binary:
        return spark.read.format("binaryFile").load(pattern).select("path", "content")
    return spark.read.text(pattern, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")
    )


def key_value_lines(lines: DataFrame, sep: str = " ", col: str = "value") -> DataFrame:
    """Split each line at the first ``sep`` into (key, value); a line without it is all key."""
    parts = F.split(F.col(col), _quote(sep), 2)
    return lines.select(F.get(parts, 0).alias("key"), F.get(parts, 1).alias("value"))


def _quote(sep: str) -> str:
    return "".join("\\" + c if c in ".^$*+?()[]{}|\\" else c for c in sep)


def line_chunks(lines: DataFrame, file_col: str = "file", line_no_col: str = "line_no", n: int = 3) -> DataFrame:
    """Each line tagged with the chunk of ``n`` consecutive lines of its file it falls in."""
    return lines.withColumn("chunk", F.floor((F.col(line_no_col) - 1) / n).cast("long"))


def delimited_fields(lines: DataFrame, sep_regex: str, col: str = "value") -> DataFrame:
    """Fields of delimited lines as an array, trailing empty fields dropped."""
    return lines.withColumn("fields", split_drop_trailing(col, sep_regex))


def recompress_text(spark: SparkSession, src: str, dst: str, codec: str = "bzip2") -> None:
    """Rewrite text files with another compression codec; the input codec follows the file
    extension.  Lines are unchanged."""
    spark.read.text(src).write.mode("errorifexists").option("compression", codec).text(dst)


def write_sequence_file(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write (key, value) string pairs as a Hadoop SequenceFile (a key-value container that
    only the RDD API can write)."""
    df.select(F.col(key).cast("string"), F.col(value).cast("string")).rdd.map(tuple).saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a SequenceFile of string pairs back into (key, value) rows."""
    return spark.sparkContext.sequenceFile(path).toDF(["key", "value"])


def read_jdbc(
    spark: SparkSession, url: str, table: str, column: str | None = None, lower: int | None = None,
    upper: int | None = None, partitions: int | None = None, properties: dict | None = None,
) -> DataFrame:
    """Read a database table, split into ``partitions`` range reads on ``column`` when given."""
    props = properties or {}
    if column:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 1000,
               properties: dict | None = None) -> None:
    """Append (or overwrite) rows into a database table in batches of ``batch_size``."""
    df.write.option("batchsize", str(batch_size)).jdbc(url, table, mode=mode, properties=properties or {})
