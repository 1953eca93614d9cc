"""Small file-system helpers on the Hadoop file system that holds a path (local, HDFS or
object stores alike).  Nothing here deletes or replaces a file."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import SparkSession


def new_attempt() -> str:
    """A name that sorts after every earlier attempt."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Sub-folders of ``path`` whose names start with ``prefix``, as full paths."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        if st.isDirectory() and st.getPath().getName().startswith(prefix):
            out.append(os.path.join(path, st.getPath().getName()))
    return sorted(out)


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (kept if it already exists)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        fs.create(p, False).close()


def newest_complete(spark: SparkSession, root: str, prefix: str = "version=") -> str | None:
    """The newest ``<prefix><name>`` folder under ``root`` that Spark marked complete."""
    done = [d for d in list_dirs(spark, root, prefix) if exists(spark, d + "/_SUCCESS")]
    return max(done) if done else None
