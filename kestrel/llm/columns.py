"""Column helpers shared by the corpus operators, and the readers of the corpus tables."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import work_path

# White space as the operators that split on it define it: blank, tab, line feed, vertical
# tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"
BLANK_CLASS = r"[\x20\x09-\x0D]"


def read_corpus(spark: SparkSession, base: str, table: str, *columns: str) -> DataFrame:
    """The named columns of one Parquet table under ``base`` (all of them if none is named)."""
    df = spark.read.parquet(f"{base}/{table}.parquet")
    return df.select(*columns) if columns else df


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder of the shared checkpoint storage and read it back.

    What several later steps read is then computed once and survives lost executors, and the
    copy carries no partitioning, so adaptive execution may split skewed joins over it.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keeping_columns(docs: DataFrame, names: Iterable[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work(docs)`` with the columns of ``docs`` and no others.  Own columns that are called as
    one of ``names``, which ``work`` uses itself, are set aside meanwhile."""
    aside = {c: f"{c}_{uuid.uuid4().hex}" for c in docs.columns if c in set(names)}
    done = work(docs.withColumnsRenamed(aside))
    return done.select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body names it,
    also inside lambdas."""
    return F.element_at(F.transform(F.array(value), body), 1)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only.  Pure ASCII text takes the fast built-in path."""
    by_letter = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(by_letter)


def probe_hashes(words: Column, n: int) -> Column:
    """For every run of ``n`` consecutive words, in order, the hash of its first, middle and
    last word.  Equal runs have equal hashes; whoever finds equal hashes compares the words."""
    ends = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + n // 2), F.get(words, i + (n - 1))))
    return F.slice(ends, 1, F.greatest(F.size(words) - (n - 1), F.lit(0)))
