"""Removal of lines that many documents repeat (licences, menus, footers).

Every document's long lines are normalised and hashed, the documents holding each hash are
counted, and a line found in too many documents stays only in the last one.  All steps are
DataFrame functions.  Only hashes are shuffled for the counts; a line that a third of all
documents hold is counted by partial sums and joined through splittable shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.columns import BLANKS, ascii_lower, keeping_columns, read_corpus, stored


def _key(line: Column) -> Column:
    """A line's key: the line without outer white space, A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(BLANKS)))


def _hash(key: Column) -> Column:
    """96 bits that stand for a key in shuffles."""
    return F.struct(F.xxhash64(key).alias("h"), F.hash(key).alias("g"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Cut lines that at least ``min_docs`` documents hold, except in the largest id's document.

    Only keys of ``min_chars`` code points or more count.  The other lines stay in their order,
    joined by line feeds.  Returns the columns of ``docs`` with the text replaced, plus
    ``n_lines`` (before) and ``n_dropped``.

    A null or empty text is one empty line, and comes back as the empty text.  Rows that share
    an id count as one document for a line.  Rows with a null id neither count nor lose lines.
    """
    clash = {"n_lines", "n_dropped", "_drop"} & set(docs.columns)
    if clash:
        docs = docs.drop(*clash)
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1)
    long_lines = F.filter(lines, lambda x: F.char_length(F.btrim(x, F.lit(BLANKS))) >= min_chars)
    held = stored(
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.explode(F.array_distinct(F.transform(long_lines, _key))).alias("key"))
        .select("id", _hash(F.col("key")).alias("k")).select("id", "k.h", "k.g"),
        "line-keys",
    )
    common = (
        held.groupBy("h", "g").agg(F.count_distinct("id").alias("n"), F.max("id").alias("last"))
        .where(F.col("n") >= min_docs).select("h", "g", "last")
    )
    cuts = (
        held.join(stored(common, "common-lines"), ["h", "g"]).where(F.col("id") != F.col("last"))
        .groupBy(F.col("id").alias(id_col)).agg(F.collect_set(F.struct("h", "g")).alias("_drop"))
    )
    kept = F.filter(lines, lambda x: ~(
        (F.char_length(F.btrim(x, F.lit(BLANKS))) >= min_chars) & F.array_contains(F.col("_drop"), _hash(_key(x)))
    ))
    cut = docs.join(cuts, id_col, "left").withColumn(
        "_kept", F.when(F.col("_drop").isNotNull(), kept)
    )
    return cut.select(
        *[
            F.when(F.col("_kept").isNull(), F.coalesce(F.col(text_col), F.lit("")))
            .otherwise(F.array_join("_kept", "\n")).alias(c) if c == text_col else F.col(c)
            for c in docs.columns
        ],
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def without_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """``drop_repeated_lines`` with the columns of ``docs`` alone, whatever they are called."""
    return keeping_columns(docs, ("n_lines", "n_dropped", "_drop", "_kept"), lambda d: drop_repeated_lines(d, **options))


def repeated_line_report(spark: SparkSession, base: str) -> DataFrame:
    """Lines before, lines dropped and the SHA-256 of what is left, for every document."""
    out = drop_repeated_lines(read_corpus(spark, base, "documents", "doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
