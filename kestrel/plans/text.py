"""Text jobs over post contents (posts): word and character frequencies and an inverted index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import ws_tokens
from kestrel.sources.tables import read_table

_NON_WS_CHAR = "[^ \\t\\n\\r\\f\\u000B]"


def word_count_frame(posts: DataFrame) -> DataFrame:
    """Occurrences of every white-space-separated token, as written."""
    words = posts.select(F.explode(ws_tokens("content")).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n"))


def word_count(spark: SparkSession, base: str) -> DataFrame:
    return word_count_frame(read_table(spark, base, "posts"))


WORD_COUNT_SQL = """
SELECT w AS word, count(*) AS n FROM (
  SELECT unnest(regexp_split_to_array(content, '[ \\t\\n\\r\\f\\v]+')) AS w FROM posts) WHERE w <> '' GROUP BY w
"""


def char_count_frame(posts: DataFrame) -> DataFrame:
    """Occurrences of every non-white-space Unicode code point."""
    chars = posts.select(
        F.explode(F.regexp_extract_all("content", F.lit(_NON_WS_CHAR), 0)).alias("ch")
    )
    return chars.groupBy("ch").agg(F.count("*").alias("n"))


def char_count(spark: SparkSession, base: str) -> DataFrame:
    return char_count_frame(read_table(spark, base, "posts"))


CHAR_COUNT_SQL = """
SELECT c AS ch, count(*) AS n FROM (SELECT unnest(string_split(content, '')) AS c FROM posts)
WHERE c NOT IN (' ', chr(9), chr(10), chr(13), chr(12), chr(11)) GROUP BY c
"""


def inverted_index_long(posts: DataFrame) -> DataFrame:
    """(word, doc, n): the index in long form, one row per word and document.

    Exact repeated rows count once; distinct rows with the same doc id (author_ts) form one
    document.  This form has no per-word size limit and is what large indexes should store.
    """
    docs = posts.distinct().select(
        F.concat_ws("_", "author", F.col("ts_ms").cast("string")).alias("doc"), "content"
    )
    return (
        docs.select("doc", F.explode(ws_tokens("content")).alias("word"))
        .groupBy("word", "doc")
        .agg(F.count("*").alias("n"))
    )


def inverted_index_frame(posts: DataFrame) -> DataFrame:
    """Per word, its postings (doc, n) sorted by doc."""
    long = inverted_index_long(posts)
    return long.groupBy("word").agg(
        F.sort_array(F.collect_list(F.struct("doc", "n"))).alias("postings")
    )


def inverted_index(spark: SparkSession, base: str) -> DataFrame:
    return inverted_index_frame(read_table(spark, base, "posts"))


INVERTED_INDEX_SQL = """
WITH d AS (SELECT author || '_' || ts_ms AS doc, content FROM (SELECT DISTINCT * FROM posts)),
w AS (SELECT doc, unnest(regexp_split_to_array(content, '[ \\t\\n\\r\\f\\v]+')) AS word FROM d),
c AS (SELECT word, doc, count(*) AS n FROM w WHERE word <> '' GROUP BY ALL)
SELECT word, list({'doc': doc, 'n': n} ORDER BY doc) AS postings FROM c GROUP BY word
"""


def post_tags(posts: DataFrame) -> DataFrame:
    """One row per tag occurrence: comma-split, trimmed, empty tags dropped, case kept."""
    tags = posts.where(F.col("tags").isNotNull()).select(F.explode(F.split("tags", ",")).alias("tag"))
    return tags.select(F.trim("tag", F.lit(" \t\n\r\f\u000b")).alias("tag")).where(F.col("tag") != "")


def tag_counts_frame(posts: DataFrame) -> DataFrame:
    """Occurrences of every tag, with a JSON payload {tag, n}."""
    return with_payload(post_tags(posts).groupBy("tag").agg(F.count("*").alias("n")))


def with_payload(counts: DataFrame) -> DataFrame:
    return counts.withColumn("payload", F.to_json(F.struct("tag", "n")))


def tag_counts_batch(spark: SparkSession, base: str) -> DataFrame:
    return tag_counts_frame(read_table(spark, base, "posts"))


TAG_COUNTS_SQL = """
SELECT tag, count(*) AS n, json_object('tag', tag, 'n', count(*)) AS payload FROM (
  SELECT trim(unnest(string_split(tags, ','))) AS tag FROM posts WHERE tags IS NOT NULL) WHERE tag <> '' GROUP BY tag
"""


def inverted_index_rows(spark: SparkSession, base: str) -> DataFrame:
    """The inverted index in long form: one (word, doc, n) row per word and document."""
    return inverted_index_long(read_table(spark, base, "posts"))


INVERTED_INDEX_LONG_SQL = """
WITH d AS (SELECT author || '_' || ts_ms AS doc, content FROM (SELECT DISTINCT * FROM posts)),
w AS (SELECT doc, unnest(regexp_split_to_array(content, '[ \\t\\n\\r\\f\\v]+')) AS word FROM d)
SELECT word, doc, count(*) AS n FROM w WHERE word <> '' GROUP BY ALL
"""
