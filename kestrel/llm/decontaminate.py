"""Removal of benchmark passages from training text.

The benchmark's windows of consecutive words form a hash set that is broadcast to every task;
each document is scanned window by window against it, and a hit counts only when the words
themselves agree.  Everything is a DataFrame function.  The set is broadcast only while
the benchmark is known to be small; a larger one meets the documents in a shuffled join on the
window hash, with the same result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.columns import ascii_lower, bind, keeping_columns, probe_hashes, read_corpus, stored

# A word is a run of letters, digits and characters beyond ASCII; all other ASCII divides words.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
PIECE = f"(?:^{ANY_CASE_GAP})?[^{ANY_CASE_GAP[1:]}(?:{ANY_CASE_GAP})?"

#: Windows that every task may hold in memory (about 100 bytes each).
MAX_BROADCAST_WINDOWS = 500_000


def words_of(text: Column) -> Column:
    """The words of a text, A-Z in lower case; no words for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), GAP), "")


def benchmark_windows(items: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """Each distinct window (``words``, ``n`` words long) with the ids of the items it is in.
    An item of fewer than ``width`` words is one window; an item without words has none."""
    w = items.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("w")
    ).where(F.size("w") > 0)
    last = F.greatest(F.size("w") - width, F.lit(0))
    windows = (
        w.select("item", F.explode(F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("w", i + 1, width))).alias("words"))
        .groupBy("words").agg(F.collect_set("item").alias("items"))
    )
    hashes = F.coalesce(*[F.get(F.when(F.size("words") == n, probe_hashes(F.col("words"), n)), F.lit(0)) for n in range(1, width + 1)])
    return windows.select(F.size("words").alias("n"), hashes.alias("h"), "words", "items")


def _candidates(docs: DataFrame, text_col: str, windows: DataFrame, lengths: list[int], small: bool) -> DataFrame:
    """For each distinct text (``_key``) the benchmark windows whose hash occurs in it.

    Only a key, a position and a hash leave each document.  A small benchmark is probed in
    place, a large one in a shuffled join.
    """
    probes = []
    for n in lengths:
        side = windows.where(F.col("n") == n)
        seen = docs.select(
            _text_key(text_col).alias("_key"), F.posexplode(_probes(text_col, n)).alias("at", "h")
        )
        probes.append(seen.join(F.broadcast(side) if small else side, "h").select("_key", "at", "n", "words", "items"))
    found = reduce(DataFrame.union, probes)
    return found.groupBy("_key").agg(F.collect_set(F.struct("at", "n", "words", "items")).alias("_hits"))


def _probes(text_col: str, n: int) -> Column:
    return bind(words_of(F.col(text_col)), lambda w: probe_hashes(w, n))


def _text_key(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def mark_benchmark_words(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id",
                         item_text: str = "text", width: int = 10,
                         max_broadcast: int = MAX_BROADCAST_WINDOWS) -> DataFrame:
    """Find benchmark windows in every document.

    Adds ``n_words``, ``hit_words`` (positions, from 1, of words inside any occurring window)
    and ``hit_items`` (ids of the items with an occurring window, sorted as text).  Columns of
    ``docs`` with these names are replaced.

    A null or empty text has no words and no hits; an empty benchmark hits nothing; repeated
    items and repeated documents count each for themselves.
    """
    docs = docs.drop("n_words", "hit_words", "hit_items", "_found", "_hits", "_key")
    windows = stored(benchmark_windows(benchmark, item_id, item_text, width), "benchmark-windows")
    sizes = {r["n"]: r["count"] for r in windows.groupBy("n").count().collect()}  # at most `width` rows
    found = docs.withColumns({"n_words": F.size(F.array_remove(F.split(F.coalesce(F.col(text_col), F.lit("")), ANY_CASE_GAP), "")).cast("long"), "_key": _text_key(text_col)})
    if sizes:
        hits = _candidates(docs, text_col, windows, sorted(sizes), sum(sizes.values()) <= max_broadcast)
        found = found.join(stored(hits, "benchmark-hits"), "_key", "left")
    else:
        found = found.withColumn("_hits", F.lit(None).cast("array<struct<at:int,n:int,words:array<string>,items:array<string>>>"))
    agreed = F.when(F.size("_hits") > 0, bind(words_of(F.col(text_col)), lambda w: F.filter(
        "_hits", lambda x: F.slice(w, x["at"] + 1, x["n"]) == x["words"]
    )))
    found = found.withColumn("_found", bind(agreed, lambda hits: F.struct(
        F.array_sort(F.array_distinct(F.flatten(F.transform(hits, lambda x: F.sequence(x["at"] + 1, x["at"] + x["n"]))))).alias("words"),
        F.array_sort(F.array_distinct(F.flatten(F.transform(hits, lambda x: x["items"])))).alias("items"),
    )))
    return found.withColumns({
        "hit_words": F.coalesce("_found.words", F.array().cast("array<int>")),
        "hit_items": F.coalesce("_found.items", F.array().cast("array<string>")),
    }).drop("_key", "_hits", "_found")


#: Columns that the search adds or uses on the way.
WORK_COLUMNS = ("n_words", "hit_words", "hit_items", "_found", "_hits", "_key")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark window, with their own columns."""
    return keeping_columns(docs, WORK_COLUMNS, lambda d: mark_benchmark_words(d, benchmark, **options).where(F.size("hit_words") == 0))


def cut_benchmark_spans(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """All documents, with the words inside benchmark windows cut out of their texts; each
    word goes with the gap behind it, and the rest of the text stays as it is."""
    pieces = F.regexp_extract_all(text_col, F.lit(PIECE), F.lit(0))
    kept = F.array_join(F.filter(pieces, lambda p, i: ~F.array_contains("hit_words", i + 1)), "")
    text = F.when(F.size("hit_words") > 0, kept).otherwise(F.col(text_col))
    return keeping_columns(
        docs, WORK_COLUMNS, lambda d: mark_benchmark_words(d, benchmark, text_col=text_col, **options).withColumn(text_col, text))


def contamination_report(spark: SparkSession, base: str) -> DataFrame:
    """Words, words inside benchmark windows and the items found, for every document."""
    found = mark_benchmark_words(
        read_corpus(spark, base, "documents", "doc_id", "text"), read_corpus(spark, base, "benchmark", "item_id", "text")
    )
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
