"""Line-first cleaning: bad lines are cut from a document before the document is judged.

Each line is tested for closing punctuation, navigation and boilerplate; failing lines go, and
a document that loses too much of its text that way is rejected.  Documents must also pass
limits on length and repetition.  One map-only pass of DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.columns import BLANK_CLASS, bind, probe_hashes, read_corpus

# Characters that stand for markup and symbol noise.
SYMBOLS = r"[#*$%&|<>]"
# Phrases of menus, consent banners and footers, in lower case.
BOILERPLATE = (
    "cookie", "privacy policy", "terms of use", "terms of service", "all rights reserved", "copyright", "©",
    "subscribe", "sign in", "sign up", "log in", "newsletter", "javascript", "permission is hereby granted",
    "lorem ipsum",
)
# The phrases as whole words.  Of template texts the rest of the sentence counts as well.
PHRASES = r"(?<![\p{L}\p{N}])(?:" + "|".join(BOILERPLATE) + r")s?(?![\p{L}\p{N}])|©"
TEMPLATES = r"(?<![\p{L}\p{N}])(?:permission is hereby granted|lorem ipsum)[^.]*"
# A long line is boilerplate if phrases make up this percentage of it; a mention in prose stays below.
PHRASE_PERCENT = 15
# Signs that separate the entries of a navigation bar.
BARS = (" | ", " » ", " › ", " • ", " · ")
MENU_BAR = r"( [|»›•·] .*){2,}"
MENU_ENTRY = r"(?i)^\s*(home|menu|next|previous|back|search|share)\b.{0,20}$"
# Lines below this many characters may be too short or a menu entry.
SHORT_LINE = 80
# Bits for a window's position in texts short enough to have it in one long with the hash.
POSITION_BITS = 14
# A sentence's end, with closing quotes or brackets behind it.
CLOSED = r"[.!?:;…。！？][\"'”’»)\]]*\s*$"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANK_CLASS + "+"), "")


def repeated_words(words: Column) -> Column:
    """How many words lie inside three-word windows that occur twice or more in the text.

    Windows are sorted by their hash, so that equal ones are neighbours.  In most texts each
    becomes one long, the upper bits of its hash above its position; in a text of 1,000 words a
    false match then has odds of one in a billion.  Longer texts keep the whole hash.
    """
    room = (1 << POSITION_BITS) - 1

    def covered(starts):
        gaps = F.zip_with(F.slice(starts, 2, F.size(starts)), F.slice(starts, 1, F.size(starts) - 1), lambda b, a: F.least(b - a, F.lit(3)))
        return F.when(F.size(starts) > 0, F.aggregate(gaps, F.lit(3).cast("long"), lambda x, y: x + y)).otherwise(F.lit(0).cast("long"))

    def twins(windows, equal, place):
        pairs = F.zip_with(
            F.slice(windows, 1, F.greatest(F.size(windows) - 1, F.lit(0))), F.slice(windows, 2, F.size(windows)),
            lambda a, b: F.when(equal(a, b), F.array(place(a), place(b))),
        )
        starts = F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull())))
        return bind(F.sort_array(starts), covered)

    hashes, mask = probe_hashes(words, 3), F.lit(room).cast("long")
    longs = F.transform(hashes, lambda h, i: h.bitwiseOR(mask).bitwiseXOR(mask).bitwiseOR(i.cast("long")))
    whole = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.cast("long").alias("at")))
    return F.when(
        F.size(words) <= room,  # neighbours with the same hash differ in their positions only
        bind(F.sort_array(longs), lambda x: twins(x, lambda a, b: a.bitwiseXOR(b).between(0, room), lambda a: a.bitwiseAND(mask))),
    ).otherwise(bind(F.sort_array(whole), lambda x: twins(x, lambda a, b: a["hash"] == b["hash"], lambda a: a["at"])))


def base_statistics(text: Column) -> Column:
    """Struct of the counts that the document limits read; null counts as a text without words.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines
    with a word that equal an earlier line) and ``n_repeat_words``.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return bind(_words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(w).alias("n_repeat_words"),
    ))


def clean_lines(text: Column, min_words: int = 3) -> Column:
    """The text without its bad lines.

    A line fails when it is short and has a boilerplate phrase, when such phrases make up much
    of it, when it shows navigation, or when it has fewer than ``min_words`` words and does not
    close a sentence.  Blank lines stay, as paragraph breaks.
    """
    def shows(any_of, where):  # a plain search of the whole text spares most texts the patterns
        return reduce(Column.__or__, [where.contains(x) for x in any_of])

    def boilerplate(line):
        lower, size = F.lower(line), F.char_length(line)
        rest = F.char_length(F.regexp_replace(lower, f"{TEMPLATES}|{PHRASES}", ""))
        return F.when(size < SHORT_LINE, lower.rlike(PHRASES)).otherwise(100 * (size - rest) >= PHRASE_PERCENT * size)

    def good(line, phrases, bars):
        short = (F.char_length(line) < SHORT_LINE) & (
            line.rlike(MENU_ENTRY) | ~line.rlike(rf"(\S+\s+){{{min_words - 1}}}\S") & ~line.rlike(CLOSED))
        bad = short | (phrases & shows(BOILERPLATE, F.lower(line)) & boilerplate(line)) | (bars & line.rlike(MENU_BAR))
        return ~line.rlike(r"\S") | ~bad

    whole = F.coalesce(text, F.lit(""))
    seen = F.struct(shows(BOILERPLATE, F.lower(whole)).alias("phrases"), shows(BARS, whole).alias("bars"))
    return bind(seen, lambda s: F.array_join(F.filter(F.split(whole, "\n", -1), lambda x: good(x, s["phrases"], s["bars"])), "\n"))


def judge_documents(docs: DataFrame, text_col: str = "text", min_words: int = 50, max_repeat_percent: int = 50,
                    max_lost_percent: int = 50, max_symbols_per_100_words: int = 50) -> DataFrame:
    """Clean every document line by line, then judge it.

    Adds the counts of ``base_statistics``, ``clean_text``, ``base_failed`` (fewer than
    ``min_words`` words, or too many of them in repeated windows) and ``kept``: the document
    passes the base limits, lost at most ``max_lost_percent`` of its characters with its bad
    lines, and is not strewn with symbols.  Columns of ``docs`` with these names are replaced.

    A null or empty text has no words, so it fails.  Repeated rows are judged alike.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    docs = docs.drop(*counts, "clean_text", "base_failed", "kept", "_s")
    size = F.char_length(F.coalesce(F.col(text_col), F.lit("")))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    whole = 100 * (size - F.char_length("clean_text")) <= max_lost_percent * size
    plain = 100 * F.col("n_symbols") <= max_symbols_per_100_words * F.col("n_words")
    return (
        docs.withColumn("_s", base_statistics(F.col(text_col))).withColumns({c: F.col("_s")[c] for c in counts}).drop("_s")
        .withColumn("clean_text", clean_lines(F.col(text_col)))
        .withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & whole & plain)
    )


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """The counts and the verdict for every document."""
    return judge_documents(read_corpus(spark, base, "documents", "doc_id", "text")).drop("text", "clean_text")
