"""Language identification from characters.

Texts become TF-IDF vectors of hashed character 1- to 3-grams.  A multinomial logistic
regression, trained by follow-the-regularised-leader with an elastic net, scores the languages,
and a temperature fitted on documents it did not learn from turns scores into probabilities.
Document frequencies are counted over all learnable documents; the weights are fitted on a
bounded sample of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.columns import read_corpus
from kestrel.llm.linear import SparseRows, calibrated_temperature, fit_ftrl, scores, softmax

#: Hashed character n-grams; a text is one dense row of this many counts while it is scored.
WIDTH = 1 << 13
#: Documents that the weights are fitted on, besides those that rare languages add.
MAX_TRAINING_ROWS = 4_000
#: Documents of each language that the weights are fitted on at least, if it has as many.
MIN_LANGUAGE_ROWS = 50
#: Characters that are counted at once; longer texts are added up piece by piece.
PIECE_CHARS = 1 << 19


def ngram_counts(text: str | None) -> np.ndarray:
    """Counts of the hashed 1-, 2- and 3-grams of a text, letters in lower case."""
    total, text = np.zeros(WIDTH, np.float32), text or ""
    for at in range(0, len(text), PIECE_CHARS):  # pieces overlap by the two characters a 3-gram looks back
        piece = text[max(at - 2, 0) : at + PIECE_CHARS].lower()
        c = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        skip = min(at, 2)
        two = c[1:] * np.uint32(0x9E3779B1) + c[:-1]
        three = two[1:] * np.uint32(0x85EBCA6B) + c[:-2]
        for k, grams in enumerate((c, two, three)):
            h = (grams[max(skip - k, 0) :] + np.uint32(k)) * np.uint32(0xC2B2AE35)
            total += np.bincount(h >> np.uint32(19), minlength=WIDTH)
    return total


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen, n = np.zeros(WIDTH, np.int64), 0
    for batch in batches:
        for text in batch.column(0):
            seen += ngram_counts(text.as_py()) > 0
            n += 1
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, WIDTH)), pa.array(np.r_[n, seen])], names=["gram", "n"])


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = np.log1p(counts) * idf
    return x / np.maximum(np.sqrt((x * x).sum(axis=-1, keepdims=True)), 1e-9)


def fit_languages(texts: list[str], target: np.ndarray, classes: int, idf: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights, and the temperature that fits every fifth text of a language; these are kept aside."""
    x = [_weighted(ngram_counts(t), idf) for t in texts]
    columns = [np.flatnonzero(r) for r in x]
    rows = SparseRows(np.cumsum([0, *map(len, columns)]), np.concatenate(columns), np.concatenate([r[c] for r, c in zip(x, columns, strict=True)]))
    order = np.argsort(target, kind="stable")
    aside = np.zeros(len(texts), bool)
    aside[order] = (np.arange(len(texts)) - np.searchsorted(target[order], target[order])) % 5 == 4
    w = fit_ftrl(rows.take(np.flatnonzero(~aside)), target[~aside], WIDTH, classes, l1=0.05, l2=0.01, epochs=3)
    held = np.flatnonzero(aside)
    return w, calibrated_temperature(scores(rows.take(held), w), target[held]) if len(held) else 1.0


def _predicted(batches: Iterator[pa.RecordBatch], model, at: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    languages, w, idf, temperature = model.value
    for whole in batches:
        for begin in range(0, whole.num_rows, 128):
            batch = whole.slice(begin, 128)
            texts = batch.column(at).to_pylist()
            p = softmax((_weighted(np.stack([ngram_counts(t) for t in texts]), idf) @ w[:-1] + w[-1]) / temperature)
            best = p.argmax(axis=1)
            letters = [bool(t) and any(map(str.isalpha, t)) for t in texts]
            yield pa.RecordBatch.from_arrays([
                *batch.columns, pa.array([languages[b] if ok else "und" for b, ok in zip(best, letters, strict=True)], pa.string()),
                pa.array(np.where(letters, p.max(axis=1), 0.0).astype(np.float64))], names=names)


def identify_languages(docs: DataFrame, labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (its calibrated probability) to every row of ``docs``.

    Learns from the text and language of ``labelled`` alone; rows with a null in either are
    left out.  Every language in ``labelled`` can be predicted.  About ``max_training_rows``
    distinct texts, picked by their hash, fit the weights; a language with few among them adds
    texts up to ``MIN_LANGUAGE_ROWS``.
    A null text, or one without any letter, is ``und`` with score 0, as is every text if there
    is nothing to learn from.
    """
    docs = docs.drop("lang_pred", "score")
    known = labelled.select(text_col, lang_col).dropna()
    counted = known.select(text_col).mapInArrow(_document_frequencies, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    df = {r["gram"]: r["n"] for r in counted.collect()}  # one row for each hashed n-gram
    n = df.get(-1, 0)
    if not n:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    idf = np.log((1 + n) / (1 + np.array([df[i] for i in range(WIDTH)]))).astype(np.float32) + 1
    texts = known.select(F.col(lang_col).alias("_lang"), F.xxhash64(text_col).alias("h")).distinct().groupBy("_lang").count()
    sizes = {r["_lang"]: r["count"] for r in texts.collect()}  # one row for each language
    share = max_training_rows / sum(sizes.values())
    limits = [(lang, math.ceil(min(max(share, MIN_LANGUAGE_ROWS / size), 1) * (1 << 30))) for lang, size in sizes.items()]
    limits = F.broadcast(docs.sparkSession.createDataFrame(limits, "_lang string, _limit long"))
    picked = known.join(limits, F.col(lang_col) == F.col("_lang")).where(F.pmod(F.xxhash64(text_col), F.lit(1 << 30)) < F.col("_limit"))
    rows = picked.select(text_col, lang_col).distinct().toArrow()
    languages = sorted(sizes)
    target = np.array([languages.index(x) for x in rows.column(lang_col).to_pylist()])
    w, temperature = fit_languages(rows.column(text_col).to_pylist(), target, len(languages), idf)
    model = docs.sparkSession.sparkContext.broadcast((languages, w.astype(np.float32), idf, temperature))
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(partial(_predicted, model=model, at=docs.columns.index(text_col), names=schema.names), schema)


def language_report(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document; a fifth of the ids is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    learnable = read_corpus(spark, base, "documents", "doc_id", "text", "lang").where(~held_out)
    docs = read_corpus(spark, base, "documents", "doc_id", "text")
    return identify_languages(docs, learnable).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
