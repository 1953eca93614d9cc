"""Toxicity by a chain of linear classifiers.

The categories are predicted one after the other.  Each classifier reads the words of a text
and the probabilities of the categories before it.  In training these probabilities come from
models that did not see the document (out of fold), so that a later link learns how far an
earlier one can be trusted.

Models are fitted on a bounded sample of the labelled documents; the whole corpus is then
scored in one map-only pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.columns import keeping_columns, read_corpus, stored
from kestrel.llm.hashing import BY_LETTERS, word_hashes
from kestrel.llm.linear import SparseRows, fit_ftrl, scores, softmax

#: Labelled documents that a model is fitted on, at most.
MAX_TRAINING_ROWS = 12_000
#: Hashed words that can have a weight.
WIDTH = 1 << 20
FOLDS = 3
#: Words in fewer training documents get no weight.
MIN_DOCS = 4


def word_presence(texts: pa.Array) -> SparseRows:
    """Which hashed words each text has."""
    words, ends = word_hashes(texts, BY_LETTERS)
    row = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(ends))
    cells = np.unique(row * WIDTH + (words & np.uint64(WIDTH - 1)).astype(np.int64))
    ends = np.searchsorted(cells, np.arange(len(texts) + 1) * WIDTH)
    return SparseRows(ends, (cells % WIDTH).astype(np.int64), np.ones(len(cells), np.float32))


def _frequent(rows: SparseRows) -> SparseRows:
    keep = np.bincount(rows.columns, minlength=WIDTH)[rows.columns] >= MIN_DOCS
    return SparseRows(np.r_[0, np.cumsum(keep)][rows.ends], rows.columns[keep], rows.values[keep])


def fit_chain(words: SparseRows, labels: np.ndarray, folds: int = FOLDS) -> list[np.ndarray]:
    """One weight table for each column of ``labels`` (0 or 1), in the chain's order.
    ``words`` is the ``word_presence`` of the labelled texts."""
    words, chain = _frequent(words), []
    before = np.zeros((len(words), 0))
    fold = np.random.default_rng(11).permutation(len(words)) % folds
    for k in range(labels.shape[1]):
        rows, width, y = words.with_columns(WIDTH, before), WIDTH + k, labels[:, k]
        chain.append(fit_ftrl(rows, y, width, 2))
        if k + 1 < labels.shape[1]:
            unseen = np.zeros(len(words))
            for f in range(folds):
                inside, outside = np.flatnonzero(fold != f), np.flatnonzero(fold == f)
                w = fit_ftrl(rows.take(inside), y[inside], width, 2)
                unseen[outside] = softmax(scores(rows.take(outside), w))[:, 1]
            before = np.c_[before, unseen]
    return chain


def chain_probabilities(texts: pa.Array, chain: Sequence[np.ndarray]) -> np.ndarray:
    """Probability of each category for each text, earlier ones feeding the later."""
    words, found = word_presence(texts), np.zeros((len(texts), 0))
    for w in chain:
        found = np.c_[found, softmax(scores(words.with_columns(WIDTH, found), w))[:, 1]]
    return found


def _word_columns(batches: Iterator[pa.RecordBatch], at: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Each row with the hashed words of its text in place of the text."""
    for batch in batches:
        words = word_presence(batch.column(at))
        lists = pa.ListArray.from_arrays(pa.array(words.ends, pa.int32()), pa.array(words.columns, pa.int32()))
        yield pa.RecordBatch.from_arrays([lists if k == at else c for k, c in enumerate(batch.columns)], names=names)


def _scored(batches: Iterator[pa.RecordBatch], model, at: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    places, tables, width = model.value
    chain = []
    for place, table, size in zip(places, tables, width, strict=True):
        w = np.zeros((size, 2))
        w[place] = table
        chain.append(w)
    for whole in batches:
        for begin in range(0, whole.num_rows, 512):
            batch = whole.slice(begin, 512)
            p = chain_probabilities(batch.column(at), chain)
            yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(p[:, k]) for k in range(p.shape[1])]], names=names)


def score_toxicity(docs: DataFrame, labelled: DataFrame, categories: Sequence[str], text_col: str = "text",
                   max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Adds ``p_<category>`` to every row of ``docs``.

    ``labelled`` has ``text_col`` and one column of 0 or 1 for each category; rows with a null
    in any of these are not learnt from.  At most about ``max_training_rows`` of them are used,
    picked by a hash, so reruns pick the same; copies then count once.  Without usable rows every
    probability is null: nothing is known about any text.  A null or empty text gets what a text without known words gets.
    """
    names = [f"p_{c}" for c in categories]
    docs = docs.drop(*names)
    rows = labelled.select(text_col, *[F.col(c).cast("int").alias(c) for c in categories]).dropna()
    key = F.xxhash64(*rows.columns)
    n, different = rows.agg(F.count("*"), F.count_distinct(key)).first()
    if n > max_training_rows:
        share = min(max_training_rows / different, 1)
        rows = rows.where(F.pmod(key, F.lit(1 << 30)) < int(share * (1 << 30))).distinct()
    schema = T.StructType([T.StructField("words", T.ArrayType(T.IntegerType())), *rows.schema.fields[1:]])
    sample = rows.mapInArrow(partial(_word_columns, at=0, names=schema.names), schema).toArrow().combine_chunks()
    if not len(sample):
        return docs.withColumns({n: F.lit(None).cast("double") for n in names})
    y = np.stack([sample.column(c).to_numpy() for c in categories], axis=1).astype(np.int64)
    words = sample.column("words").combine_chunks()
    columns = words.flatten().to_numpy().astype(np.int64)
    chain = fit_chain(SparseRows(words.offsets.to_numpy().astype(np.int64) - words.offsets[0].as_py(), columns, np.ones(len(columns), np.float32)), y)
    places = [np.flatnonzero(w.any(axis=1)) for w in chain]
    model = docs.sparkSession.sparkContext.broadcast(
        (places, [w[p] for w, p in zip(chain, places, strict=True)], [len(w) for w in chain]))
    schema = T.StructType([*docs.schema.fields, *[T.StructField(n, T.DoubleType()) for n in names]])
    return docs.mapInArrow(partial(_scored, model=model, at=docs.columns.index(text_col), names=schema.names), schema)


def labelled_documents(spark: SparkSession, base: str, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Texts with the two judgements the label table has: poor quality, then toxicity.

    With more labelled documents than ``max_rows``, about so many of them, picked by a hash of
    their ids.  The pick is made in the label table, so it can go to wherever the texts are.
    """
    labels = read_corpus(spark, base, "labels", "doc_id", "quality", "toxic").dropna()
    share = min(max_rows / max(labels.count(), 1), 1)
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    picked = picked.select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")
    docs = read_corpus(spark, base, "documents", "doc_id", "text")
    return stored(docs.join(F.broadcast(picked), "doc_id").select("text", "poor", "toxic"), "labelled-texts")


def drop_toxic(docs: DataFrame, labelled: DataFrame, categories: Sequence[str] = ("poor", "toxic"),
               threshold: float = 0.5) -> DataFrame:
    """The documents whose last category stays below ``threshold``, with their own columns.

    If ``labelled`` has no usable rows there is nothing to judge by, and every document stays.
    """
    p = F.col(f"p_{categories[-1]}")
    return keeping_columns(
        docs, [f"p_{c}" for c in categories], lambda d: score_toxicity(d, labelled, categories).where(p.isNull() | (p < threshold)))


def toxicity_report(spark: SparkSession, base: str) -> DataFrame:
    """The chain's probabilities and the verdict for every document, null without usable labels."""
    docs = read_corpus(spark, base, "documents", "doc_id", "text")
    scored = score_toxicity(docs, labelled_documents(spark, base), ("poor", "toxic"))
    return scored.select("doc_id", "p_poor", "p_toxic", (F.col("p_toxic") >= 0.5).alias("toxic"))
