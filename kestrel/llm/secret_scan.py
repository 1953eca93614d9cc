"""Scan for credentials, with a random forest that removes false alarms.

Long unbroken strings are candidates.  The forest judges each by its length, how usual its
character transitions are in the corpus, how much of it dictionary words cover, its digits and
kinds of letters, whether it is part of a path, and the words before it.  Transitions and
dictionary are counted over the whole corpus; the forest learns from labelled findings.  Labels
come from reviewers or, where there are none, from evidence that the forest does not see.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.columns import read_corpus, stored
from kestrel.session import work_path

# A name and the value behind its "=" are two candidates; "=" at the end of a value is padding.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?:={1,2}(?![A-Za-z0-9+/_=-]|[\"'][A-Za-z0-9+/_-]))?")
# Keys of cloud, repository, payment and chat services, and signed web tokens.
KNOWN_KEY = re.compile(
    r"(?:AKIA|ASIA)[A-Z0-9]{16}$|gh[pousr]_[A-Za-z0-9]{36}|github_pat_\w{22}|glpat-[\w-]{20}|AIza[\w-]{35}$|xox[abeoprs]-[\w-]{10}"
    r"|(?:sk|rk)_(?:live|test)_\w{16}|sk-[\w-]{20}|npm_[A-Za-z0-9]{36}|hf_[A-Za-z0-9]{30}|eyJ[\w-]{13}")
# A private key from its first line to its last, or as far as its lines go if the last is missing.
KEY_BLOCK = re.compile(
    r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----(?:(?:(?!-----BEGIN ).)*?-----END |(?:(?:\s|\\[nr])*[A-Za-z0-9+/=]{16,})*)", re.DOTALL)
LETTERS = re.compile(r"[a-z]{3,}")
ASSIGNED = re.compile(r"(?:[=:]|=>)[\"']?\s*(?:(?:bearer|basic)\s+)?[\"']?$", re.IGNORECASE)
# Names that credentials are assigned to.
CREDENTIAL_WORDS = ("token", "secret", "password", "passwd", "apikey", "api_key", "access_key", "private_key", "auth", "credential")
#: Most frequent words of the corpus that serve as its dictionary.
DICTIONARY_WORDS = 20_000
#: Labelled findings that the forest is fitted on, at most.
MAX_TRAINING_ROWS = 50_000
FEATURES = ["length", "transitions", "dictionary", "digits", "letter_kinds", "in_path", "credential_word"]
#: What unreviewed findings are labelled by.
EVIDENCE = ["assigned", "quoted", "known_key", "placeholder"]
# Words that stand where a credential is to be filled in.
PLACEHOLDER = re.compile(r"your|example|sample|placeholder|change_?me|replace|insert|dummy|goes_?here|todo|(.)\1{5}", re.IGNORECASE)
FINDING = "doc_id long, begin long, candidate string, before string, after string, in_key_block boolean"


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of character pairs (as two-letter keys) and of words, for one partition."""
    pairs, words = np.zeros(1 << 14, np.int64), Counter()
    for batch in batches:
        for text in batch.column(0):
            text = text.as_py() or ""
            b = np.frombuffer(text.encode("utf-8", "replace"), np.uint8).astype(np.uint16) & 127
            if len(b) > 1:
                pairs += np.bincount(b[:-1] * np.uint16(128) + b[1:], minlength=1 << 14)
            words.update(w for w in text.lower().split() if 3 <= len(w) <= 12)
        if len(words) > 500_000:  # rare words leave early and come back as often as they are seen
            yield _counted(words.items())
            words = Counter()
    yield _counted([*((f"#{i}", int(n)) for i, n in enumerate(pairs) if n), *words.items()])


def _counted(rows) -> pa.RecordBatch:
    keys, counts = zip(*rows, strict=True) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(counts, pa.int64())], names=["item", "n"])


def _found(text: str) -> Iterator[tuple[int, str, str, str, bool]]:
    """Begin, text and surroundings of each candidate, and whether it is part of a private key."""
    blocks = [m.span() for m in KEY_BLOCK.finditer(text)] if "PRIVATE KEY" in text else []
    at = 0
    for m in CANDIDATE.finditer(text):
        while at < len(blocks) and blocks[at][1] <= m.start():
            at += 1
        inside = at < len(blocks) and blocks[at][0] <= m.start()
        yield m.start(), m[0], text[max(0, m.start() - 40) : m.start()], text[m.end() : m.end() + 1], inside


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(i, *found) for i, text in zip(*[c.to_pylist() for c in batch.columns], strict=True) if text for found in _found(text)]
        columns = list(zip(*rows, strict=True)) or [[]] * 6
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.bool_())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["doc_id", "begin", "candidate", "before", "after", "in_key_block"])


def covered_letters(run: str, dictionary: set[str]) -> int:
    """How many letters of a run dictionary words cover at most, side by side.  Words of three
    letters count only as a whole run, as they turn up in random letters, too."""
    if run in dictionary:
        return len(run)
    best = [0] * (len(run) + 1)
    for end in range(1, len(run) + 1):
        best[end] = max(best[end - 1], *(best[end - k] + k for k in range(4, min(12, end) + 1) if run[end - k : end] in dictionary), 0)
    return best[-1]


def features(candidate: str, before: str, after: str, in_key_block: bool, usual: np.ndarray, dictionary: set[str]) -> list[float]:
    """The values of ``FEATURES`` and ``EVIDENCE`` for one finding."""
    b = np.frombuffer(candidate.encode(), np.uint8)
    words = sum(covered_letters(run, dictionary) for run in LETTERS.findall(candidate.lower()))
    near = before.lower()
    kinds = any(c.islower() for c in candidate) + any(c.isupper() for c in candidate) + any(c.isdigit() for c in candidate)
    return [
        float(len(candidate)), float(usual[b[:-1].astype(int) * 128 + b[1:]].mean()), words / len(candidate),
        sum(c.isdigit() for c in candidate) / len(candidate), float(kinds), float("/" in candidate or before.endswith((".", ":", "?"))),
        float(any(w in near for w in CREDENTIAL_WORDS)), float(not candidate.startswith("//") and bool(ASSIGNED.search(before))),
        float(after in ("'", '"') and after != ""), float(in_key_block or bool(KNOWN_KEY.match(candidate))),
        float(bool(PLACEHOLDER.search(candidate))),
    ]


def _described(batches: Iterator[pa.RecordBatch], knowledge) -> Iterator[pa.RecordBatch]:
    usual, dictionary = knowledge.value
    for batch in batches:
        values = [features(*x, usual, dictionary) for x in zip(*[batch.column(c).to_pylist() for c in ("candidate", "before", "after", "in_key_block")], strict=True)]
        columns = np.array(values, np.float64).reshape(-1, len(FEATURES) + len(EVIDENCE)).T
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns)], names=[*batch.schema.names, *FEATURES, *EVIDENCE])


def _most_frequent(counted: DataFrame, k: int) -> DataFrame:
    """The ``k`` items with the largest ``n``.  A few hundred classes of counts tell first where
    the cut lies, so that tasks do not each send ``k`` items to the driver."""
    counted = counted.withColumn("class", F.floor(F.log2("n") * 8))
    least, seen = 0, 0
    for r in sorted(counted.groupBy("class").count().collect(), reverse=True):
        least, seen = r["class"], seen + r["count"]
        if seen >= k:
            break
    return counted.where(F.col("class") >= least).orderBy(F.desc("n"), "item").limit(k)


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every candidate string with its place, its surroundings and its features.

    Null and empty texts have no candidates; repeated rows repeat theirs.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    counted = stored(texts.select("text").mapInArrow(_statistics, "item string, n long").groupBy("item").agg(F.sum("n").alias("n")), "text-statistics")
    pairs = {int(r["item"][1:]): r["n"] for r in counted.where("item rlike '^#[0-9]+$'").collect()}  # 16,384 at most
    words = {r["item"] for r in _most_frequent(counted.where("item rlike '^[a-z]{3,12}$'"), DICTIONARY_WORDS).collect()}
    total = sum(pairs.values()) + (1 << 14)
    usual = np.array([math.log((pairs.get(i, 0) + 1) / total) for i in range(1 << 14)])
    knowledge = docs.sparkSession.sparkContext.broadcast((usual, words))
    return stored(texts.mapInArrow(_candidates, FINDING).mapInArrow(
        partial(_described, knowledge=knowledge), FINDING + "".join(f", {f} double" for f in FEATURES + EVIDENCE)), "candidates")


def label_by_assignment(findings: DataFrame) -> DataFrame:
    """Labels for findings nobody has reviewed.

    Secrets are keys of a known form, parts of private keys, and what is assigned to a
    credential's name, unless it says itself that it is a placeholder: any quoted value, and
    bare ones unless words make up half of them, as in code and prose.  Everything else counts
    as a false alarm.
    """
    named = (F.col("credential_word") == 1) & (F.col("assigned") == 1) & (F.col("placeholder") == 0)
    value = (F.col("quoted") == 1) | (F.col("dictionary") < 0.5)
    return findings.withColumn("label", ((F.col("known_key") == 1) | (named & value)).cast("double"))


def judge_candidates(findings: DataFrame, labelled: DataFrame, trees: int = 20, depth: int = 5) -> DataFrame:
    """Adds ``p_secret`` to findings, learnt from ``labelled`` (the features and ``label``, 0 or
    1).  If all labels agree, that is the answer for all; without labels nothing is removed."""
    known = labelled.select(*FEATURES, "label").dropna()
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        return findings.withColumn("p_secret", F.lit(float(next(iter(counts), 1.0))))
    share = min(1.0, MAX_TRAINING_ROWS / sum(counts.values()))
    rows = known.where(F.pmod(F.xxhash64(*FEATURES), F.lit(1 << 20)) <= int(share * (1 << 20)))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    forest = RandomForestClassifier(featuresCol="_features", labelCol="label", numTrees=trees, maxDepth=depth, seed=5)
    # read back, the model no longer carries its training summary, which holds on to the session
    # and cannot be sent to tasks once that has observed a query
    path = work_path(findings.sparkSession, "secret-forest")
    forest.fit(vectors.transform(rows)).save(path)
    judged = RandomForestClassificationModel.load(path).transform(vectors.transform(findings))
    return judged.withColumn("p_secret", vector_to_array("probability")[1]).select(*findings.columns, "p_secret")


def secret_report(spark: SparkSession, base: str) -> DataFrame:
    """Every candidate in the documents, by a digest of its text, with the forest's verdict."""
    found = label_by_assignment(find_candidates(read_corpus(spark, base, "documents", "doc_id", "text")))
    return judge_candidates(found, found).select(
        "doc_id", "begin", F.char_length("candidate").cast("long").alias("length"), F.sha2("candidate", 256).alias("candidate_sha256"),
        "p_secret", (F.col("p_secret") >= 0.5).alias("secret"))
