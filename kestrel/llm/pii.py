"""Surrogates for personal data: every detected entity is replaced by an invented one.

A surrogate depends on a secret key and on the entity alone, so the same person, number or
address gets the same surrogate throughout the corpus.  It keeps the entity's type and format:
digits stay digits, letters stay letters of the same case, punctuation stays, a person's name
keeps its gender and script.  First and family names are entities of their own, so short and
long forms of a person's name agree; a name that a title introduces is replaced wherever it
recurs in the same text.  Surrogates are checked over the whole corpus: two entities never
share one, and none equals a real entity; who loses such a collision gets the next candidate.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.columns import read_corpus, stored

# Titles that introduce a name, with the gender they tell.
TITLES = {
    "Mr": "m", "Herr": "m", "Monsieur": "m", "Señor": "m", "господин": "m",
    "Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f", "Madame": "f", "Mme": "f", "Señora": "f", "госпожа": "f",
}
# Invented names are syllables with an ending that tells gender and script.
SYLLABLES = {
    "latin": [c + v for c in "bdfgklmnprstvz" for v in "aeiou"],
    "cyrillic": [c + v for c in "бвгдзклмнпрстф" for v in "аеиоу"],
}
FIRST_NAMES = {
    "m-latin": ["n", "r", "l", "s", "rd", "ck"], "f-latin": ["a", "na", "ra", "la", "ne", "lia"],
    "m-cyrillic": ["н", "р", "л", "й", "м", "слав"], "f-cyrillic": ["на", "ра", "ла", "ня", "лия", "ина"],
}
LAST_NAMES = {"latin": ["ner", "mann", "sen", "ler", "rez", "ck"], "cyrillic": ["енко", "ич", "ник", "ко", "чук", "ец"]}

_DIGITS = r"(?<![\w.])(?:(?P<ip>\d{1,3}(?:\.\d{1,3}){3})|(?P<phone>\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})|(?P<ssn>\d{3}-\d{2}-\d{4})|(?P<number>\d(?:[ -]?\d){12,18}))(?![\w])"
_EMAIL = r"(?P<email>(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+)"
_NAME = rf"(?<!\w)(?P<title>{'|'.join(TITLES)})\.?[ ](?P<name>[A-ZÀ-ÞА-Я]\w+(?:[ ][A-ZÀ-ÞА-Я]\w+)?)"
PATTERNS = [re.compile(_EMAIL), re.compile(_DIGITS), re.compile(_NAME)]
# Every entity has one of these in it, so a text without them needs no closer look.
SIGNS = "|".join([
    "@", r"\p{Nd}\.\p{Nd}{1,3}\.\p{Nd}", r"\+\p{Nd}", r"\(\p{Nd}{3}\)", r"\p{Nd}{3}-\p{Nd}{2,3}-", r"\p{Nd}(?:[ -]?\p{Nd}){12}",
    *[f"{title}[. ]" for title in TITLES]])
CAPITALISED = re.compile(r"(?<!\w)[A-ZÀ-ÞА-Я]\w+")


def _people(text: str) -> list[tuple[int, int, str, str]]:
    """The first and family names that titles introduce, at each of their places in the text.

    Behind a title one name is a family name.  Elsewhere a name that was seen as both is a first
    name only if a family name follows.
    """
    firsts, lasts, titled = {}, {}, {}
    for m in PATTERNS[2].finditer(text):
        first, _, last = m["name"].rpartition(" ")
        script = "cyrillic" if "А" <= last[0] <= "Я" else "latin"
        lasts[last.capitalize()] = script
        titled[m.end() - len(last)] = script
        if first:
            kind = titled[m.start("name")] = f"{TITLES[m['title']]}-{script}"
            firsts.setdefault(first.capitalize(), kind)
            firsts.setdefault((first.capitalize(), last.capitalize()), kind)
    if not lasts:
        return []
    words = [(*m.span(), m[0].capitalize()) for m in CAPITALISED.finditer(text)]
    found = []
    for (begin, end, word), (after, _, follower) in zip(words, [*words[1:], (-1, -1, "")], strict=True):
        full = follower in lasts and text[end:after] == " "
        kind = titled.get(begin) or full and firsts.get((word, follower), firsts.get(word)) or lasts.get(word) or firsts.get(word)
        if kind:
            found.append((begin, end, kind, word))
    return found


def count_mentions(entities: list[tuple[int, int, str, str]]) -> int:
    """Entities in a text, a first name and the family name behind it counted as one."""
    return len(entities) - sum(a[2] in FIRST_NAMES and b[2] in LAST_NAMES and b[0] == a[1] + 1 for a, b in zip(entities, entities[1:]))


def find_entities(text: str | None) -> list[tuple[int, int, str, str]]:
    """Begin, end, kind and canonical value of each entity, in order and without overlaps.
    The canonical value is the same however a number is punctuated or an address capitalised."""
    text = text or ""
    found = _people(text)
    for pattern in PATTERNS[:2]:
        if pattern is PATTERNS[0] and "@" not in text:
            continue
        for m in pattern.finditer(text):
            kind = m.lastgroup
            value = m[kind]
            if kind == "email":
                if not any(c.isalpha() or c.isdigit() for c in value[: value.rfind(".")]):
                    continue  # a blank form field
                canon = value.lower()
            else:
                canon = value if kind == "ip" else re.sub(r"\D", "", value)
            found.append((*m.span(kind), kind, canon))
    found.sort(key=lambda x: (x[0], -x[1]))
    apart, end = [], 0
    for x in found:
        if x[0] >= end:
            apart.append(x)
            end = x[1]
    return apart


def surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """The canonical surrogate number ``attempt`` of an entity."""
    longer = attempt // 3  # once the short ones run out
    stream = hashlib.shake_256(key + f"\0{kind}\0{value}\0{attempt}".encode()).digest(2 * (len(value) + longer) + 8)
    endings = FIRST_NAMES.get(kind) or LAST_NAMES.get(kind)
    if endings:
        syllables = SYLLABLES[kind.rpartition("-")[2]]
        body = "".join(syllables[b % len(syllables)] for b in stream[1 : 3 + longer])
        return (body + endings[stream[0] % len(endings)]).capitalize()
    if kind == "email":
        value = "x" * longer + value
    if kind == "ip":
        return ".".join(str(1 + b % 254) for b in stream[:4])
    keep = value.rfind(".") if kind == "email" else len(value)
    out = []
    for i, c in enumerate(value):
        r = stream[2 * i] * 256 + stream[2 * i + 1]
        if i >= keep or kind == "phone" and len(value) > 10 and i < len(value) - 10:
            out.append(c)  # top-level domains and country codes
        elif c.isdigit():
            out.append(str(r % 9 + 1 if i == 0 else r % 10))
        else:
            out.append(chr(97 + r % 26) if c.isalpha() else c)
    return "".join(out)


def _rendered(mention: str, kind: str, new: str) -> str:
    """The surrogate in the format of a mention: its punctuation and its capitals."""
    if kind in ("phone", "number", "ssn"):
        digits = iter(new)
        return "".join(next(digits) if c.isdigit() else c for c in mention)
    return new.upper() if mention.isupper() and kind not in ("ip",) else new


def _mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(k, kind, value) for k, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
                for kind, value in {x[2:] for x in find_entities(text.as_py())}]
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()), strict=True)], names=["text_key", "kind", "value"])


def _proposed(batches: Iterator[pa.RecordBatch], key: bytes, attempt: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        new = [surrogate(key, k, v, attempt) for k, v in zip(*[c.to_pylist() for c in batch.columns], strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(new, pa.string())], names=["kind", "value", "surrogate"])


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """One ``surrogate`` for each distinct ``kind`` and ``value``; no two are alike, and none is
    itself the value of a real entity."""
    real = stored(entities.select("kind", "value").distinct(), "entities")
    taken, open_, attempt = None, real, 0
    while not open_.isEmpty():
        new = open_.mapInArrow(partial(_proposed, key=key, attempt=attempt), "kind string, value string, surrogate string")
        new = new.join(real.select("kind", F.col("value").alias("surrogate")), ["kind", "surrogate"], "left_anti")
        if taken is not None:
            new = new.join(taken.select("kind", "surrogate"), ["kind", "surrogate"], "left_anti")
        won = new.groupBy("kind", "surrogate").agg(F.min("value").alias("value")).select("kind", "value", "surrogate")
        taken = stored(won if taken is None else taken.union(won), "surrogates")
        open_ = stored(real.join(taken, ["kind", "value"], "left_anti"), "open-entities")
        attempt += 1
    return taken if taken is not None else real.withColumn("surrogate", F.col("value"))


def _replaced(batches: Iterator[pa.RecordBatch], at: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts = [], []
        for text, pairs in zip(batch.column(at), batch.column(batch.num_columns - 1), strict=True):
            text, pairs = text.as_py(), pairs.as_py()
            spans = find_entities(text) if pairs else []
            new = {(p["kind"], p["value"]): p["surrogate"] for p in pairs or []}
            parts, end = [], 0
            for a, b, kind, value in spans:
                parts += [text[end:a], _rendered(text[a:b], kind, new[kind, value])]
                end = b
            texts.append("".join([*parts, text[end:]]) if spans else text)
            counts.append(count_mentions(spans))
        columns = list(batch.columns[:-1])
        columns[at] = pa.array(texts, pa.string())
        yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())], names=names)


def replace_personal_data(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """All rows with the entities in ``text_col`` replaced, and ``n_entities``, the number of
    mentions (a column of ``docs`` with that name is replaced).

    Null and empty texts stay as they are.  Repeated texts are replaced alike.
    """
    docs = docs.drop("n_entities")
    key_col, pairs_col = (f"{name}_{uuid.uuid4().hex}" for name in ("text_key", "pairs"))
    suspected = F.coalesce(F.col(text_col).rlike(SIGNS), F.lit(False))
    keyed = docs.where(suspected).withColumn(key_col, F.xxhash64(text_col))
    found = stored(keyed.select(key_col, text_col).mapInArrow(_mentions, "text_key long, kind string, value string").distinct(), "mentions")
    mapping = assign_surrogates(found, key)
    pairs = found.join(mapping, ["kind", "value"]).groupBy(F.col("text_key").alias(key_col)).agg(
        F.collect_list(F.struct("kind", "value", "surrogate")).alias(pairs_col))
    schema = T.StructType([*docs.schema.fields, T.StructField("n_entities", T.LongType())])
    joined = keyed.join(stored(pairs, "replacements").hint("merge"), key_col, "left").select(*docs.columns, pairs_col)
    replaced = joined.mapInArrow(partial(_replaced, at=docs.columns.index(text_col), names=schema.names), schema)
    return replaced.union(docs.where(~suspected).withColumn("n_entities", F.lit(0).cast("long")))


def surrogate_report(spark: SparkSession, base: str, key: bytes = b"change this key") -> DataFrame:
    """Every document with its personal data replaced.  Keep the key secret in production."""
    return replace_personal_data(read_corpus(spark, base, "documents", "doc_id", "text"), key)
