"""Exact byte-pair encoding in one pass over each word, and decoding.

A merge-by-merge encoder rescans a word after every merge.  Here every prefix of the word gets
its last token directly: an automaton names all tokens that end there, longest first, and the
first one that is compatible with the last token of the prefix before it is the right one, for
byte-pair encodings have exactly one such token.  Following the tokens back from the end gives
the ids.  The cost grows with the length of a word, however long it is.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.columns import read_corpus

#: Words whose encoding a task remembers; the memory is emptied when it is full.
REMEMBERED_WORDS = 300_000
#: Longer words are encoded anew each time.
REMEMBERED_CHARS = 64
#: Pairs of tokens whose compatibility a task remembers; the least used ones make room.
REMEMBERED_PAIRS = 1 << 18
_END = "\x00"  # closes a word; byte characters never use it


def _byte_characters() -> list[str]:
    """The character that stands for each byte in a vocabulary: itself if it is visible in
    Latin-1, else the next free one from 256 on."""
    seen, spare = [], 256
    for b in range(256):
        visible = 33 <= b <= 126 or 161 <= b <= 255 and b != 173
        seen.append(chr(b) if visible else chr(spare))
        spare += not visible
    return seen


class _WordMemory(dict):
    """The ids of words met so far; a word that is not there is encoded when asked for."""

    def __init__(self, encode: Callable[[str], tuple[int, ...]]):
        self.encode = encode

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.encode(word)
        if len(word) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class WordTokenizer:
    """Encodes and decodes with a vocabulary of merges whose words end in a marked token.

    ``definition`` is the text of a ``tokenizer.json``: BPE with an end-of-word suffix, a split
    pattern, and special tokens that are cut out of the raw text.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        closed = lambda t: t[: -len(suffix)] + _END if t.endswith(suffix) else t
        self.names = {i: t for t, i in model["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        ids = {closed(t): i for t, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.bytes = _byte_characters()
        self.ranks, self.parts = {}, {}
        for rank, pair in enumerate(model["merges"]):
            a, b = map(closed, pair if isinstance(pair, list) else pair.split(" "))
            self.ranks[ids[a], ids[b]] = rank
            self.parts.setdefault(ids[a + b], (ids[a], ids[b], rank))
        self.length = {i: len(t) for t, i in ids.items()}
        self.endings = ahocorasick.Automaton()
        for token, i in ids.items():
            self.endings.add_word(token, i)
        self.endings.make_automaton()
        self.edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self.known = _WordMemory(self.encode_word)
        self.apart = lru_cache(REMEMBERED_PAIRS)(self.compatible)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The pieces at one edge of a token while it is being merged, smallest first, each
        with the rank of the merge that takes it up."""
        if (token, side) not in self.edges:
            pieces, rank, piece = [(token, float("inf"))], None, token
            while piece in self.parts:
                *halves, rank = self.parts[piece]
                piece = halves[side]
                pieces.append((piece, rank))
            self.edges[token, side] = pieces[::-1]
        return self.edges[token, side]

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their texts are encoded together: no merge
        across the boundary may come before the merges that build them."""
        lefts, rights, i, j = self._edge(left, 1), self._edge(right, 0), 0, 0
        while True:
            (a, a_until), (b, b_until) = lefts[i], rights[j]
            across = self.ranks.get((a, b))
            if across is not None and across < a_until and across <= b_until:
                return False
            if i == len(lefts) - 1 and j == len(rights) - 1:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def encode_word(self, word: str) -> tuple[int, ...]:
        symbols = "".join(self.bytes[b] for b in word.encode("utf-8")) + _END
        last = [-1] * (len(symbols) + 1)  # the last token of each prefix
        for end, token in self.endings.iter(symbols):
            if last[end + 1] < 0:
                begin = end + 1 - self.length[token]
                if not begin or last[begin] >= 0 and self.apart(last[begin], token):
                    last[end + 1] = token
        ids, at = [], len(symbols)
        while at:
            ids.append(last[at])
            at -= self.length[last[at]]
        return tuple(reversed(ids))

    def _encode_plain(self, text: str) -> Iterator[int]:
        if not text.isascii():  # each capital alone, so sigma has one lower-case form
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return chain.from_iterable(map(self.known.__getitem__, self.words.findall(text.lower())))

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; none for null."""
        text = text or ""
        if "<|" not in text or not self.special_pattern:
            return np.fromiter(self._encode_plain(text), np.int32)
        ids, at = [], 0
        for special in self.special_pattern.finditer(text):
            ids += [*self._encode_plain(text[at : special.start()]), self.special[special[0]]]
            at = special.end()
        return np.array([*ids, *self._encode_plain(text[at:])], np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' own texts, a blank between them."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    """Built once in each Python worker, so later tasks find its memory filled."""
    return WordTokenizer(definition)


def _tokenized(batches: Iterator[pa.RecordBatch], definition, at: int, schema_names: list[str]) -> Iterator[pa.RecordBatch]:
    tokenizer = _tokenizer(definition.value)
    for whole in batches:
        for begin in range(0, whole.num_rows, 256):
            batch = whole.slice(begin, 256)
            ids = [tokenizer.encode(x.as_py()) for x in batch.column(at)]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            texts = pa.array([tokenizer.decode(x) for x in ids], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, texts], names=schema_names)


def tokenize(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """Adds ``token_ids`` and ``decoded_text`` to every row; columns of ``docs`` with these
    names are replaced.

    The driver reads ``tokenizer_file`` and sends its text to the tasks, so executors need no
    copy.  A null or empty text, or one of white space, has no ids and decodes to the empty
    text.
    """
    docs = docs.drop("token_ids", "decoded_text")
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = T.StructType([
        *docs.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded_text", T.StringType())])
    run = partial(_tokenized, definition=definition, at=docs.columns.index(text_col), schema_names=schema.names)
    return docs.mapInArrow(run, schema)


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Number of tokens, and SHA-256 of the ids and of the decoded text."""
    out = tokenize(docs.select("doc_id", "text"), tokenizer_file)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return out.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"))


def token_report(spark: SparkSession, base: str) -> DataFrame:
    """Token digests of every document."""
    return token_digests(read_corpus(spark, base, "documents", "doc_id", "text"), default_tokenizer())
