"""Encoding with merge-type piece vocabularies, and decoding.

A text starts as single characters.  An agenda holds every pair of neighbouring symbols whose
joined text is a piece, best score first and leftmost among equals; taking the best pair off,
joining it and entering its new neighbours, until the agenda is empty, gives the pieces.  Text is
parted where no piece of the vocabulary reaches across, before blanks and beside punctuation, so
each part is encoded alone, and once in a task.
After every Arrow batch the parts that were new in it are compared with the ids that the
sentencepiece library gives them; a difference ends the job instead of going on with wrong ids.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.columns import read_corpus

#: Words whose ids a task remembers; the memory is emptied when it is full.
REMEMBERED_WORDS = 500_000
#: Longer words are encoded anew each time.
REMEMBERED_CHARS = 64
_BLANK = "▁"  # stands for a blank inside pieces
_LETTER = re.compile(r"[^\W\d_²³¹¼½¾\u2070-\u218b]")  # without raised digits, fractions and number forms


def _one_mark_per_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("kestrel-mark-each-byte", _one_mark_per_byte)


class _WordMemory(dict):
    """The ids of words met so far; a word that is not there is encoded when asked for."""

    def __init__(self, encode: Callable[[str], tuple[int, ...]]):
        self.encode = encode
        self.new: list[tuple[str, tuple[int, ...]]] = []  # what was encoded since the last check

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.encode(word)
        self.new.append((word, ids))
        if len(word) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class PieceTokenizer:
    """Encodes and decodes with a serialised model whose pieces were made by merges.

    The model falls back to bytes for characters it lacks, and has no pieces that users defined.
    """

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        count = range(self.library.vocab_size())
        piece, is_byte = self.library.id_to_piece, self.library.is_byte
        reserved = [self.library.is_control(i) or self.library.is_unknown(i) for i in count]
        self.ids = {piece(i): i for i in count if not reserved[i] and not is_byte(i)}
        self.costs = {p: -self.library.get_score(i) for p, i in self.ids.items()}
        self.byte_ids = {int(piece(i)[1:-1], 16): i for i in count if is_byte(i)}
        self.surfaces = [
            b"" if self.library.is_control(i) else " ⁇ ".encode() if reserved[i]
            else bytes([int(piece(i)[1:-1], 16)]) if is_byte(i) else piece(i).replace(_BLANK, " ").encode() for i in count]
        self.kept_blanks = {self.library.unk_id(), self.byte_ids.get(32)}
        self.end = self.library.eos_id()
        pairs = {p[k : k + 2] for p in self.ids for k in range(len(p) - 1)}
        marks = [c for c in map(chr, range(128)) if not c.isalpha()]
        behind = {pair[1] for pair in pairs if _LETTER.match(pair[0])}  # what pieces have behind letters
        ahead = {pair[0] for pair in pairs if _LETTER.match(pair[1])}
        some = lambda chars: "[" + "".join(map(re.escape, chars)) + "]"
        ending, opening = some([_BLANK, *(c for c in marks if c not in behind)]), some([_BLANK, *(c for c in marks if c not in ahead)])
        if any(pair[1] == _BLANK != pair[0] for pair in pairs):
            self.words = re.compile("(?s).+")
        else:  # a run of letters, a run of marks, or all up to the next blank
            letter = _LETTER.pattern
            self.words = re.compile(
                rf"{_BLANK}*{letter}++(?={ending}|\Z)|{_BLANK}*{some(marks)}++(?:(?={_BLANK}|\Z)|(?<={opening})(?={letter}))"
                rf"|{_BLANK}*[^{_BLANK}]+|{_BLANK}+")
        inside = set("".join(pairs))
        self.fence = next(c for c in map(chr, range(1, 32)) if c not in inside)  # joins with nothing
        self.known = _WordMemory(self.merged)

    def merged(self, word: str) -> tuple[int, ...]:
        """The ids of one word by joining its best pairs."""
        symbols, costs = list(word), self.costs
        before, behind = list(range(-1, len(symbols) - 1)), [*range(1, len(symbols)), -1]
        agenda = []  # cost, left symbol, right symbol, length of both
        for at, pair in enumerate(map(str.__add__, symbols, symbols[1:])):
            if pair in costs:
                agenda.append((costs[pair], at, at + 1, 2))
        heapify(agenda)
        while agenda:
            _, left, right, size = heappop(agenda)
            joined = symbols[left] + symbols[right]
            if len(joined) != size or not symbols[left] or not symbols[right]:
                continue  # one of the two was joined to another symbol meanwhile
            symbols[left], symbols[right] = joined, ""
            following, leading = behind[right], before[left]
            behind[left] = following
            if following >= 0:
                before[following] = left
                pair = joined + symbols[following]
                if pair in costs:
                    heappush(agenda, (costs[pair], left, following, len(pair)))
            if leading >= 0:
                pair = symbols[leading] + joined
                if pair in costs:
                    heappush(agenda, (costs[pair], leading, left, len(pair)))
        ids: list[int] = []
        for symbol in filter(None, symbols):
            if symbol in self.ids:
                ids.append(self.ids[symbol])
            else:
                ids += [self.byte_ids[b] for b in symbol.encode("utf-8")]
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        """The ids of a text, the end id last."""
        words = self.words.findall(self.library.normalize(text))
        return [*chain.from_iterable(map(self.known.__getitem__, words)), self.end]

    def check_new_words(self) -> None:
        """Compare the words encoded since the last call with the library, all at once."""
        words, self.known.new = self.known.new, []
        skip = len(self.library.encode(self.fence))
        expected = self.library.encode([self.fence + w.replace(_BLANK, " ") for w, _ in words], num_threads=1)
        for (word, ids), other in zip(words, expected, strict=True):
            if list(ids) != other[skip:]:
                raise ValueError(f"ids differ from the library's for {word[:100]!r}")

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the blank that encoding puts in front."""
        text = b"".join(map(self.surfaces.__getitem__, ids)).decode("utf-8", "kestrel-mark-each-byte")
        first = next((i for i in ids if self.surfaces[i]), None)
        return text[1:] if text.startswith(" ") and first not in self.kept_blanks else text


@lru_cache(maxsize=2)
def _tokenizer(model: bytes) -> PieceTokenizer:
    """Built once in each Python worker, so later tasks find its memory filled."""
    return PieceTokenizer(model)


def _tokenized(batches: Iterator[pa.RecordBatch], model, at: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    tokenizer = _tokenizer(model.value)
    for whole in batches:
        for begin in range(0, whole.num_rows, 256):
            batch = whole.slice(begin, 256)
            ids = [tokenizer.encode(x.as_py() or "") for x in batch.column(at)]
            tokenizer.check_new_words()
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = np.concatenate([np.array(x, np.int32) for x in ids])
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
            decoded = pa.array([tokenizer.decode(x) for x in ids], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, decoded], names=names)


def tokenize(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """Adds ``piece_ids`` (an end id last, none in front) and ``decoded_text`` to every row;
    columns of ``docs`` with these names are replaced.

    The driver reads ``model_file`` and sends it to the tasks, so executors need no copy.  A null
    or empty text has the end id alone and decodes to the empty text.
    """
    docs = docs.drop("piece_ids", "decoded_text")
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = T.StructType([
        *docs.schema.fields, T.StructField("piece_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded_text", T.StringType())])
    return docs.mapInArrow(partial(_tokenized, model=model, at=docs.columns.index(text_col), names=schema.names), schema)


def default_model() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_report(spark: SparkSession, base: str) -> DataFrame:
    """Number of ids of every document, and SHA-256 of the ids and of the decoded text."""
    out = tokenize(read_corpus(spark, base, "documents", "doc_id", "text"), default_model())
    ids = F.array_join(F.col("piece_ids").cast("array<string>"), " ")
    return out.select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"))
