"""Rewrites documents for fill-in-the-middle training.

A document is cut at two of its word ends, and the part between them moves behind the rest, so
that a model learns to write it from both sides.  Word ends are found by parts: a rolling hash
cuts the text into chunks where its content says so, so copies and shared passages give equal
chunks wherever they stand.  A task remembers how many words a chunk has and whether white space
opens and closes it; these summaries add up to a document's count, tell which chunk holds a cut,
and only that chunk is read word by word.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.columns import read_corpus

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A chunk ends where this many bits of the rolling hash are zero: every 1,024 bytes or so.
CHUNK_BITS = 10
#: Bytes that the rolling hash covers, a power of two.
HASHED_BYTES = 32
#: Bytes of text hashed at once.
PIECE_BYTES = 1 << 20
#: Bytes of chunks a task remembers; the memory is emptied when it is full.
REMEMBERED_BYTES = 64 << 20

_BYTE_VALUES = np.random.default_rng(20240607).integers(0, 1 << 32, 256, dtype=np.uint32)
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_BLANKS = b" \t\n\x0b\x0c\r"


class ChunkSummary(NamedTuple):
    words: int
    opens_blank: bool
    closes_blank: bool


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of a UTF-8 text end, its own end included; never inside a character."""
    whole, ends = np.frombuffer(data, np.uint8), []
    for at in range(0, len(whole), PIECE_BYTES):
        begin = max(at - HASHED_BYTES + 1, 0)
        piece = whole[begin : at + PIECE_BYTES]
        rolling, reach = _BYTE_VALUES[piece], 1
        while reach < HASHED_BYTES:  # a hash over twice as many bytes from two neighbouring ones
            rolling[reach:] += rolling[:-reach] << np.uint32(reach)
            reach *= 2
        found = np.flatnonzero(rolling >> np.uint32(32 - CHUNK_BITS) == 0) + begin + 1
        ends.append(found[(found > at) & (found < len(whole))])
    cuts = np.concatenate(ends) if ends else np.empty(0, np.int64)
    cuts = cuts[whole[cuts] & 0xC0 != 0x80]
    return [*cuts.tolist(), len(whole)] if data else []


class ChunkMemory(dict):
    """Summaries of chunks met so far, looked up by the chunks' whole content."""

    size = 0

    def __missing__(self, chunk: bytes) -> ChunkSummary:
        found = ChunkSummary(len(chunk.split()), chunk[0] in _BLANKS, chunk[-1] in _BLANKS)
        if self.size + len(chunk) > REMEMBERED_BYTES:
            self.clear()
            self.size = 0
        if len(chunk) <= REMEMBERED_BYTES:
            self[chunk] = found
            self.size += len(chunk)
        return found


class UnitIndex:
    """The units of a text: each word with the white space before it, and white space at the
    end as one of its own."""

    def __init__(self, data: bytes, memory: ChunkMemory):
        self.data, self.begins, self.before = data, [], []
        words, begin, in_word = 0, 0, False
        for end in chunk_ends(data):
            chunk = memory[data[begin:end]]
            joined = in_word and not chunk.opens_blank  # a word goes on across the boundary
            self.begins.append(begin)
            self.before.append(words - joined)  # words that began before and do not reach in
            words += chunk.words - joined
            begin, in_word = end, not chunk.closes_blank
        self.words = words
        self.count = words + (bool(data) and not in_word)

    def end_of(self, units: int) -> int:
        """The byte at which the first ``units`` units end."""
        if not units or units > self.words:
            return len(self.data) if units else 0
        k = int(np.searchsorted(self.before, units)) - 1  # the chunk where the last word begins
        word = next(islice(_WORD.finditer(self.data, self.begins[k]), units - self.before[k] - 1, None))
        return word.end()


class Infill(NamedTuple):
    units: int
    form: str
    output: str
    prefix_chars: int | None
    middle_chars: int | None


def rearranged(text: str | None, doc_id: object, seed: int, plain_percent: int, suffix_first_percent: int,
               memory: ChunkMemory) -> Infill:
    """One document's new text; cuts and form follow from ``seed`` and ``doc_id`` alone."""
    text = text or ""
    units = UnitIndex(text.encode("utf-8"), memory)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or h3 % 100 >= 100 - plain_percent:
        return Infill(units.count, "plain", text, None, None)
    first, last = sorted((h1 % (units.count + 1), h2 % (units.count + 1)))
    a, b = units.end_of(first), units.end_of(last)
    prefix, middle, suffix = (part.decode("utf-8") for part in (units.data[:a], units.data[a:b], units.data[b:]))
    if h4 % 100 < suffix_first_percent:
        form, output = "spm", SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    else:
        form, output = "psm", PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle
    return Infill(units.count, form, output, len(prefix), len(middle))


NEW_FIELDS = [
    T.StructField("n_units", T.LongType()), T.StructField("infill_form", T.StringType()), T.StructField("infill_text", T.StringType()),
    T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()),
]
_ARROW_TYPES = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]


def _rewritten(batches: Iterator[pa.RecordBatch], text_at: int, id_at: int, names: list[str], **choices) -> Iterator[pa.RecordBatch]:
    memory = ChunkMemory()
    for whole in batches:
        for begin in range(0, whole.num_rows, 256):
            batch = whole.slice(begin, 256)
            rows = [rearranged(text.as_py(), doc_id.as_py(), memory=memory, **choices)
                    for text, doc_id in zip(batch.column(text_at), batch.column(id_at), strict=True)]
            new = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), _ARROW_TYPES, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=names)


def fill_in_middle(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", seed: int = 42,
                   plain_percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Adds ``infill_text``, its ``infill_form``, and the lengths of the parts it is made of.

    ``plain_percent`` of the documents keep their text (``plain``).  Of the others,
    ``suffix_first_percent`` become suffix, prefix, middle (``spm``) and the rest prefix, suffix,
    middle (``psm``), each part behind its mark.  ``n_units`` counts words, and white space at
    the end of the text; ``prefix_chars`` and ``middle_chars`` are null for plain texts.

    A null text counts as empty.  Empty texts, and texts that hold one of the marks, stay plain.
    Rows that share id and text get the same result.  Columns of ``docs`` with the new names are
    replaced.
    """
    docs = docs.drop(*[f.name for f in NEW_FIELDS])
    schema = T.StructType([*docs.schema.fields, *NEW_FIELDS])
    run = partial(
        _rewritten, text_at=docs.columns.index(text_col), id_at=docs.columns.index(id_col), names=schema.names,
        seed=seed, plain_percent=plain_percent, suffix_first_percent=suffix_first_percent)
    return docs.mapInArrow(run, schema)


def original_text(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""
    middle = F.instr(output, MIDDLE)
    second = F.when(form == "spm", F.instr(output, PREFIX)).otherwise(F.instr(output, SUFFIX))
    one = F.substr(output, F.lit(4), second - 4)
    two = F.substr(output, second + 3, middle - second - 3)
    last = F.substr(output, middle + 3)
    return F.when(form == "plain", output).when(form == "spm", F.concat(two, last, one)).otherwise(F.concat(one, last, two))


def infill_report(spark: SparkSession, base: str) -> DataFrame:
    """How every document is rearranged, with SHA-256 of the new text and of the restored one."""
    out = fill_in_middle(read_corpus(spark, base, "documents", "doc_id", "text"))
    restored = original_text(F.col("infill_text"), F.col("infill_form"))
    return out.select(
        "doc_id", F.col("n_units").alias("n"), F.col("infill_form").alias("form"), "prefix_chars", "middle_chars",
        F.sha2(F.col("infill_text").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored.cast("binary"), 256).alias("restored_sha256"))
