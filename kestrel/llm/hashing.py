"""Hashes of words and word shingles for whole Arrow columns of texts, in NumPy.

Words are hashed from the UTF-8 bytes of many texts at once, in pieces of bounded size, so
memory follows the number of words and not the length of a text.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_BASE, _MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_BYTE_VALUES = np.random.default_rng(20240301).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_classes(gap_bytes: bytes) -> np.ndarray:
    """A table that sends bytes between words to 0 and A-Z to lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(gap_bytes)] = 0
    return table


#: Words are what white space divides.
BY_BLANKS = byte_classes(b"\x00 \t\n\x0b\x0c\r")
BY_BLANKS[0] = 1  # NUL belongs to words
#: Words are runs of ASCII letters and of characters beyond ASCII.
BY_LETTERS = byte_classes(bytes(b for b in range(128) if not chr(b).isalpha()))


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(_MIX)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(_MIX)
    return h ^ (h >> np.uint64(32))


def word_hashes(texts: pa.Array, classes: np.ndarray = BY_BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and where each text's words begin (one entry more than
    there are texts).  Null counts as an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts) or texts.buffers()[2] is None:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    found, starts, at = [], [], 0
    while at < len(data):
        size = PIECE_BYTES
        while True:  # a piece ends with a text or behind a gap
            end = min(at + size, len(data))
            cut = bounds[np.searchsorted(bounds, end, "right") - 1]
            if end < len(data) and cut <= at:
                gaps = np.flatnonzero(classes[data[at:end]] == 0)
                cut = at + gaps[-1] + 1 if len(gaps) else at
            if cut > at:
                break
            size *= 2
        chars = classes[data[at:cut]]
        word = chars != 0
        before, after = np.r_[False, word[:-1]], np.r_[word[1:], False]
        first = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, cut)] - at
        before[first] = False
        after[first[first > 0] - 1] = False
        begin, stop = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
        n = 1 << max(12, (len(chars) - 1).bit_length())
        up, down = _powers(n)
        sums = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[chars] * up[: len(chars)], out=sums[1:])
        found.append(mixed((sums[stop] - sums[begin]) * down[begin]))
        starts.append(begin + at)
        at = cut
    starts = np.concatenate(starts) if starts else np.empty(0, np.int64)
    return (np.concatenate(found) if found else np.empty(0, np.uint64)), np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """For each text the sorted, distinct hashes of its runs of ``n`` words; a text with fewer
    words, but not none, has one: the whole."""
    words, bounds = word_hashes(texts)
    m = max(len(words) - n + 1, 0)
    runs = np.zeros(m, np.uint64)
    for k in range(n):
        runs = runs * np.uint64(_BASE) + words[k : k + m]
    runs = mixed(runs)
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= n:
            sets.append(np.unique(runs[a : b - n + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            for w in words[a:b]:
                whole = np.uint64((int(whole) * _BASE + int(w)) % (1 << 64))
            sets.append(mixed(np.array([whole], np.uint64)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
