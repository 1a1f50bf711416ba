"""Words of UTF-8 texts as numpy arrays, straight from Arrow's buffers.

A word is a maximal run of bytes other than ASCII white space (space, tab,
line feed, vertical tab, form feed, carriage return).  Every function works
on a block of whole texts at a time; blocks are cut so that their arrays
stay small however many texts an Arrow batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

_random = np.random.default_rng(20240229)
_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
WORD_CODES = np.where(WHITE, np.uint64(0), _CODES)
LOWER_CODES = WORD_CODES.copy()
LOWER_CODES[65:91] = WORD_CODES[97:123]
ALL_CODES = _CODES
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Texts:
    """Whole texts ``first`` to ``first + len(self)`` of a batch."""

    first: int
    data: np.ndarray      # uint8, all texts one after the other
    offsets: np.ndarray   # int64, where each text starts; one more at the end

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Blocks of whole texts of about ``limit`` bytes; a null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(column))
        yield Texts(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """1, s, s**2, ... modulo 2**64 for an odd step s."""
    out = np.full(n, _STEP)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first
    word (with the number of words at the end)."""
    word = ~WHITE[texts.data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    inner = texts.offsets[:-1]
    inner = inner[inner < len(word)]
    begins[inner] = word[inner]
    ends = np.zeros(len(word) + 1, bool)
    ends[1:] = word
    ends[1:-1] &= ~word[1:] | begins[1:]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.searchsorted(starts, texts.offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans that begin at ``starts``; each runs to the
    next one, and bytes whose code is 0 don't count."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = np.diff(starts, append=len(data))
    at = np.arange(starts[0], len(data), dtype=np.int32)
    at -= np.repeat(starts.astype(np.int32), lengths)
    values = codes[data[starts[0]:]]
    values *= powers(int(lengths.max()))[at]
    return mix(np.add.reduceat(values, starts - starts[0]))


def word_hashes(texts: Texts, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each text the index of its first word.
    ``lower`` takes A-Z as a-z."""
    starts, _, first = word_spans(texts)
    return span_hashes(texts.data, starts, LOWER_CODES if lower else WORD_CODES), first


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive entries of ``words``, for every
    place where one fits."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    if size <= 8:
        out = np.zeros(n, np.uint64)
        for k, factor in enumerate(powers(size + 1)[1:]):
            out += words[k:k + n] * factor
        return mix(out)
    up = powers(len(words))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up, dtype=np.uint64, out=sums[1:])
    inverse = np.full(n, np.uint64(pow(int(_STEP), -1, 2**64)))
    inverse[:1] = 1
    return mix((sums[size:] - sums[:n]) * np.cumprod(inverse, dtype=np.uint64))


def grouped(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first place of each different value, and for every entry the number
    of its value.  Sorts high bits and places in one integer, several times as
    fast as an indirect sort; a value may come twice if its high bits equal
    another's."""
    bits = np.uint64(max(1, int(len(h)).bit_length()))
    low = (np.uint64(1) << bits) - np.uint64(1)
    order = (np.sort((h & ~low) | np.arange(len(h), dtype=np.uint64)) & low).astype(np.int64)
    values = h[order]
    new = np.ones(len(h), bool)
    new[1:] = values[1:] != values[:-1]
    which = np.empty(len(h), np.int64)
    which[order] = np.cumsum(new) - 1
    return order[new], which


def signed(h: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return h.view(np.int64)
