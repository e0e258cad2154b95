"""Words of many texts at once, as numpy arrays over the bytes of an Arrow column.

A word is a run of digits, ASCII letters (A-Z count as a-z) and characters
beyond ASCII.  Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[48:58] = _IN_WORD[65:91] = _IN_WORD[97:123] = _IN_WORD[128:] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes hashed at once.
_PIECE = 1 << 20
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd number modulo 2^64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, _PIECE + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly; each seed gives another spread."""
    x = x ^ np.uint64(seed * _BASE % (1 << 64))
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@dataclass
class Words:
    """Words of the rows first_row, first_row + 1, ...; row i has hashes[bounds[i]:bounds[i + 1]]."""

    first_row: int
    hashes: np.ndarray
    bounds: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words within a row, and their bounds.

        A row with fewer words, but at least one, has one shingle of all its words.
        """
        n = np.diff(self.bounds)
        count = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
        bounds = np.concatenate(([0], np.cumsum(count)))
        first = np.repeat(self.bounds[:-1] - bounds[:-1], count) + np.arange(bounds[-1])
        last = np.repeat(self.bounds[1:], count)
        out = np.zeros(bounds[-1], dtype=np.uint64)
        padded = np.concatenate((self.hashes, np.zeros(size, dtype=np.uint64)))
        for k in range(size):
            word = padded[first + k]
            out = out * np.uint64(_BASE) + np.where(first + k < last, word, np.uint64(0))
        return mix(out), bounds


def _hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = _IN_WORD[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes, low = np.empty(len(begin), dtype=np.uint64), 0
    while low < len(begin):  # a long text in pieces that end between words
        high = max(low + 1, int(np.searchsorted(end, begin[low] + _PIECE, side="right")))
        first, last = begin[low:high] - begin[low], end[low:high] - begin[low]
        piece = _FOLD[data[begin[low]:end[high - 1]]].astype(np.uint64) + np.uint64(1)
        total = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(piece * _power(_BASE, len(piece)), out=total[1:])
        hashes[low:high] = (total[last] - total[first]) * _power(_INVERSE, len(piece) + 1)[first]
        low = high
    return mix(hashes), np.searchsorted(begin, bounds)


def words(texts: pa.Array, block_bytes: int = 1 << 20) -> Iterator[Words]:
    """Blocks of rows with about ``block_bytes`` of text, one row at least.  Nulls have no words."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1)
        bounds = offsets[row:last + 1] - offsets[row]
        hashes, found = _hash_words(data[offsets[row]:offsets[last]], bounds)
        yield Words(row, hashes, found)
        row = last


def hash_phrase(phrase: str) -> np.ndarray:
    """Word hashes of a short text."""
    return next(words(pa.array([phrase]))).hashes
