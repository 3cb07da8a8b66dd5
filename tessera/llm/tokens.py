"""Words of Arrow text columns as NumPy arrays of positions and 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are worked on in pieces of about this many bytes, which bounds memory.
PIECE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MARK = np.zeros(256, bool)
_MARK[list(b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~')] = True
_ALNUM = np.zeros(256, bool)
_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True


class Words(NamedTuple):
    """``row`` of each word in its piece, its ``start`` and ``end`` in ``data``, its ``hash``."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray
    sums: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.start[i]:self.end[i]].tobytes()

    def prefix_hash(self, length: int) -> np.ndarray:
        """Hash of each word's first ``length`` bytes."""
        return _span_hash(self.sums, self.start, np.minimum(self.end, self.start + length))


_powers = np.empty((2, 0), np.uint64)


def _power_table(n: int) -> np.ndarray:
    """Powers of the hash base and of its inverse modulo 2^64, for positions under n."""
    global _powers
    if _powers.shape[1] < n:
        n = max(n, PIECE_BYTES + 1)
        inverse = pow(_BASE, -1, 1 << 64)
        table = np.ones((2, n), np.uint64)
        table[0, 1:], table[1, 1:] = _BASE, inverse
        _powers = np.cumprod(table, axis=1, dtype=np.uint64)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    inverse = _power_table(len(sums))[1]
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of rows of about ``limit`` bytes: (first row, rows)."""
    offsets = _offsets(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, texts.slice(first, last - first)
        first = last


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


def no_nulls(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return texts.fill_null("") if texts.null_count else texts


def find_words(texts: pa.Array, lower: bool = True, marks_apart: bool = False) -> Words:
    """Words of a null-free text column, split at white space; ``lower`` maps A-Z to a-z.

    With ``marks_apart`` a punctuation character right after an ASCII letter or
    digit starts a new word.
    """
    offsets = _offsets(texts)
    base, size = offsets[0], int(offsets[-1] - offsets[0])
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[base:base + size] if raw is not None and size else np.empty(0, np.uint8)
    if lower:
        data = _LOWER[data]
    space = _SPACE[data]
    after = np.ones(size, bool)
    after[1:] = space[:-1]
    ends = space & ~after
    firsts = offsets[:-1] - base
    after[firsts[firsts < size]] = True  # no word goes on from the text before
    begins = ~space & after
    if marks_apart:
        begins[1:] |= _MARK[data[1:]] & _ALNUM[data[:-1]]
    edges = np.flatnonzero(begins | ends)
    starts = begins[edges]
    start = edges[starts]
    end = np.append(edges[1:], size)[starts]
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(size + 1)[0][:size], out=sums[1:])
    row = np.searchsorted(offsets - base, start, "right") - 1
    return Words(row, start, end, _span_hash(sums, start, end), data, sums)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions start, start + 1, ... of each (start, length), in one array."""
    total = int(lengths.sum())
    if not total:
        return np.empty(0, np.int64)
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return np.arange(total, dtype=np.int64) + shift
