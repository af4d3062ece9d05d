"""Words and word shingles of whole Arrow batches of text, hashed with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, with A-Z lower-cased. Every word gets a 64-bit hash that depends on its
bytes alone, so hashes agree between tasks, executors and runs. Work goes through the text
in slices of a few megabytes, so memory does not grow with the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SOLID = np.ones(256, dtype=bool)
_SOLID[[9, 10, 11, 12, 13, 32]] = False
_random = np.random.default_rng(20240229)
_BYTE_CODES = _random.integers(0, 1 << 63, 256, dtype=np.uint64)[_LOWER]
_WORD_FACTORS = _random.integers(0, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; by sorting, which beats hashing on short integer arrays."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


class _Powers:
    """Powers of the hash base and of its inverse, extended as longer slices come."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + (SLICE_BYTES >> 1))
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up[:n], cls.down[:n]


@dataclass
class Words:
    """The words of some consecutive texts of a batch.

    ``rows`` are the texts' positions in the batch; word ``i`` covers the bytes
    ``starts[i]:ends[i]`` of ``data``; the words of the k-th text are
    ``bounds[k]:bounds[k + 1]``.
    """

    rows: range
    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    sums: np.ndarray
    hashes: np.ndarray

    def prefix_hashes(self, n_bytes: int) -> np.ndarray:
        """The hash of each word's first ``n_bytes`` bytes (of the whole word if shorter)."""
        return self._range_hashes(np.minimum(self.starts + n_bytes, self.ends))

    def _range_hashes(self, ends: np.ndarray) -> np.ndarray:
        _, down = _Powers.to(len(self.data))
        return mix((self.sums[ends] - self.sums[self.starts]) * down[self.starts]
                   + (ends - self.starts).astype(np.uint64))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's bounds in them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[
        column.offset: column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8), bounds


def iter_words(column: pa.Array) -> Iterator[Words]:
    """The words of every text of a string column, slice by slice, each text whole."""
    data, bounds = text_buffers(column)
    first = 0
    while first < len(bounds) - 1:
        last = int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(bounds) - 1)
        yield _words(range(first, last), data[bounds[first]:bounds[last]],
                     bounds[first:last + 1] - bounds[first])
        first = last


def _words(rows: range, data: np.ndarray, text_bounds: np.ndarray) -> Words:
    n = len(data)
    solid = np.zeros(n + 2, dtype=bool)
    solid[1:-1] = _SOLID[data]
    opens, closes = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
    inner = text_bounds[1:-1]
    inner = inner[(inner > 0) & (inner < n)]
    opens[inner] = solid[1:-1][inner]
    closes[inner - 1] = solid[1:-1][inner - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, _ = _Powers.to(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:n], out=sums[1:])
    words = Words(rows, data, text_bounds, starts, ends,
                  np.searchsorted(starts, text_bounds), sums, np.empty(0, np.uint64))
    words.hashes = words._range_hashes(ends)
    return words


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all five-word shingles in text order, and each text's bounds in them.

    A text of one to four words has its whole word sequence as its only shingle; a text
    without words has none.
    """
    h, counts = words.hashes, np.diff(words.bounds)
    n = len(h)
    full = np.zeros(n, dtype=np.uint64)
    for j, factor in enumerate(_WORD_FACTORS):
        full[:n - j] += h[j:] * factor
    sizes = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], sizes)
    out = full[at]
    for k in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        own = h[words.bounds[k]:words.bounds[k + 1]]
        out[bounds[k]] = (own * _WORD_FACTORS[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return mix(out), bounds
