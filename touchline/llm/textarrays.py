"""Whole texts as numpy arrays: words, word hashes and shingles without a Python object per word.

Words are runs of bytes other than space and 0x09-0x0D; A-Z count as a-z. Equal words have equal
64-bit hashes; two different words share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        tables = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        if size > 4 * CHUNK_BYTES:
            return tables[0], tables[1]
        _powers = tables[0], tables[1]
    return _powers


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each ``values[start:end]``, equal for equal runs wherever they stand."""
    power, inverse = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and each row's offsets into them; null rows are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = at.astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def row_chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes each; a longer row stands alone."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, min(stop, rows)
        row = stop


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each row the index of its first word (one more at the end)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_IS_SPACE[data]
    starts = inside[1:] & ~inside[:-1]
    starts[offsets[:-1]] |= inside[offsets[:-1] + 1]
    ends = inside[:-1] & ~inside[1:]
    ends[offsets[1:]] |= inside[offsets[1:]]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return range_hashes(_BYTE_VALUES[data], starts, ends)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each row, the sorted distinct hashes of its runs of ``width`` words.

    A text of fewer words is one shingle; a text without words has none.
    """
    data, offsets = text_buffers(column)
    for first, last in row_chunks(offsets):
        low, high = offsets[first], offsets[last]
        part, at = data[low:high], offsets[first:last + 1] - low
        starts, ends, rows = word_bounds(part, at)
        words = word_hashes(part, starts, ends)
        runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            runs = mix(runs + words[k:k + len(runs)])
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
            if b - a >= width:
                yield np.unique(runs[a:b - width + 1])
            else:
                run = np.zeros(1 if b > a else 0, np.uint64)
                for k in range(a, b):
                    run = mix(run + words[k])
                yield run


def ragged_index(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the runs that begin at ``starts``, one run after the other."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)


@dataclass
class Memo:
    """Ids of the words that this process has encoded: sorted word keys, and where their ids lie."""

    keys: np.ndarray = field(default_factory=lambda: np.zeros(1, np.uint64))
    first: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    counts: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))
    limit: int = 500_000

    def runs(self, keys: np.ndarray, encode: Callable[[np.ndarray], tuple]) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each distinct key begin, and how many they are.

        ``encode`` gets the indexes of new keys and returns them in an order of its own, with their counts and ids.
        """
        if len(self.keys) > self.limit:
            self.__init__(limit=self.limit)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        first, counts = np.where(known, self.first[at], 0), np.where(known, self.counts[at], 0)
        new = np.flatnonzero(~known)
        if len(new):
            new, sizes, ids = encode(new)
            counts[new] = sizes
            first[new] = len(self.ids) + np.cumsum(sizes) - sizes
            merged = np.concatenate([self.keys, keys[new]])
            order = np.argsort(merged, kind="stable")
            self.keys = merged[order]
            self.first = np.concatenate([self.first, first[new]])[order]
            self.counts = np.concatenate([self.counts, counts[new]])[order]
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        return first, counts
