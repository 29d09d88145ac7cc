"""Splitting whole columns of UTF-8 text into hashed words with numpy.

A column of texts reaches a task as one Arrow buffer of bytes.  Words are found
and hashed over the buffer at once, in blocks of whole documents, so the work per
byte is a few array operations and the memory is bounded by the block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))
SAME_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE = np.where((SAME_CASE >= 65) & (SAME_CASE <= 90), SAME_CASE + 32, SAME_CASE).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, np.uint64(base))
    steps[0] = 1
    return np.multiply.accumulate(steps)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    base = 0x9FB21C651E98DF25
    inverse = pow(base, -1, 1 << 64)

    def __init__(self):
        self.up = self.down = np.ones(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(self.base, n), _powers(self.inverse, n)
        return self.up, self.down


_cached = _Powers()
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yields (first row, row after the last, bytes, offsets) for runs of whole
    texts of about `block_bytes`; a longer text is a block of its own.  Nulls are
    empty texts."""
    column = column.cast(pa.large_string()).fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1
        end = min(max(end, start + 1), len(column))
        yield start, end, data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
        start = end


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of bytes that are not separators, and for each
    text the number of the first word at or after its start (one more entry than texts)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~separators[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0], edge[-1] = inside[0], inside[-1]
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    # A word ends with its text even where the next one begins without a separator.
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    joined = cuts[inside[cuts] & inside[cuts - 1]]
    bounds = np.flatnonzero(edge)
    if len(joined):
        joined = np.repeat(joined, 2)  # an end and a start
        bounds = np.insert(bounds, np.searchsorted(bounds, joined), joined)
    starts, ends = bounds[::2], bounds[1::2]
    return starts, ends, np.searchsorted(starts, offsets, "left")


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray = SAME_CASE) -> np.ndarray:
    """A 64-bit hash of each word, equal for equal words wherever they stand."""
    if len(data) > 4 * BLOCK_BYTES and len(starts) > 1:  # a very long text: in parts, for bounded memory
        parts, first = [], 0
        while first < len(starts):
            cut = max(int(np.searchsorted(starts, starts[first] + 2 * BLOCK_BYTES)), first + 1)
            base, stop = starts[first], ends[cut - 1]
            parts.append(_hashes(data[base:stop], starts[first:cut] - base, ends[first:cut] - base, fold))
            first = cut
        return np.concatenate(parts)
    return _hashes(data, starts, ends, fold)


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray) -> np.ndarray:
    up, down = _cached.upto(len(data) + 1)
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(_BYTE_VALUES[fold][data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of `length` consecutive words, by its first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for k in range(1, length):
        total *= np.uint64(_Powers.base)
        total += hashes[k : k + n]
    return mix(total)
