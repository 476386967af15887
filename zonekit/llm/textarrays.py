"""Whole texts as numpy arrays, for tasks that read Arrow batches.

A block holds the UTF-8 bytes of some consecutive texts and their offsets.  A
block is cut when it passes ``BLOCK_BYTES``; one longer text is a block of its
own, so texts are always whole.  A NULL text is an empty one.  The arrays made from
a block take some fifty times its bytes, so blocks are small.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Which of the 256 byte values lie in the given ranges, ends included."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
LETTER_OR_DIGIT = byte_class((48, 57), (65, 90), (97, 122), (128, 255))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def blocks(batches: Iterable[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each block's rows, bytes and offsets (one more than rows)."""
    for batch in batches:
        column = pc.fill_null(batch.column(text).cast(pa.large_string()), "")
        if not len(column):
            continue
        ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(column):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + BLOCK_BYTES, "right")) - 1)
            yield batch.slice(first, last - first), data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
            first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _grown(powers: np.ndarray, base: int, size: int) -> np.ndarray:
    if len(powers) >= size:
        return powers
    steps = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


class Words:
    """The runs of bytes of one class in a block: where they start and end, the
    first word of each text (``first``, one more than texts) and a 64-bit hash
    of each word, A-Z lower-cased."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, inside: np.ndarray):
        global _powers, _inverses
        self.data = data
        held = np.zeros(len(data) + 2, bool)
        held[1:-1] = inside[data]
        begins = held[1:-1] & ~held[:-2]
        stops = held[1:-1] & ~held[2:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        begins[edges] = held[edges + 1]
        stops[edges - 1] = held[edges]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.start, offsets)
        _powers = _grown(_powers, _BASE, len(data) + 1)
        _inverses = _grown(_inverses, pow(_BASE, -1, 1 << 64), len(data) + 1)
        # A word's hash is the sum of (byte + 1) * BASE ** place, counted from
        # its own start; sums up to any byte give it for every word at once.
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * _powers[: len(data)], out=self._sums[1:])
        self.hash = self.hash_of(self.start, self.end)

    def hash_of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * _inverses[start])

    @property
    def text(self) -> np.ndarray:
        """Which text each word lies in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def joined(hashes: np.ndarray, size: int, step: int = 1) -> np.ndarray:
    """Hashes of ``size`` words, each ``step`` after the one before, from every
    word on that has them all."""
    span = (size - 1) * step
    out = np.full(max(0, len(hashes) - span), size, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(_BASE) + hashes[k * step : k * step + len(out)])
    return out


def batch_of(rows: pa.RecordBatch, keep: str, **columns) -> pa.RecordBatch:
    """The column ``keep`` of a block beside new ones."""
    arrays = [rows.column(keep), *(c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values())]
    return pa.RecordBatch.from_arrays(arrays, names=[keep, *columns])
