"""Words of Arrow text columns as numpy arrays.

A word is a maximal run of bytes other than space and the control characters
9 to 13; UTF-8 keeps all other characters above those bytes. Texts are read in
slices of a few megabytes, whole documents at a time, so memory stays bounded
however many rows an Arrow batch has.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the splitmix64 finaliser)."""
    with np.errstate(over="ignore"):  # sums and products are meant to wrap
        x = np.asarray(x, dtype=np.uint64) + _GOLDEN
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """Words of rows ``first`` to ``last`` (exclusive) of a column."""

    first: int
    last: int
    data: np.ndarray  # bytes of these rows' texts
    row: np.ndarray  # row of each word, counted from first
    start: np.ndarray  # byte offsets into data
    end: np.ndarray
    counts: np.ndarray  # words per row

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self.start):
            return np.zeros(0, dtype=np.uint64)
        length = self.end - self.start
        gap = np.append(self.start[1:], len(self.data)) - self.start
        at = np.arange(self.start[0], len(self.data)) - np.repeat(self.start, gap)
        weight = mix(np.arange(int(gap.max()), dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)
        value = (self.data[self.start[0]:].astype(np.uint64) + np.uint64(1)) * weight[at]
        value[_SPACE[self.data[self.start[0]:]]] = 0
        return mix(np.add.reduceat(value, self.start - self.start[0]) ^ length.astype(np.uint64))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows in slices of about ``limit`` bytes: first row, last row, offsets from 0, bytes. Null texts are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, last, offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]]
        first = last


def word_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Words]:
    """The column's words, slice by slice."""
    for first, last, offsets, data in text_slices(column, limit):
        inside = ~_SPACE[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        start = np.flatnonzero(inside & (edge[:-1] | ~np.append(False, inside[:-1]))) if len(data) else np.zeros(0, int)
        end = np.flatnonzero(inside & (edge[1:] | ~np.append(inside[1:], False))) + 1 if len(data) else start
        row = np.searchsorted(offsets, start, side="right") - 1
        yield Words(first, last, data, row, start, end, np.bincount(row, minlength=last - first))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words; the last ``size`` - 1 places have none.

    Runs are joined from runs of half the length, so a run of 20 takes five
    steps instead of twenty.
    """
    total, run, done, power = None, hashes, 0, 1
    while True:
        if size & power:
            if total is None:
                total = run
            else:
                n = len(run) - done
                total = mix(total[:max(n, 0)] * np.uint64(0x2545F4914F6CDD1D) + run[done:])
            done += power
        if done == size:
            return total[:max(len(hashes) - size + 1, 0)]
        n = max(len(run) - power, 0)
        run = mix(run[:n] * np.uint64(0x9FB21C651E98DF25) + run[power:])
        power *= 2
