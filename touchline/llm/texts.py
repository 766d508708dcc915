"""Words, lines and their hashes over whole Arrow columns of texts at once.

A column of texts is one run of UTF-8 bytes.  Finding words and lines on that
run with numpy costs a few nanoseconds a byte and no Python object per word.
Long columns are cut into slices of whole texts, so memory follows the slice
(or the longest single text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

# The characters between words: space and the control characters 9 to 13.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


class Texts:
    """Some whole texts: their bytes, and where each begins (``bounds`` has one entry more)."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of marked bytes within a text: starts, ends, and each text's first run."""
        filled = self.bounds[:-1][np.diff(self.bounds) > 0]
        before = np.zeros(len(inside), bool)
        before[1:] = inside[:-1]
        before[filled] = False
        starts = np.flatnonzero(inside & ~before)
        after = np.zeros(len(inside), bool)
        after[:-1] = inside[1:]
        after[filled[1:] - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.runs(~SPACE[self.data])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Lines that are not empty."""
        return self.runs(self.data != 10)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte spans, from prefix sums of a polynomial hash."""
        n = len(self.data)
        power, inverse = (np.full(n + 1, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        power[0] = inverse[0] = 1
        np.multiply.accumulate(power, out=power)
        np.multiply.accumulate(inverse, out=inverse)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_CODES[self.data] * power[:n], out=total[1:])
        return mix((total[ends] - total[starts]) * inverse[starts])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def owner(first: np.ndarray) -> np.ndarray:
    """The text that each run belongs to, given each text's first run."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks of the keys that occur twice or more, and of those that also occur earlier."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_[order[1:]] = same
    any_[order[:-1]] |= same
    return any_, later


def count_in(marks: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of marked positions within each span."""
    total = np.zeros(len(marks) + 1, np.int64)
    np.cumsum(marks, out=total[1:])
    return total[ends] - total[starts]


def slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """Cut a string column into slices of whole texts: (first row, texts).  Nulls are empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(bounds, bounds[row] + max_bytes, "right")) - 1)
        yield row, Texts(data[bounds[row] : bounds[to]], bounds[row : to + 1] - bounds[row])
        row = to
