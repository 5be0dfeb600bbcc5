"""Words of many texts at once: boundaries and 64-bit hashes as numpy arrays.

A word is a longest run of bytes other than space and U+0009 to U+000D, unless told otherwise.  Texts are read
straight from Arrow's byte buffers, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes between words.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes between terms, which hold letters, digits and everything beyond ASCII.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

#: Text bytes that are turned into arrays at once.  One text is never cut.
SLICE_BYTES = 1 << 20


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 4 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Runs:
    """Hashes of any runs of a sequence of codes, in constant time for each run.

    Equal runs have equal hashes wherever they lie.
    """

    def __init__(self, codes: np.ndarray):
        terms = (codes.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(codes))
        self._sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(terms)))

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * powers(_INVERSE, len(self._sums))[start])


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts of a column without nulls, and the offset of each text in them."""
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    offsets = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows with at most ``size`` bytes in column ``text``, or one row."""
    column = batch.column(batch.schema.get_field_index("text")).fill_null("")
    _, offsets = text_buffer(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield batch.slice(first, last - first)
        first = last


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each run, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


class Words(NamedTuple):
    """The words of a column of texts, in order."""

    data: np.ndarray
    #: Row, first byte, byte after the last one, and hash of each word.
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    runs: Runs

    def beginnings(self, length: int) -> np.ndarray:
        """Hash of the first ``length`` bytes of each word, or of the whole word if it is shorter."""
        return self.runs.hash(self.start, np.minimum(self.start + length, self.end))

    def text(self, i: int) -> str:
        return self.data[self.start[i] : self.end[i]].tobytes().decode("utf-8", "replace")


def words(column: pa.Array, lower: bool = False, between: np.ndarray = SPACE) -> Words:
    """Words of each text; nulls have none.  ``lower`` turns A-Z into a-z first."""
    data, offsets = text_buffer(column.fill_null(""))
    if lower:
        data = _LOWER[data]
    inside = ~between[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    before = np.concatenate(([False], inside))
    start = np.flatnonzero(inside & (first[:-1] | ~before[:-1]))
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    end = np.flatnonzero(inside & (first[1:] | ~after)) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    runs = Runs(data)
    return Words(data, row, start, end, runs.hash(start, end), runs)
