"""Whole texts of an Arrow batch as flat numpy arrays.

Operators that look at every word of every document run inside Arrow tasks.
They take the UTF-8 bytes of a batch as one array and handle all its words at
once. Work goes in slices of documents of about a megabyte, so a task's memory
follows its longest single document, not its batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
WHITE = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}

#: Longer runs are named by a digest: regular long runs can share a polynomial hash.
POLYNOMIAL_RUN = 128


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit value (one bijective finaliser)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _table(base: np.uint64, size: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64; kept, and made longer when a longer text comes."""
    known = _powers.get(int(base))
    if known is None or len(known) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = _powers[int(base)] = np.multiply.accumulate(steps)
    return known


def sums_by_power(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each run ``values[starts[i]:starts[i+1]]``, whatever its place; zeros at its end don't count."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.add.reduceat(values * _table(_BASE, len(values))[: len(values)], starts)
    sums *= _table(_INVERSE, len(values))[starts]
    ends = np.r_[starts[1:], len(values)]
    for i in np.flatnonzero(ends - starts > POLYNOMIAL_RUN).tolist():
        run = np.trim_zeros(values[starts[i] : ends[i]], "b")
        if len(run) > POLYNOMIAL_RUN:
            sums[i] = int.from_bytes(hashlib.blake2b(run.tobytes(), digest_size=8).digest(), "little")
    return sums


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string column; a null row counts as an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes; a longer text stands alone, whole."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, rows)
        first = min(last, rows)


def _byte_values(lower: bool) -> np.ndarray:
    codes = np.arange(256)
    if lower:
        codes[65:91] += 32
    values = mixed(codes.astype(np.uint64) + np.uint64(1))
    values[WHITE] = 0
    return values


def _core_values() -> np.ndarray:
    """As ``_byte_values``, with punctuation counting nothing."""
    values = _byte_values(True)
    values[np.frombuffer(b"\"'.,;:!?()[]{}*#%&$|<>`~_", np.uint8)] = 0
    return values


_AS_IS, _LOWER = _byte_values(False), _byte_values(True)
_CORE = _core_values()
_IS_WORD = np.ones(256, bool)
_IS_WORD[WHITE] = False


class Words:
    """The white-space separated words of a slice of documents.

    ``start`` and ``end`` are byte positions in ``data``; ``first[i]`` is the
    number of the first word of document ``i``, so its words are
    ``first[i]:first[i+1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data = data[offsets[0] : offsets[-1]]
        self.bounds = offsets - offsets[0]
        inside = _IS_WORD[data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = self.bounds[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        self.start = np.flatnonzero(opens)
        self.end = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, self.bounds)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """One 64-bit hash a word; with ``lower``, A-Z count as a-z."""
        return mixed(sums_by_power((_LOWER if lower else _AS_IS)[self.data], self.start))


def core_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash a word, whatever its case and the punctuation after it."""
    return mixed(sums_by_power(_CORE[data], starts))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` neighbouring hashes, by its first position."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * _BASE + hashes[i : i + count]
    return mixed(total)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct ``size``-word shingles of one document; a shorter text is one shingle."""
    if not len(hashes):
        return np.zeros(0, np.uint64)
    return np.unique(windows(hashes, min(size, len(hashes))))
