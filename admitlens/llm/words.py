"""Words of whole Arrow text columns as arrays: positions and 64-bit hashes without a Python loop per word.

A word is a run of anything but the six ASCII white-space characters.  A
word's hash is a polynomial over random byte values, taken from one prefix sum
over the column's bytes, so the work is a few passes over each buffer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64

# Texts are worked on in runs of about this many bytes; a longer text is a run of its own.
RUN_BYTES = 1 << 19

_BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=U64)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}
KEPT_POWERS = 5 << 19


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept for the next run."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        factors = np.full(max(n, RUN_BYTES), base, U64)
        factors[0] = 1
        have = np.multiply.accumulate(factors)
        if n <= KEPT_POWERS:
            _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a finaliser with full avalanche)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


class Words(NamedTuple):
    """Words of ``rows`` texts in order: ``data[start:end]`` is word i of text ``row``."""

    rows: int
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.rows)


def runs(column: pa.Array, size: int = RUN_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of a text column of about ``size`` bytes with the index of their first row."""
    offsets = _offsets(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, column.slice(first, last - first)
        first = last


def _offsets(column: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    return np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1]


def split_words(column: pa.Array, lower: bool = True) -> Words:
    """Words of every text of a string column; NULL and blank texts have none."""
    empty = np.zeros(0, np.int64)
    if not len(column):
        return Words(0, empty, empty, empty, empty.astype(U64), np.zeros(0, np.uint8))
    offsets = _offsets(column).astype(np.int64)
    base, offsets = offsets[0], offsets - offsets[0]
    size = int(offsets[-1])
    if not size:
        return Words(len(column), empty, empty, empty, empty.astype(U64), np.zeros(0, np.uint8))
    data = np.frombuffer(column.buffers()[2], np.uint8)[base : base + size]
    inside = ~_SPACE[data]
    breaks = np.zeros(size + 1, bool)  # where one text ends and the next begins
    breaks[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | breaks[1:-1]
    ends[:-1] &= ~inside[1:] | breaks[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(size + 1, U64)
    np.cumsum(_BYTE_VALUES[_LOWER[data] if lower else data] * _power_table(_BASE, size), out=sums[1:])
    value = (sums[end] - sums[start]) * _power_table(_INVERSE, size)[start]
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(len(column), row, start, end, mix(value + (end - start).astype(U64)), data)


def count_words(column: pa.Array) -> np.ndarray:
    """Number of words of every text of a string column, without hashing them."""
    total = np.zeros(len(column), np.int64)
    for first, texts in runs(column):
        offsets = _offsets(texts).astype(np.int64)
        if offsets[-1] == offsets[0]:
            continue
        inside = ~_SPACE[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]]
        offsets -= offsets[0]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        filled = offsets[:-1][offsets[1:] > offsets[:-1]]
        begins[filled] = inside[filled]
        sums = np.concatenate([np.zeros(1, np.int64), np.cumsum(begins)])
        total[first : first + len(texts)] = sums[offsets[1:]] - sums[offsets[:-1]]
    return total


def ragged_index(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, .. (length[0] of them), start[1], .. as one array."""
    total = int(length.sum())
    before = np.cumsum(length) - length
    return np.arange(total) - np.repeat(before - start, length)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the distinct ``width``-word shingles of each text, sorted by row and hash.

    A text with fewer words has one shingle, its whole word sequence.
    """
    n = len(words.row)
    value = np.zeros(n, U64)
    length = np.zeros(n, U64)
    for k in range(min(width, n)):
        same = words.row[k:] == words.row[: n - k]
        value[: n - k] += np.where(same, words.hash[k:] * U64(2 * k + 1) ^ (words.hash[k:] >> U64(32 - k)), U64(0))
        length[: n - k] += same
    first = np.ones(n, bool)
    first[1:] = words.row[1:] != words.row[:-1]
    keep = (length == width) | first
    row, value = words.row[keep], mix(value[keep] * U64(_BASE) + length[keep])
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[fresh], value[fresh]
