"""Vectorised fingerprints of words and byte ranges, for use inside tasks.

A text is read as its UTF-8 bytes. The fingerprint of a byte range is a polynomial over a
table of random 64-bit values, taken modulo 2**64 from prefix sums, so every range of a
text costs the same few array operations whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_U64 = np.uint64
_VALUES = np.random.default_rng(20260302).integers(1, 2**63, 256, dtype=np.uint64) * _U64(2) + _U64(1)
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 2**64)
_tables: dict[int, np.ndarray] = {}

# Bytes that separate words: space and the control characters tab to carriage return.
BLANKS = np.zeros(256, dtype=bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, from a table that doubles when it is too short."""
    table = _tables.get(base)
    if table is None:
        table = np.ones(1, dtype=np.uint64)
    while len(table) < n:
        table = np.concatenate([table, table * _U64(pow(base, len(table), 2**64))])
    _tables[base] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of every value over all 64 bits (a bijection)."""
    x = x ^ (x >> _U64(30))
    x = x * _U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U64(27))
    x = x * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Weighted prefix sums of 64-bit values, for `range_hash`."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of the ranges [start, end) of the values behind `sums`."""
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(sums))[starts])


def byte_values(data: np.ndarray) -> np.ndarray:
    """The random 64-bit value of each byte."""
    return _VALUES[data]


def word_spans(data: np.ndarray, separators: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every maximal run of bytes that are not separators."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    np.logical_not(separators[data], out=inside[1:-1].view(bool))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit fingerprint per word."""
    return range_hash(prefix_sums(byte_values(data)), starts, ends)


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints of every run of `length` consecutive words, by its first word."""
    if len(hashes) < length:
        return np.zeros(0, dtype=np.uint64)
    starts = np.arange(len(hashes) - length + 1)
    return range_hash(prefix_sums(hashes), starts, starts + length)


def chunks(texts: list[bytes], size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that hold about `size` bytes, or one longer text."""
    first = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > size:
            yield first, i
            first, total = i, 0
        total += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every `width` consecutive values, by their first index."""
    if len(values) < width:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[: len(values) - width + 1], forward[width - 1 : len(values)])


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in short batches, so that few texts at a time exist as Python objects."""
    for batch in batches:
        for low in range(0, batch.num_rows, rows):
            yield batch.slice(low, rows)
