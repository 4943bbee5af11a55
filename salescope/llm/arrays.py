"""Numpy helpers for many texts held one after another: words, rolling hashes, window minima."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes worked on at a time; bounds a task's memory whatever the size of its batches.
SLICE_BYTES = 500_000
#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_random = np.random.default_rng(20240229)
BYTE_CODES = _random.integers(1, 2**63, 256, np.uint64)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts record batches into runs of rows with about ``slice_bytes`` of text each. A longer text
    is whole and alone in its run."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        run = (np.cumsum(size) - size // 2) // slice_bytes
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(size)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if end > start:
                yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All (UTF-8) bytes of the texts one after another, and where each text starts, plus the end.
    Null counts as empty."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of the first word of each text, plus the
    number of words. Words are runs of bytes that are not ``IS_SPACE``, within one text."""
    inside = ~IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[edges] = inside[edges]
    edges = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    last[edges] = inside[edges]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit integers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHash:
    """Hashes of any spans of one sequence of 64-bit codes, each in constant time.

    Prefix sums of ``code * base**position`` modulo 2**64; dividing by ``base**start`` (a product
    with the inverse, as the base is odd) makes equal spans equal wherever they stand."""

    def __init__(self, codes: np.ndarray, base: int = 0x9E3779B97F4A7C15) -> None:
        self.inverse = _powers(pow(base, -1, 2**64), len(codes))
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _powers(base, len(codes))[: len(codes)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every span of ``length`` codes, in order."""
        n = max(len(self.sums) - length, 0)
        return mix((self.sums[length:] - self.sums[:n]) * self.inverse[:n]) if n else np.zeros(0, np.uint64)


_power_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n`` modulo 2**64; tables for texts of usual length are kept."""
    table = _power_tables.get(base)
    if table is None or len(table) <= n:
        table = np.full(1 << n.bit_length(), base, np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if n <= 2 * SLICE_BYTES:
            _power_tables[base] = table
    return table[: n + 1]


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    reach, low = 1, values
    while reach * 2 <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    return np.minimum(low[:n], low[width - reach : width - reach + n])


def anchored_paths(grams: np.ndarray, width: int, starts: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Compacts the windows of many texts into paths of neighbours that share an anchor.

    ``grams`` are hashes of short token runs; a window starts at each of ``starts`` and covers ``width``
    of them. Its anchor is the gram with the smallest hash (the first of equals), which depends on
    the window's tokens alone: equal windows have equal anchors wherever they stand. ``first`` holds
    the text of each start. Returns the first start, number of windows, and anchor of every path."""
    low_bits = np.uint64((1 << 24) - 1)
    place = np.arange(len(grams), dtype=np.uint64) & low_bits
    least = window_minima(grams & ~low_bits | place, width)[starts]
    anchor = starts + ((least - starts.astype(np.uint64)) & low_bits).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(anchor) != 0) | (np.diff(starts) != 1) | (np.diff(first) != 0)
    at = np.flatnonzero(new)
    return starts[at], np.diff(at, append=len(starts)), grams[anchor[at]]
