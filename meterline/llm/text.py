"""Tokenising and hashing whole batches of texts with numpy.

Operators that read text in Arrow batches share these helpers.  They work on
the UTF-8 bytes of many documents at once, so that no Python code runs per
word.  A text is never cut: batches are split between documents only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; the temporary arrays take about 40 times that.
BLOCK_BYTES = 1 << 20

# White space that separates words: the space and the characters 9 to 13.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# 1: letters, digits and every byte of a non-ASCII character; 2: other signs; 0: white space and controls.
_KIND = np.full(256, 2, dtype=np.uint8)
_KIND[:33] = 0
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1

_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, up to ``n`` of them."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        _powers[:] = []
        for base in (_BASE, _INVERSE):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers.append(np.multiply.accumulate(table))
    return _powers


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of splitmix64)."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of whole texts of about ``limit`` bytes.

    Yields (first row, end row, bytes, offsets): row ``first + i`` holds
    ``bytes[offsets[i]:offsets[i + 1]]``.  Null texts are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + n + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(n, max(end, first + 1))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def hash_runs(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of each run of codes, which are 0 outside the runs."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    power, inverse = _power_tables(len(codes) + 1)
    sums = np.add.reduceat(codes * power[: len(codes)], starts)
    return mix(sums * inverse[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the white-space separated words of each text, with A-Z
    lower-cased, and the words' offsets: text ``i`` has the words
    ``offsets[i]`` to ``offsets[i + 1]``."""
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at_text = offsets[:-1][offsets[:-1] < len(data)]
    begins[at_text] = inside[at_text]
    starts = np.flatnonzero(begins)
    codes = _BYTE_CODES[_LOWER[data]]
    codes[~inside] = 0
    return hash_runs(codes, starts), np.searchsorted(starts, offsets)


def token_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``word_hashes``, but case counts, and runs of letters or digits and
    runs of other signs are tokens of their own."""
    kind = _KIND[data]
    begins = kind > 0
    begins[1:] &= kind[1:] != kind[:-1]
    at_text = offsets[:-1][offsets[:-1] < len(data)]
    begins[at_text] = kind[at_text] > 0
    starts = np.flatnonzero(begins)
    codes = _BYTE_CODES[data]
    codes[kind == 0] = 0
    return hash_runs(codes, starts), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of each text, with offsets.

    A text with fewer words than that has one shingle, its whole sequence;
    one without words has none.
    """
    counts = np.diff(offsets)
    n = len(words)
    rolled = np.zeros(max(0, n - size + 1), dtype=np.uint64)
    for k in range(size):
        rolled += mix(words[k : k + len(rolled)], k + 1)
    out_counts = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    out_offsets = np.concatenate(([0], np.cumsum(out_counts)))
    owner = np.repeat(np.arange(len(counts)), out_counts)
    at = np.arange(out_offsets[-1]) - out_offsets[owner] + offsets[owner]
    short = (counts < size) & (counts > 0)
    out = np.zeros(len(at), dtype=np.uint64)
    full = ~short[owner]
    out[full] = mix(rolled[at[full]])
    for i in np.flatnonzero(short):
        own = words[offsets[i] : offsets[i + 1]]
        total = sum(int(mix(own[k : k + 1], k + 1)[0]) for k in range(len(own))) + len(own)
        out[out_offsets[i]] = mix(np.array([total & 0xFFFFFFFFFFFFFFFF], dtype=np.uint64), 99)[0]
    return out, out_offsets
