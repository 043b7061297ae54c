"""Vectorized scanning of text columns inside Arrow batches.

A batch's string column is one buffer of UTF-8 bytes, so words, n-grams and
seeds of many documents are found with a few array operations per block of
text instead of a Python loop per word.  Words are runs of bytes that are not
separators; every separator used here is an ASCII byte, which never occurs
inside a multi-byte character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32  # A-Z to a-z

# Bytes of words: everything but space and the control characters 9 to 13.
SPACED = np.ones(256, dtype=bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False
# Bytes of words: ASCII letters and digits and all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_powers: dict[str, np.ndarray] = {}


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash base and of its inverse, modulo 2^64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, BLOCK + 4096)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            p = np.full(size, base, dtype=np.uint64)
            p[0] = 1
            _powers[name] = np.multiply.accumulate(p)
    return _powers["up"], _powers["down"]


def range_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each pair; equal content, equal hash.

    Ranges are in order of start.  Works through blocks, so that memory stays
    bounded for long inputs with short ranges.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        at = int(starts[i])
        j = max(i + 1, int(np.searchsorted(starts, at + BLOCK)))
        s, e = starts[i:j] - at, ends[i:j] - at
        top = int(e.max())
        up, down = _power(top + 1)
        sums = np.zeros(top + 1, dtype=np.uint64)
        np.cumsum(values[at : at + top] * up[:top], out=sums[1:])
        out[i:j] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        i = j
    return out


def text_blocks(column: pa.Array, limit: int = BLOCK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets of its rows) for runs of rows of about ``limit`` bytes.

    A longer text forms a block of its own.  NULL counts as empty text.
    """
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    off = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = min(n, max(i + 1, int(np.searchsorted(off, off[i] + limit, side="right")) - 1))
        yield i, raw[off[i] : off[j]], off[i : j + 1] - off[i]
        i = j


def words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the rows' offsets among the words."""
    inside = word_bytes[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after[offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return range_hash(_ByteValues(data), starts, ends)


class _ByteValues:
    """Looks byte values up slice by slice, so that a long text is never expanded whole."""

    def __init__(self, data: np.ndarray):
        self.data = data

    def __getitem__(self, part: slice) -> np.ndarray:
        return BYTE_VALUES[self.data[part]]


def ngram_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Hash of each ``n`` consecutive values (those that cross rows included)."""
    if len(values) < n:
        return np.zeros(0, dtype=np.uint64)
    out, have = values, 1
    while have < n:  # append the same hashes shifted, or a single value
        more, by = (out, have) if 2 * have <= n else (values, 1)
        size = len(values) - have - by + 1
        out = out[:size] * np.uint64(pow(_BASE, by, 1 << 64))
        out += more[have : have + size]
        have += by
    return mix(out)


def inner_starts(offsets: np.ndarray, n: int, size: int) -> np.ndarray:
    """Mask over n-gram starts: True where all ``n`` values belong to one row."""
    change = np.zeros(size + 1, dtype=np.int32)
    lo = offsets[:-1]
    hi = offsets[1:] - n + 1
    ok = hi > lo
    np.add.at(change, lo[ok], 1)
    np.add.at(change, hi[ok], -1)
    return np.cumsum(change[:-1]) > 0


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Mask of the positions inside any of the ranges."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True."""
    edge = np.diff(np.concatenate(([False], mask, [False])).astype(np.int8))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
