"""Vectorised hashes of the words and byte windows of many texts at once.

Texts come as one byte buffer with offsets, which is how Arrow stores a string
column, so nothing here creates a Python object per text or word. Hashes are
64-bit and the same in every process.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# An odd multiplier has an inverse modulo 2**64, which makes a hash independent of its position.
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 1 << 20

# The ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# All ASCII characters but letters and digits.
PUNCTUATION = np.zeros(256, dtype=bool)
PUNCTUATION[[i for i in range(128) if not chr(i).isalnum()]] = True

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Powers:
    """Powers of the multiplier and of its inverse, made once per process and extended on demand."""

    up = np.empty(0, dtype=np.uint64)
    down = np.empty(0, dtype=np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(_INVERSE, n)
        return cls.up, cls.down


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any bits of the result can be used."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the offsets of its rows; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        column = column.cast(pa.large_binary())
    else:
        column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_large_binary(column.type) else "")
    _, offsets, data = column.buffers()
    n = len(column)
    if not n:
        return np.empty(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    bounds = np.frombuffer(offsets, dtype=np.int64, count=n + 1, offset=8 * column.offset)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_bounds(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each text's first word (one more at the end).

    A word is a longest run of bytes that are not separators; none spans two texts.
    """
    edge = np.ones(len(data) + 1, dtype=bool)
    gap = separators[data]
    edge[1:-1] = gap[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(edge[:-1] & ~gap)
    edge[:-1] = gap
    edge[offsets] = True
    after = np.flatnonzero(edge)
    ends = after[np.searchsorted(after, starts, side="right")]
    return starts, ends, np.searchsorted(starts, offsets)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """Hash of data[start:end] for ascending, non-overlapping ranges; A-Z as a-z if lower."""
    out = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        low = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, low + _BLOCK, side="right")))
        block = data[low : ends[upto - 1]]
        up, down = _Powers.of(len(block) + 1)
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        values = _LOWER[block] if lower else block.astype(np.uint64)
        np.cumsum((values + np.uint64(1)) * up[: len(block)], out=sums[1:])
        a, b = starts[done:upto] - low, ends[done:upto] - low
        out[done:upto] = (sums[b] - sums[a]) * down[a]
        done = upto
    return mix(out)


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of each window of so many bytes, by its start."""
    n = len(data) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.empty(n, dtype=np.uint64)
    for low in range(0, n, _BLOCK):
        block = data[low : min(low + _BLOCK, n) + width - 1]
        up, down = _Powers.of(len(block) + 1)
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum((block.astype(np.uint64) + np.uint64(1)) * up[: len(block)], out=sums[1:])
        m = len(block) - width + 1
        out[low : low + m] = (sums[width : width + m] - sums[:m]) * down[:m]
    return mix(out)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of so many successive words, from the words' hashes."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        out = out * np.uint64(_BASE) + words[i : i + n]
    return mix(out)
