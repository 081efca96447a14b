"""Hashes of all words, or of all runs of symbols, of many texts at once.

A polynomial over a whole array is summed up once; the hash of any stretch is
then the difference of two sums, divided by the power it starts at.  Arithmetic
is modulo 2**64, where every odd number has an inverse.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mixed(x: np.ndarray) -> np.ndarray:
    """Each value spread over all 64 bits."""
    x = x ^ x >> np.uint64(32)
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


#: A random value for each byte.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def _powers(n: int) -> list[np.ndarray]:
    if len(_POWERS[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n * 5 // 4, base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps)
    return _POWERS


def stretches(symbols: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """The hash of ``symbols[start:end]`` for every pair of the two arrays, or slices, of positions."""
    up, down = _powers(len(symbols) + 1)
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * up[:len(symbols)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[:len(sums)][starts])


def text_bytes(cells: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text ends (a zero first)."""
    ends = np.frombuffer(cells.buffers()[1], np.int32)[cells.offset:cells.offset + len(cells) + 1].astype(np.int64)
    return np.frombuffer(cells.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def word_spans(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word starts and ends, and how many words come before the end of each text (a zero first)."""
    inside = ~_IS_SPACE[data]
    begins, stops = inside.copy(), np.append(inside, False)
    begins[1:] &= ~inside[:-1]
    edges = ends[1:-1][ends[1:-1] < len(data)]
    begins[edges] |= inside[edges]  # a text's first word starts with it
    stops = np.flatnonzero(np.append(begins[1:] | ~inside[1:], True) & inside) + 1 if len(data) else np.zeros(0, np.int64)
    starts = np.flatnonzero(begins)
    return starts, stops, np.searchsorted(starts, ends)
