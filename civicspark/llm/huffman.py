"""Canonical, length-limited Huffman codes and their packed bit streams.

No code is longer than ``limit`` bits, so one table with an entry for every
``limit``-bit value decodes any of them in a single look-up.  A stream notes
the bit offset of every ``STRIDE``-th symbol: the stretches between are
independent blocks, and all of them are decoded side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LIMIT = 16
STRIDE = 256


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Bits of the best code per symbol with none over ``limit`` (package-merge).

    Each level merges the symbols with pairs from the level before.  A symbol
    gets one bit for each level at which it is among those taken, and on every
    level these are the least frequent ones.
    """
    if len(counts) > 1 << limit:
        raise ValueError(f"{len(counts)} symbols don't fit codes of {limit} bits")
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(np.float64)
    lengths = np.zeros(len(counts), np.int64)
    if len(counts) == 1:
        return lengths + 1
    levels, pairs = [], np.zeros(0)
    for _ in range(limit):
        merged = np.concatenate((weights, pairs))
        by_weight = np.argsort(merged, kind="stable")
        levels.append(by_weight >= len(weights))
        merged = merged[by_weight]
        even = len(merged) // 2 * 2
        pairs = merged[0:even:2] + merged[1:even:2]
    take = 2 * len(weights) - 2
    for is_pair in reversed(levels):
        of_pairs = int(is_pair[:take].sum())
        lengths[order[:take - of_pairs]] += 1
        take = 2 * of_pairs
    return lengths


@dataclass
class Code:
    """A canonical code: ``symbols`` in the order of their codes, with their ``lengths``."""

    symbols: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, lengths: np.ndarray) -> Code:
        order = np.lexsort((symbols, lengths))
        return cls(symbols[order].astype(np.int64), lengths[order].astype(np.int64))

    def _starts(self) -> np.ndarray:
        """Each code, moved up to ``LIMIT`` bits; consecutive codes differ by their span."""
        spans = np.int64(1) << (LIMIT - self.lengths)
        return np.cumsum(spans) - spans

    def encoder(self) -> tuple[np.ndarray, np.ndarray]:
        """Per symbol, its code and the bits it takes."""
        size = int(self.symbols.max(initial=-1)) + 1
        codes, bits = np.zeros(size, np.int64), np.zeros(size, np.int64)
        codes[self.symbols], bits[self.symbols] = self._starts() >> (LIMIT - self.lengths), self.lengths
        return codes, bits

    def decoder(self) -> tuple[np.ndarray, np.ndarray]:
        """Per value of ``LIMIT`` bits, the symbol that it starts with and the bits it takes."""
        spans = np.int64(1) << (LIMIT - self.lengths)
        pad = (1 << LIMIT) - int(spans.sum())
        symbols = np.concatenate((np.repeat(self.symbols, spans), np.zeros(pad, np.int64)))
        return symbols.astype(np.uint32), np.concatenate((np.repeat(self.lengths, spans), np.ones(pad, np.int64)))


def pack(symbols: np.ndarray, sizes: np.ndarray, encoder: tuple[np.ndarray, np.ndarray]
         ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Streams of several symbol runs, each of ``sizes[i]`` symbols and from a full byte on.

    Returns all bytes, the bytes of each run, the bit offset of every
    ``STRIDE``-th symbol within its run, and how many of these each run has.
    """
    codes, bits = encoder[0][symbols], encoder[1][symbols]
    ends = np.cumsum(sizes)
    upto = np.concatenate(([0], np.cumsum(bits)))
    run_bits = upto[ends] - upto[ends - sizes]
    run_bytes = (run_bits + 7) // 8
    run_start = (np.cumsum(run_bytes) - run_bytes) * 8
    within = upto[:-1] - np.repeat(upto[ends - sizes], sizes)
    at = within + np.repeat(run_start, sizes)
    total = int(run_bytes.sum())
    # A code of 16 bits or fewer touches three bytes; no two codes share a bit, so sums join them.
    spread = codes << (24 - bits - (at & 7))
    out = sum(np.bincount((at >> 3) + k, spread >> (16 - 8 * k) & 255, total + 3) for k in range(3))
    order = np.arange(len(symbols)) - np.repeat(ends - sizes, sizes)
    return out[:total].astype(np.uint8), run_bytes, within[order % STRIDE == 0], -(-sizes // STRIDE)


def unpack(data: np.ndarray, run_start: np.ndarray, sizes: np.ndarray, marks: np.ndarray,
           decoder: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The symbols of all runs: every block between two marks is decoded in step with the others."""
    blocks = -(-sizes // STRIDE)
    run = np.repeat(np.arange(len(sizes)), blocks)
    block = np.arange(len(run)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    left = np.minimum(STRIDE, sizes[run] - block * STRIDE)
    to = np.repeat(np.cumsum(sizes) - sizes, blocks) + block * STRIDE
    longest_first = np.argsort(-left, kind="stable")
    left, to = left[longest_first], to[longest_first]
    at = (marks + np.repeat(run_start, blocks) * 8)[longest_first]
    data = np.concatenate((data, np.zeros(4, np.uint8))).astype(np.uint32)
    window = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    out = np.zeros(int(sizes.sum()), np.uint32)
    running = len(left) - np.searchsorted(left[::-1], np.arange(STRIDE), side="right")
    for step in range(int(left.max(initial=0))):
        n = running[step]
        here = at[:n]
        value = window[here >> 3] >> (8 - (here & 7)).astype(np.uint32) & 0xFFFF
        out[to[:n] + step] = decoder[0][value]
        here += decoder[1][value]
    return out
