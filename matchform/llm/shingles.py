"""Hashes of runs of words, for many runs at once."""

from __future__ import annotations

import numpy as np

BASE = 0x100000001B3
_powers = {BASE: np.ones(1, np.uint64), pow(BASE, -1, 1 << 64): np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    if len(_powers[base]) < n:
        factors = np.full(2 * n, base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, each to a number of its own."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def run_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive words; none if there are fewer."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    text = np.frombuffer(b" ".join(words), np.uint8).astype(np.uint64) + np.uint64(1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(text * _power(BASE, len(text)), dtype=np.uint64)])
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - size + 1]
    return mix((sums[ends[size - 1 :]] - sums[starts]) * _power(pow(BASE, -1, 1 << 64), len(text) + 1)[starts])
