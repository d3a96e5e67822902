"""Vectorised polynomial hashes of substrings of byte texts."""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class PrefixHash:
    """Hashes of any substrings of a byte array, from hashes of its prefixes.

    Equal substrings have equal hashes, wherever they start. Arithmetic is modulo 2**64.
    """

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        powers = np.full(n, BASE)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=self.sums[1:])
        self.unshift = np.full(n, INVERSE)
        self.unshift[0] = 1
        np.cumprod(self.unshift, out=self.unshift)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Unmixed hashes of the substrings from ``start`` up to ``end``."""
        return (self.sums[end] - self.sums[start]) * self.unshift[start]
