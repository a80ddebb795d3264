"""Hashes of many stretches of a text at once, with numpy."""

from __future__ import annotations

import functools

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)


@functools.lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    return (np.multiply.accumulate(np.full(n, _BASE, np.uint64)),
            np.multiply.accumulate(np.full(n, inverse, np.uint64)))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of ``x`` over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Stretches:
    """Hashes stretches of ``data`` (bytes as uint8); equal stretches have equal hashes."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(16, len(data).bit_length())
        powers, self.inverse = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * powers[:len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        sums = self.sums[ends] - self.sums[starts]
        return mix(sums * (self.inverse[:len(self.sums)][starts]))
