"""Static binary-fuse filters: about nine bits for each key of a set that no longer changes.

A filter says "no" only to keys outside the set, and "perhaps" to one in 256 of those.  Each key owns
three cells in neighbouring segments, and the exclusive or of the three is the key's fingerprint.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from quarry.llm.columns import mix64


class FuseFilter(NamedTuple):
    seed: int
    segment: int  # cells in a segment, a power of two
    cells: bytes

    def might_hold(self, keys: np.ndarray) -> np.ndarray:
        cells = np.frombuffer(self.cells, dtype=np.uint8)
        slots, prints = _places(keys, self.seed, self.segment, len(cells))
        return np.bitwise_xor.reduce(cells[slots], axis=0) == prints


def _places(keys: np.ndarray, seed: int, segment: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The three cells of each key, and its fingerprint."""
    h = mix64(keys + np.uint64(seed))
    starts = np.uint64(size - 2 * segment)
    first = ((h >> np.uint64(32)) * starts) >> np.uint64(32)
    low = np.uint64(segment - 1)
    slots = np.stack([first,
                      (first + np.uint64(segment)) ^ ((h >> np.uint64(18)) & low),
                      (first + np.uint64(2 * segment)) ^ (h & low)]).astype(np.int64)
    return slots, mix64(h).astype(np.uint8)


def build(keys: np.ndarray) -> FuseFilter:
    """The filter of these keys (uint64, repeats allowed).

    Keys that have a cell to themselves are set aside, which frees cells for others, until none is
    left; then the cells are filled in the opposite order.  A seed that gets stuck is replaced.
    """
    keys = np.unique(keys)
    n = max(2, len(keys))
    segment = 1 << max(2, int(math.log(n) / math.log(3.33) + 2.25))
    room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    size = (max(1, math.ceil(room / segment) - 2) + 2) * segment
    for seed in range(1, 1000):
        slots, prints = _places(keys, seed * 0x9E3779B97F4A7C15 % 2**64, segment, size)
        left, order = np.arange(len(keys)), []
        while len(left):
            alone = np.bincount(slots[:, left].ravel(), minlength=size)[slots[:, left]] == 1
            free = alone.any(axis=0)
            if not free.any():
                break
            order.append((left[free], slots[alone.argmax(axis=0)[free], left[free]]))
            left = left[~free]
        if len(left):
            continue
        cells = np.zeros(size, dtype=np.uint8)
        for chosen, cell in reversed(order):
            cells[cell] = prints[chosen] ^ np.bitwise_xor.reduce(cells[slots[:, chosen]], axis=0)
        return FuseFilter(seed * 0x9E3779B97F4A7C15 % 2**64, segment, cells.tobytes())
    raise RuntimeError("no seed separates these keys")
