"""Sets of word shingles of texts, as hashes, and their SuperMinHash signatures."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np

from quarry.llm.columns import mix64, slices

BYTES_AT_ONCE = 1 << 18
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
STEP = np.uint64(0x9E3779B97F4A7C15)
BASE = 0x2545F4914F6CDD1D  # odd, so that it can be divided by


@functools.cache
def _letters() -> np.ndarray:
    """A random number for each byte; A-Z have those of a-z."""
    codes = np.arange(256, dtype=np.uint64)
    codes[0x41:0x5B] += np.uint64(0x20)
    return mix64(codes + STEP)


@functools.lru_cache(maxsize=1)
def powers_of_base(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE to the power of 0 to n, and what undoes a product with each (all modulo 2^64)."""
    steps = np.full(n + 1, BASE, dtype=np.uint64)
    back = np.full(n + 1, pow(BASE, -1, 1 << 64), dtype=np.uint64)
    steps[0] = back[0] = 1
    return np.cumprod(steps), np.cumprod(back)


def word_hashes(data: np.ndarray, starts: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of neighbouring texts, and the number of words before each text and in all.
    Words are runs of bytes other than those marked in ``between`` (white space); A-Z count as a-z."""
    size = len(data)
    powers, back = powers_of_base(1 << max(18, int(size).bit_length()))
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_letters()[data] * powers[:size], out=sums[1:])
    inside = ~between[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = starts[(starts > 0) & (starts < size)]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    first, last = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return mix64((sums[last] - sums[first]) * back[first] + (last - first).astype(np.uint64)), np.searchsorted(first, starts)


def shingle_sets(data: np.ndarray, starts: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's different runs of ``words`` words.  A shorter text is one run; one
    without words has none."""
    for a, b in slices(starts, BYTES_AT_ONCE):
        hashes, before = word_hashes(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a])
        runs = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
        for n in range(words):
            runs = mix64(runs * STEP + hashes[n:n + len(runs)])
        for first, last in zip(before[:-1], before[1:]):
            if last - first >= words:
                yield np.unique(runs[first:last - words + 1])
            elif last > first:
                whole = np.zeros(1, dtype=np.uint64)
                for n in range(first, last):
                    whole = mix64(whole * STEP + hashes[n:n + 1] + np.uint64(1))
                yield whole
            else:
                yield np.zeros(0, dtype=np.uint64)


def signature(items: np.ndarray, size: int) -> np.ndarray:
    """The SuperMinHash signature of a set of hashes (not empty): ``size`` numbers, of which two sets share
    as large a part as of their items, on average.

    Each item walks through the places of the signature in a random order of its own and offers a number
    that grows with every step; a place keeps the smallest offer.  Once every place has an offer of the
    current step, later ones cannot win, so large sets are done after one or two steps.
    """
    best = np.full(size, np.iinfo(np.uint32).max, dtype=np.uint32)
    order, rows = None, np.arange(len(items))
    for step in range(size):
        draw = mix64(items + np.uint64((step + 1) * int(STEP) % 2**64))
        other = step + (((draw & np.uint64(0xFFFFFFFF)) * np.uint64(size - step)) >> np.uint64(32)).astype(np.int64)
        if step == 0:
            place, first = other, other
        else:
            if order is None:  # most sets never need it
                order = np.tile(np.arange(size, dtype=np.uint16), (len(items), 1))
                order[rows, first] = 0
            place = order[rows, other]
            order[rows, other] = order[:, step]
        np.minimum.at(best, place, (np.uint32(step << 20) + (draw >> np.uint64(44)).astype(np.uint32)))
        if best.max() < (step + 1) << 20:
            break
    return best


def band_hashes(sign: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each band of ``rows`` places of a signature."""
    bands = sign.reshape(-1, rows).astype(np.uint64)
    found = np.arange(len(bands), dtype=np.uint64)
    for column in bands.T:
        found = mix64(found * STEP + column)
    return found.view(np.int64)
