"""Hashes of the word shingles of many texts at once, as numpy arrays.

Words are what ASCII white space separates, with A to Z in lower case. A hash
has 64 bits; two different shingles share one with a chance of 2^-64.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_FORM = bytes(32 if c == 32 or 9 <= c <= 13 else c + 32 if 65 <= c <= 90 else c for c in range(256))
_BASE = 0x9E3779B97F4A7C15
_AT_ONCE = 1 << 20
WORD = 1 << 64


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; a one-to-one map."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def multipliers(count: int, seed: int = 1) -> np.ndarray:
    """Odd 64-bit numbers that depend on the seed only."""
    return mixed(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed)) | np.uint64(1)


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers and their inverses modulo 2^64."""
    forth = np.full(length, _BASE, np.uint64)
    back = np.full(length, pow(_BASE, -1, WORD), np.uint64)
    forth[0] = back[0] = 1
    return np.multiply.accumulate(forth), np.multiply.accumulate(back)


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and where each text's words begin (one entry more than texts)."""
    raw = [(text or "").encode() for text in texts]
    data = (b" ".join(raw) + b" ").translate(_FORM)
    hashes, places, low = [], [], 0
    while low < len(data):
        high = data.rfind(b" ", low, low + _AT_ONCE) + 1 or data.find(b" ", low) + 1
        part = np.frombuffer(data, np.uint8, high - low, low)
        forth, back = _powers(max(_AT_ONCE, 1 << (high - low).bit_length()))
        edges = np.flatnonzero(np.diff((part != 32).view(np.int8), prepend=np.int8(0)))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * forth[: len(part)], out=sums[1:])
        hashes.append(mixed((sums[ends] - sums[starts]) * back[starts]))
        places.append(starts + low)
        low = high
    begins = np.cumsum([0, *[len(text) + 1 for text in raw]])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), begins)


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every ``size`` words in a row, in order, and where each text's begin.

    A text with fewer words has all of them as its one shingle; one without words has none.
    """
    counts = np.diff(offsets)
    held = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begins = np.concatenate(([0], np.cumsum(held)))
    factors = multipliers(size, seed=77)
    padded = np.concatenate((hashes, np.zeros(size, np.uint64)))
    first = np.repeat(offsets[:-1] - begins[:-1], held) + np.arange(begins[-1])
    total = np.zeros(len(first), np.uint64)
    last = np.repeat(offsets[1:], held)
    for k in range(size):
        inside = first + k < last
        total += np.where(inside, padded[first + k] * factors[k], np.uint64(0))
    return mixed(total + np.uint64(size)), begins


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    values, begins = shingles(*word_hashes(texts), size)
    return [np.unique(values[a:b]) for a, b in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True)]
