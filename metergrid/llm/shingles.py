"""Hashed word shingles of whole texts, many texts at a time."""

from __future__ import annotations

import numpy as np

#: Bytes as words are compared: A to Z in lower case; the blanks that part words are 0.
FOLDED = np.array([0 if b == 32 or 9 <= b <= 13 else b | 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64)
#: Random odd factors by place in a word; bytes a whole table apart share one.
PLACES = np.random.default_rng(4).integers(0, 1 << 63, 4096, np.uint64) * np.uint64(2) + np.uint64(1)
A, B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def spread(x: np.ndarray) -> np.ndarray:
    """Mixes 64-bit values so that all their bits depend on each other."""
    x = (x ^ (x >> np.uint64(31))) * A
    x = (x ^ (x >> np.uint64(29))) * B
    return x ^ (x >> np.uint64(32))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of all texts, and where each text's words begin and end among them."""
    framed = [t.encode() + b" " for t in texts]
    raw = FOLDED[np.frombuffer(b"".join(framed), np.uint8)]
    inside = raw > 0
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    bounds = np.searchsorted(starts, np.cumsum([0, *map(len, framed)]))
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    place = np.arange(len(raw)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(raw)]])))
    return spread(np.add.reduceat(raw * PLACES[place & 4095], starts)), bounds


def shingle_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of every text's shingles of `size` words.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    words, bounds = word_hashes(texts)
    rolled = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i in range(size):
        rolled = spread(rolled * A + words[i : i + len(rolled)])
    sets = []
    for a, b in zip(bounds, bounds[1:], strict=False):
        if b - a >= size:
            sets.append(np.unique(rolled[a : b - size + 1]))
        elif b > a:
            whole = np.full(1, b - a, np.uint64)
            for word in words[a:b]:
                whole = spread(whole * A + word)
            sets.append(whole)
        else:
            sets.append(rolled[:0])
    return sets
