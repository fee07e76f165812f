"""Byte-pair encoding of many words at once, by dynamic programming over prefixes.

The encoding of a prefix is the encoding of a shorter prefix plus one piece,
and that last piece is the only one that merging would leave beside its
neighbour.  So one left-to-right pass over a word finds the last piece, and
with it the token count, of every prefix.  Words of equal length advance
together as the rows of one matrix: the hashes of their substrings are looked
up among the sorted hashes of all pieces, and the piece that fits is kept as
the back pointer of its position.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)
END = np.uint64(0xD6E8FEB86659FD93)
ABSENT = np.iinfo(np.int64).max
#: Letters of words held in one matrix, which bounds the memory of a step.
CELLS = 400_000


def mixed(codes: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit value for every character code."""
    x = (codes.astype(np.uint64) + np.uint64(1)) * MIX
    return x ^ (x >> np.uint64(29))


def text_hash(text: str, closed: bool = False) -> int:
    total = np.zeros(1, np.uint64)
    for code in mixed(np.frombuffer(text.encode("utf-32-le"), np.uint32)):
        total = total * BASE + code
    return int((total + END * np.uint64(closed))[0])


@dataclass
class Sorted:
    """A lookup from 64-bit keys to ids, as a sorted array with its values.

    Most keys asked for are absent; a table of hash bits turns those away
    before the binary search.
    """

    keys: np.ndarray
    values: np.ndarray
    seen: np.ndarray

    @classmethod
    def of(cls, items: dict[int, int], kind: type) -> Sorted:
        keys = np.fromiter(items.keys(), kind, len(items))
        order = np.argsort(keys)
        seen = np.zeros(1 << 21, bool)
        seen[cls.bits(keys)] = True
        return cls(keys[order], np.fromiter(items.values(), np.int64, len(items))[order], seen)

    @staticmethod
    def bits(keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * MIX >> np.uint64(43)).view(np.int64)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The value of every key, -1 where it is absent."""
        found = np.full(wanted.shape, -1)
        may = np.nonzero(self.seen[self.bits(wanted)])
        some = wanted[may]
        at = np.minimum(np.searchsorted(self.keys, some), len(self.keys) - 1)
        found[may] = np.where(self.keys[at] == some, self.values[at], -1)
        return found


@dataclass
class Merges:
    """Pieces and merge rules of one vocabulary; its size bounds what is sent to tasks.

    `rank` orders the merges, the smallest first; single characters have -1.
    `left` and `right` are the two parts of a piece as they stood before its
    last merge.  `closed` holds the pieces that may only end a word, for
    vocabularies that mark word ends, and is None for others.  The id
    `unknown` stands for a character outside the vocabulary.
    """

    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pairs: Sorted
    open: Sorted
    closed: Sorted | None
    longest: int
    met: tuple[np.ndarray, np.ndarray] | None = None

    @property
    def unknown(self) -> int:
        return len(self.rank) - 1

    def fit(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """`stays`, remembered for the pairs met most recently: texts repeat them often."""
        if self.met is None:
            self.met = np.full(1 << 20, -1), np.zeros(1 << 20, bool)
        keys, answers = self.met
        pairs = first * len(self.rank) + second
        slots = (pairs.view(np.uint64) * MIX >> np.uint64(44)).view(np.int64)
        good = answers[slots]
        new = np.nonzero(keys[slots] != pairs)[0]
        good[new] = self.stays(first[new], second[new])
        order = np.unique(slots[new], return_index=True)[1]
        keys[slots[new[order]]], answers[slots[new[order]]] = pairs[new[order]], good[new[order]]
        return good

    def stays(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether merging leaves each two neighbouring pieces as they are.

        The merges inside both pieces are undone, the latest first.  If the
        two parts that then touch could have merged sooner, they would have.
        Of merges with equal rank the leftmost comes first.
        """
        good = np.ones(len(first), bool)
        live = np.arange(len(first))
        first, second, limit = first.copy(), second.copy(), np.full(len(first), ABSENT)
        while len(live):
            joined = self.pairs.find(first * len(self.rank) + second)
            bad = (joined >= 0) & (self.rank[joined] < limit)
            good[live[bad]] = False
            a, b = self.rank[first], self.rank[second]
            go = ~bad & ((a >= 0) | (b >= 0))
            live, first, second, a, b = live[go], first[go], second[go], a[go], b[go]
            undo = a > b
            limit = np.where(undo, a, b + 1)
            first, second = np.where(undo, self.right[first], first), np.where(undo, second, self.left[second])
        return good

    def _last(self, table: Sorted, sums: np.ndarray, powers: np.ndarray, last: np.ndarray, end: int, mark: np.uint64) -> tuple[np.ndarray, np.ndarray]:
        """The piece that ends at `end` in every word, and its length (0 where none fits)."""
        spans = np.arange(1, min(end, self.longest) + 1)
        starts = end - spans
        pieces = table.find(sums[:, end, None] - sums[:, starts] * powers[spans] + mark)
        if not mark:
            pieces[:, 0] = np.where(pieces[:, 0] < 0, self.unknown, pieces[:, 0])
        row, col = np.nonzero(pieces >= 0)
        before, piece = last[row, starts[col]], pieces[row, col]
        fits = before < 0
        fits[~fits] = self.fit(before[~fits], piece[~fits])
        best = np.zeros(len(sums), np.int64)
        np.maximum.at(best, row[fits], spans[col[fits]])
        return pieces[np.arange(len(sums)), best - 1], best

    def _advance(self, codes: np.ndarray, every: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Last pieces, their lengths and token counts at every prefix of equally long words.

        Without `every`, a vocabulary that marks word ends counts only the
        whole word as an ended one.
        """
        words, length = codes.shape
        sums, powers = np.zeros((words, length + 1), np.uint64), np.ones(length + 1, np.uint64)
        for i, column in enumerate(mixed(codes).T):
            sums[:, i + 1] = sums[:, i] * BASE + column
        powers[1:] = BASE
        powers = np.cumprod(powers, dtype=np.uint64)
        last, back, count = (np.full((words, length + 1), x, np.int64) for x in (-1, 0, 0))
        ended = np.zeros((words, length + 1), np.int64)
        rows = np.arange(words)
        for end in range(1, length + 1):
            last[:, end], back[:, end] = self._last(self.open, sums, powers, last, end, np.uint64(0))
            count[:, end] = count[rows, end - back[:, end]] + 1
            if self.closed and (every or end == length):
                _, span = self._last(self.closed, sums, powers, last, end, END)
                ended[:, end] = count[rows, end - span] + 1
        return last, back, ended if self.closed else count

    def _batches(self, words: Iterable[str]) -> Iterable[tuple[list[str], np.ndarray]]:
        by_length: dict[int, list[str]] = {}
        for word in words:
            by_length.setdefault(len(word), []).append(word)
        for length, group in by_length.items():
            step = max(1, CELLS // max(length, 1))
            for i in range(0, len(group), step):
                part = group[i : i + step]
                yield part, np.frombuffer("".join(part).encode("utf-32-le"), np.uint32).reshape(len(part), length)

    def counts(self, words: Iterable[str]) -> Iterable[tuple[str, int]]:
        """The token count of every word."""
        for part, codes in self._batches(words):
            yield from zip(part, self._advance(codes, every=False)[2][:, -1].tolist(), strict=True)

    def prefix_counts(self, words: Iterable[str]) -> Iterable[tuple[str, np.ndarray]]:
        """For every word the token counts of its prefixes, from the empty one to the whole."""
        for part, codes in self._batches(words):
            yield from zip(part, self._advance(codes)[2].astype(np.int32), strict=True)

    def encode(self, words: Iterable[str]) -> Iterable[tuple[str, list[int]]]:
        """The piece ids of every word, `unknown` for characters without a piece."""
        for part, codes in self._batches(words):
            last, back, count = self._advance(codes)
            length, rows = codes.shape[1], np.arange(len(part))
            out = np.zeros((len(part), int(count[:, length].max(initial=0))), np.int64)
            at, slot = np.full(len(part), length), count[:, length] - 1
            while len(rows):
                out[rows, slot[rows]] = last[rows, at[rows]]
                at[rows] -= back[rows, at[rows]]
                slot[rows] -= 1
                rows = rows[at[rows] > 0]
            for word, ids, n in zip(part, out.tolist(), count[:, length].tolist(), strict=True):
                yield word, ids[:n]
