"""Signatures that two sets share whenever they are similar enough.

Sets of similar size are at a bounded Hamming distance if their Jaccard
similarity reaches the threshold.  The shingle domain is split into parts by
hash, more parts than can differ: two sets within the distance agree on some,
and each part gives a signature.

Parts that hold few shingles agree by chance.  Some parts are therefore spare,
and every set leaves out as many of its emptiest parts as there are spare ones.
Similar sets agree on one part more than that, so each keeps the fullest part on
which they agree.
"""

from __future__ import annotations

import numpy as np

from metergrid.llm.shingles import A, spread

#: Spare parts for each part that is needed. With more, parts are smaller; with fewer, more of them match by chance.
SPARE = 0.25


class Bands:
    """Set sizes in bands, for one similarity threshold in percent."""

    def __init__(self, percent: int) -> None:
        self.percent, self.tops = percent, [100 // percent]

    def of(self, size: int) -> int:
        while self.tops[-1] < size:
            self.tops.append((self.tops[-1] + 1) * 100 // self.percent)
        return int(np.searchsorted(self.tops, size))

    def distance(self, band: int) -> int:
        """The most elements in which two similar sets of up to this band's sizes can differ."""
        while len(self.tops) <= band:
            self.tops.append((self.tops[-1] + 1) * 100 // self.percent)
        return 2 * self.tops[band] * (100 - self.percent) // (100 + self.percent)

    def signatures(self, elements: np.ndarray) -> np.ndarray:
        """The signatures of a set of hashes, for its own band and for the next."""
        own = self.of(len(elements))
        return np.concatenate([signatures(elements, band, self.distance(band)) for band in (own, own + 1)])


def signatures(elements: np.ndarray, band: int, distance: int) -> np.ndarray:
    """One hash per part that is full enough, none where only equal sets are similar."""
    if not distance:
        return elements[:0]
    spare = int(np.ceil((distance + 1) * SPARE))
    parts = distance + 1 + spare
    part = ((spread(elements + np.uint64(band)) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    sums = np.zeros(parts, np.uint64)
    np.add.at(sums, part, spread(elements ^ A))
    held = np.bincount(part, minlength=parts)
    tags = np.uint64(band << 32) + np.arange(parts, dtype=np.uint64)
    return spread(tags * A + sums)[held >= np.partition(held, spare)[spare]]


def sketch(elements: np.ndarray) -> bytes:
    """A byte per part of the domain, which tells most parts apart that differ.

    There is a part for every one to two elements, and 64 at least.
    """
    parts = 1 << max(6, (len(elements) // 2).bit_length())
    mixed = spread(elements + A)
    out = np.zeros(parts, np.uint8)
    np.bitwise_xor.at(out, (mixed & np.uint64(parts - 1)).astype(np.int64), (mixed >> np.uint64(40)).astype(np.uint8))
    return out.tobytes()


def may_link(sizes: int, first: bytes, second: bytes, percent: int) -> bool:
    """False if two sets, of `sizes` elements together, are surely not similar.

    Each element that only one set holds changes one part at most.  The
    larger sketch is folded to the parts of the smaller one.
    """
    parts = min(len(first), len(second))
    a, b = (np.bitwise_xor.reduce(np.frombuffer(x, np.uint8).reshape(-1, parts)) for x in (first, second))
    return int(np.count_nonzero(a != b)) * (100 + percent) <= sizes * (100 - percent)
