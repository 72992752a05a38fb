"""Similar sets within a block, found with a signature tree.

The sets are ordered by size and cut into a tree.  Every node holds the
OR-combined bitmaps of its sets and the range of their sizes.  Pairs of nodes
are followed down together, and a pair is given up as soon as no two of its
sets can overlap enough: because of their sizes, or because too few bits are
set in both bitmaps.  The pairs of single sets that remain are compared
exactly.

Only groups are wanted, not all pairs: sets already known to be connected
aren't compared again, and a pair of nodes that lies within one group is
given up too.  In a block of near copies, comparing all with the first one
usually settles everything.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BITS, FAN = 2048, 8
#: Pairs of nodes looked at together.
LOT = 1024


def similar(overlap: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether an overlap makes up ``percent`` of the union; ``sizes`` adds both sets' sizes."""
    return 100 * overlap >= percent * (sizes - overlap)


def bitmap(values: np.ndarray) -> np.ndarray:
    bits = np.zeros(BITS, bool)
    bits[(values & np.uint64(BITS - 1)).astype(np.int64)] = True
    return np.packbits(bits).view(np.uint64)


class Tree:
    """Nodes by level, the single sets first; node i covers sets i*FAN**level onwards."""

    def __init__(self, sets: list[np.ndarray]):
        bits = np.array([bitmap(s) for s in sets])
        sizes = np.array([len(s) for s in sets])
        # Shingles that share a bit with another of their set: a bitmap hides at most so many.
        hidden = sizes - np.bitwise_count(bits).sum(axis=1)
        self.levels = [(bits, sizes, sizes, hidden)]
        while len(self.levels[-1][0]) > 1:
            bits, low, high, hidden = self.levels[-1]
            cuts = np.arange(0, len(bits), FAN)
            self.levels.append((np.bitwise_or.reduceat(bits, cuts), np.minimum.reduceat(low, cuts),
                                np.maximum.reduceat(high, cuts), np.maximum.reduceat(hidden, cuts)))

    def possible(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether two nodes may hold sets that are similar enough."""
        bits, low, high, hidden = self.levels[level]
        most = np.bitwise_count(bits[a] & bits[b]).sum(axis=1) + np.minimum(hidden[a], hidden[b])
        most = np.minimum(most, np.minimum(high[a], high[b]))
        return similar(most, low[a] + low[b], percent)

    def pairs(self, groups: np.ndarray, percent: int, sides: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of sets of different groups that the nodes' bounds can't exclude.

        They come in small lots, the deepest first.  ``groups`` may change
        between lots; pairs that it has joined by then are left out, as are
        pairs on one of the ``sides``.
        """
        ahead = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while ahead:
            level, a, b = ahead.pop()
            cuts = np.arange(0, len(groups), FAN ** level)
            lowest, highest = np.minimum.reduceat(groups, cuts), np.maximum.reduceat(groups, cuts)
            apart = np.minimum(lowest[a], lowest[b]) < np.maximum(highest[a], highest[b])
            if sides is not None:
                lowest, highest = np.minimum.reduceat(sides, cuts), np.maximum.reduceat(sides, cuts)
                apart &= np.minimum(lowest[a], lowest[b]) < np.maximum(highest[a], highest[b])
            a, b = a[apart], b[apart]
            keep = self.possible(level, a, b, percent)
            a, b = a[keep], b[keep]
            if not level:
                yield a, b
                continue
            child = np.arange(FAN)
            a, b = (np.repeat(a, FAN * FAN) * FAN + np.tile(np.repeat(child, FAN), len(a)),
                    np.repeat(b, FAN * FAN) * FAN + np.tile(child, FAN * len(b)))
            inside = (a <= b) & (b < len(self.levels[level - 1][0]))
            a, b = a[inside], b[inside]
            ahead.extend((level - 1, a[i:i + LOT], b[i:i + LOT]) for i in range(0, len(a), LOT))


def links(sets: list[np.ndarray], groups: np.ndarray, percent: int,
          sides: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Enough similar pairs to connect all sets that chains of similar pairs connect.

    ``groups`` numbers alike the sets that are already known to be connected.
    If ``sides`` differ, pairs on the same side are known from elsewhere and
    only the others are searched.
    """
    found, groups = [], groups.copy()

    def connect(a: int, b: int) -> None:
        found.append((a, b))
        groups[groups == groups[b]] = groups[a]

    first = sets[0]
    for i in range(1, len(sets)):
        if groups[i] != groups[0] and min(len(first), len(sets[i])) * 100 >= percent * max(len(first), len(sets[i])):
            if similar(common(first, sets[i]), len(first) + len(sets[i]), percent):
                connect(0, i)
    if len(sets) > 2 and (groups != groups[0]).any():
        if sides is not None and (sides == sides[0]).all():
            sides = None
        sizes = [len(s) for s in sets]
        order = np.argsort(sizes, kind="stable") if sides is None else np.lexsort((sizes, sides))
        sets, groups = [sets[i] for i in order], groups[order]
        sides = None if sides is None else sides[order]
        offset = len(found)
        for a, b in Tree(sets).pairs(groups, percent, sides):
            for i, j in zip(a.tolist(), b.tolist()):
                if groups[i] != groups[j] and similar(common(sets[i], sets[j]), len(sets[i]) + len(sets[j]), percent):
                    connect(i, j)
        found[offset:] = [(int(order[i]), int(order[j])) for i, j in found[offset:]]
    return found


def common(a: np.ndarray, b: np.ndarray) -> int:
    """Number of values in both of two sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    at[at == len(b)] = len(b) - 1
    return int(np.count_nonzero(b[at] == a))
