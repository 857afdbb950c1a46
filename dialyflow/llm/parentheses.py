"""A tree as balanced parentheses: one bit for every step into or out of a node."""

from __future__ import annotations

import numpy as np

BLOCK = 64


def _first_at_most(values: np.ndarray, places: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From each of ``places`` to the end of its block, the first value of at most its bound.

    Returns where each search ended and whether it found one; the others end at the next block.
    """
    places, found = places.copy(), np.zeros(len(places), bool)
    open_ = np.arange(len(places))
    while len(open_):
        hit = values[places[open_]] <= bounds[open_]
        found[open_[hit]] = True
        open_ = open_[~hit]
        places[open_] += 1
        open_ = open_[places[open_] % BLOCK != 0]
    return places, found


class Parentheses:
    """Nodes in preorder; a node's excess is the number of nodes open at its parenthesis.

    The least excess of every block, of every block of blocks and so on forms a tree
    that a search climbs until a block holds its answer, and then descends.
    """

    def __init__(self, opening: np.ndarray):
        self.opens = np.flatnonzero(opening)
        self.excess = np.cumsum(np.where(opening, 1, -1))
        self.minima = []
        level = self.excess
        while True:
            padded = np.full(-(-len(level) // BLOCK) * BLOCK, np.iinfo(np.int64).max)
            padded[:len(level)] = level
            self.minima.append(padded)
            if len(padded) == BLOCK:
                break
            level = padded.reshape(-1, BLOCK).min(axis=1)
        self.is_leaf = ~opening[self.opens + 1]

    def closes(self) -> np.ndarray:
        """The place of every node's closing parenthesis."""
        bounds = self.excess[self.opens] - 1
        places, height = self.opens + 1, np.zeros(len(self.opens), np.int64)
        climbing = np.arange(len(places))
        for level, minima in enumerate(self.minima):
            places[climbing], found = _first_at_most(minima, places[climbing], bounds[climbing])
            height[climbing[found]] = level
            climbing = climbing[~found]
            places[climbing] //= BLOCK
        for level in range(len(self.minima) - 1, 0, -1):
            inside = np.flatnonzero(height >= level)
            places[inside], _ = _first_at_most(self.minima[level - 1], places[inside] * BLOCK, bounds[inside])
        return places

    def subtree_ends(self) -> np.ndarray:
        """For every node, the preorder number after its subtree's last node."""
        return np.arange(len(self.opens)) + (self.closes() - self.opens + 1) // 2


def sums_within(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For every node the sum of ``values`` over its subtree."""
    sums = np.concatenate(([0], np.cumsum(values)))
    return sums[ends] - sums[:-1]


def least_within(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For every node the least of ``values`` over its subtree."""
    starts = np.arange(len(values))
    doublings = np.frexp(ends - starts)[1] - 1
    least, width = np.empty_like(values), 1
    for k in range(int(doublings.max(initial=-1)) + 1):
        own = np.flatnonzero(doublings == k)
        least[own] = np.minimum(values[own], values[ends[own] - width])
        values = np.minimum(values[:-width], values[width:]) if len(values) > width else values
        width *= 2
    return least
