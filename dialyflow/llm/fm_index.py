"""A compressed full-text index over sequences of symbols."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Counts how often a symbol occurs before a place, with one bit a symbol and level."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(symbols.max()).bit_length()))):
            ones = (symbols >> bit) & 1 == 1
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(ones) // 64 + 1, np.uint64)
            words.view(np.uint8)[:len(packed)] = packed
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(words[:-1]), dtype=np.int64)))
            self.levels.append((bit, words, before.astype(np.int32), len(ones) - int(ones.sum())))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def places(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the occurrences of ``symbols`` before ``at`` end in the order of the lowest level."""
        for bit, words, before, zeros in self.levels:
            word = at >> 6
            earlier = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(words[word] & earlier)
            at = np.where((symbols >> bit) & 1 == 1, zeros + ones, at - ones)
        return at


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every place the number of its run of equal values; starts and ends of the runs."""
    starts = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    stops = np.append(starts[1:], len(values))
    return np.repeat(np.arange(len(starts)), stops - starts), starts, stops


class FMIndex:
    """Finds all places of phrases of up to ``depth`` symbols (at least 2), read backwards.

    The text counts as a circle. Its places are sorted by the ``depth`` symbols that
    begin there; the symbols just before them, in that order, form the index. A phrase
    stands for the range of sorted places where it begins.
    """

    def __init__(self, text: np.ndarray, depth: int):
        rank, reach = text.astype(np.int64), 1
        while 2 * reach < depth:
            rank = np.unique(rank * (rank.max() + 1) + np.roll(rank, -reach), return_inverse=True)[1]
            reach *= 2
        full, nearly = (rank * (rank.max() + 1) + np.roll(rank, reach - d) for d in (depth, depth - 1))
        self.order = np.argsort(full)
        #: The phrase of full depth at each sorted place, and where each begins.
        self.phrase, self.phrase_starts, _ = _runs(full[self.order])
        self._wider, self._starts, self._stops = _runs(nearly[self.order])
        self._tree = WaveletTree(text[self.order - 1])
        counts = np.bincount(text)
        self._shift = np.cumsum(counts) - counts - self._tree.places(np.arange(len(counts)), np.zeros(len(counts), int))

    def extended(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of the phrases that put ``symbols`` before the phrases of the given ranges."""
        ends = self._tree.places(np.tile(symbols, 2), np.concatenate((low, high))).reshape(2, -1)
        low, high = ends + self._shift[symbols]
        return low, high

    def shortened(self, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of phrases of full depth without their last symbol."""
        wider = self._wider[low]
        return self._starts[wider], self._stops[wider]
