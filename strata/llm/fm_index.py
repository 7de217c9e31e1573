"""A word-level FM-index in numpy: backward search and sampled locate.

The index holds the Burrows-Wheeler transform of a sequence of symbols in a
wavelet tree, stored level by level as packed bits with running counts.  All
queries are vectorised over many patterns or rows at once.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


class Bits:
    """A bit array that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1


class WaveletTree:
    """Counts a symbol's occurrences before any position of a sequence."""

    def __init__(self, symbols: np.ndarray, highest: int):
        self.depth = max(1, int(highest).bit_length())
        self.levels, self.zeros = [], []
        for level in reversed(range(self.depth)):
            bits = (symbols >> level & 1).astype(bool)
            self.levels.append(Bits(bits))
            self.zeros.append(len(bits) - int(bits.sum()))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        every = np.arange(highest + 1)
        self.starts = self._descend(every, np.zeros_like(every))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for i, (bits, zeros) in enumerate(zip(self.levels, self.zeros)):
            ones = bits.rank(at)
            at = np.where(symbols >> (self.depth - 1 - i) & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._descend(symbols, at) - self.starts[symbols]

    def get_rank(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each position and how often it occurs before."""
        symbols = np.zeros_like(at)
        for bits, zeros in zip(self.levels, self.zeros):
            one, ones = bits.get(at), bits.rank(at)
            at = np.where(one, zeros + ones, at - ones)
            symbols = symbols << 1 | one
        return symbols, at - self.starts[symbols]


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions in suffix order by prefix doubling.

    Symbol 0 ends a run.  Each end counts as a symbol of its own, smaller than
    all others, so no comparison runs past it.
    """
    n = len(symbols)
    ends = symbols == 0
    first = np.where(ends, np.cumsum(ends) - 1, symbols + int(ends.sum()))
    unsorted = np.argsort(first, kind="stable")
    key, rank, step = first[unsorted], np.zeros(n, np.int64), 0
    group = np.zeros(n, np.int64)
    while unsorted.size:
        at = np.arange(len(unsorted))
        fresh = np.concatenate([[True], key[1:] != key[:-1]])
        outer = np.concatenate([[True], group[1:] != group[:-1]])
        rank[unsorted] = group + np.maximum.accumulate(np.where(fresh, at, 0)) \
            - np.maximum.accumulate(np.where(outer, at, 0))
        alone = fresh & np.concatenate([fresh[1:], [True]])
        unsorted = unsorted[~alone]
        step = 2 * step or 1
        key = rank[unsorted] * (n + 1) + rank[np.minimum(unsorted + step, n - 1)]
        order = np.argsort(key, kind="stable")
        unsorted, key = unsorted[order], key[order]
        group = rank[unsorted]
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    return order


class FMIndex:
    """Finds patterns in a sequence whose runs of symbols 1, 2, ... each end with a 0."""

    def __init__(self, symbols: np.ndarray, highest: int, sample: int = SAMPLE):
        order = suffix_order(symbols)
        previous = symbols[order - 1]
        previous[order == 0] = 0
        self.size = len(symbols)
        self.tree = WaveletTree(previous, highest)
        self.below = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=highest + 1))[:-1]])
        # Starts of runs are sampled too, so a walk to the left never leaves its run.
        sampled = (order % sample == 0) | (previous == 0)
        self.marks, self.places = Bits(sampled), order[sampled]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows [low, high) whose suffixes start with each pattern (one per line)."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), self.size)
        live = np.arange(len(patterns))
        for column in reversed(range(patterns.shape[1])):
            word = patterns[live, column]
            low[live] = self.below[word] + self.tree.rank(word, low[live])
            high[live] = self.below[word] + self.tree.rank(word, high[live])
            live = live[low[live] < high[live]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The position of each row's suffix: walk left to a sampled one."""
        found, steps = np.empty(len(rows), np.int64), 0
        live, at = np.arange(len(rows)), rows
        while live.size:
            known = self.marks.get(at)
            found[live[known]] = self.places[self.marks.rank(at[known])] + steps
            live, at = live[~known], at[~known]
            symbols, before = self.tree.get_rank(at)
            at = self.below[symbols] + before
            steps += 1
        return found
