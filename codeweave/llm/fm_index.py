"""A full-text index (FM-index) over a sequence of small integers, in numpy.

Texts are runs of symbols 1, 2, ...; every run is closed by the separator 0.  The index
answers many phrase searches at once: backward search over wavelet-tree ranks gives the
range of suffixes that start with a phrase, sampled suffix positions give the places.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8  # every 8th position is stored


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Positions in the order of their suffixes; a suffix ends at its separator, ties go by position."""
    n = len(text)
    ends = text == 0
    rank = text.astype(np.int64) + ends.sum()
    rank[ends] = np.arange(ends.sum())
    step = 1
    while True:
        tail = np.zeros(n, np.int64)
        tail[:n - step] = rank[step:] + 1 if step < n else 0
        key = rank * (max(int(rank.max()), n) + 2) + tail
        order = np.argsort(key, kind="stable")
        new = np.empty(n, np.int64)
        new[order] = np.concatenate(([0], np.cumsum(key[order][1:] != key[order][:-1])))
        rank = new
        if n == 0 or rank[order[-1]] == n - 1:
            return order
        step *= 2


class WaveletTree:
    """Counts of a symbol before a position, one bit level at a time."""

    def __init__(self, symbols: np.ndarray, highest: int):
        self.levels = []
        for bit in reversed(range(max(1, int(highest).bit_length()))):
            ones = (symbols >> bit) & 1
            zeros_before = np.concatenate(([0], np.cumsum(1 - ones))).astype(np.int64)
            self.levels.append((bit, zeros_before))
            symbols = np.concatenate((symbols[ones == 0], symbols[ones == 1]))

    def rank(self, symbol: np.ndarray, before: np.ndarray) -> np.ndarray:
        start, stop = np.zeros_like(before), before
        for bit, zeros in self.levels:
            one = ((symbol >> bit) & 1).astype(bool)
            start = np.where(one, zeros[-1] + start - zeros[start], zeros[start])
            stop = np.where(one, zeros[-1] + stop - zeros[stop], zeros[stop])
        return stop - start


class FMIndex:
    def __init__(self, text: np.ndarray):
        """``text`` must end with a separator."""
        order = suffix_order(text)
        self.last = text[order - 1]  # the symbol before each suffix
        highest = int(text.max(initial=0))
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=highest + 1))))
        self.tree = WaveletTree(self.last, highest)
        # Sampled: every SAMPLE-th position and each start of a run, where a walk must end.
        self.position = np.where((order % SAMPLE == 0) | (self.last == 0), order, -1)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges ``[low, high)`` of phrases given as rows, aligned at the right."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        for back in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((lengths >= back) & (low < high))
            if not len(live):
                break
            symbol = phrases[live, -back]
            known = (symbol > 0) & (symbol < len(self.before) - 1)
            safe = np.where(known, symbol, 0)
            low[live] = np.where(known, self.before[safe] + self.tree.rank(safe, low[live]), 0)
            high[live] = np.where(known, self.before[safe] + self.tree.rank(safe, high[live]), 0)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: walk back to a sampled one and count the steps."""
        steps = np.zeros(len(rows), np.int64)
        at = rows.copy()
        while len(open_ := np.flatnonzero(self.position[at] < 0)):
            symbol = self.last[at[open_]]
            at[open_] = self.before[symbol] + self.tree.rank(symbol, at[open_])
            steps[open_] += 1
        return self.position[at] + steps
