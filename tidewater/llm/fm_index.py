"""FM-index over integer sequences: wavelet-matrix ranks, backward search, sampled positions."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes of ``text`` in order, by sorting on prefixes of doubling length."""
    n = len(text)
    rank = np.unique(text, return_inverse=True)[1].reshape(-1).astype(np.int64)
    width = 1
    while True:
        key = rank * (n + 1)
        key[:n - width] += rank[width:] + 1
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
        width *= 2
        if width >= n or rank[order[-1]] == n - 1:
            return order


class WaveletMatrix:
    """Counts of a symbol before a position, a bit of the symbols per level."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), int((~ones).sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Occurrences of each ``symbol`` before each ``end``."""
        start = np.zeros_like(end)
        for bit, ones, zeros in self.levels:
            one = symbol >> bit & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - start


class FMIndex:
    """Finds every occurrence of many phrases in one text of symbols 0 to ``symbols`` - 1.

    Phrases must not contain symbol 0, which separates passages.
    """

    def __init__(self, text: np.ndarray, symbols: int) -> None:
        text = np.append(text, 0)
        order = suffix_order(text)
        self.size = len(text)
        self.last = text[order - 1]
        self.below = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        self.ranks = WaveletMatrix(self.last, max(1, int(symbols - 1).bit_length()))
        # The first symbol of each passage is sampled too, so no step back crosses a separator.
        self.sampled = (order % SAMPLE_EVERY == 0) | (self.last == 0)
        self.positions = order[self.sampled]
        self.sample = np.cumsum(self.sampled) - 1

    def search(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows (first, end) of the suffixes that start with each phrase, read from its last symbol on.

        Phrases are the stretches of ``words`` from ``starts``.
        """
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), self.size, dtype=np.int64)
        for step in range(1, int(lengths.max(initial=0)) + 1):
            on = np.flatnonzero((lengths >= step) & (low < high))
            symbol = words[starts[on] + lengths[on] - step].astype(np.int64)
            low[on] = self.below[symbol] + self.ranks.rank(symbol, low[on])
            high[on] = self.below[symbol] + self.ranks.rank(symbol, high[on])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: step back through the text to the nearest sampled position."""
        out, steps = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        rows, on = rows.copy(), np.arange(len(rows))
        while len(on):
            found = self.sampled[rows[on]]
            out[on[found]] = self.positions[self.sample[rows[on[found]]]] + steps[on[found]]
            on = on[~found]
            symbol = self.last[rows[on]]
            rows[on] = self.below[symbol] + self.ranks.rank(symbol, rows[on])
            steps[on] += 1
        return out
