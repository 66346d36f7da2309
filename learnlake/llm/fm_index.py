"""An FM-index over a sequence of small integers: finds many short phrases at once.

The sequence is sorted by its suffixes; the symbols before them, in that
order (the Burrows-Wheeler transform), are kept in a wavelet matrix.  Phrases
are searched from their last symbol to their first, all of them in step, with
two rank queries a symbol.  Positions come from a sample of the suffix order.
"""

from __future__ import annotations

import numpy as np

SAMPLING = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in lexicographic order, by prefix doubling."""
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    n, step = len(symbols), 1
    while True:
        following = np.zeros(n, np.int64)
        following[: n - step] = rank[step:] + 1
        key = rank * (n + 1) + following
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        rank[order] = new
        if new[-1] == n - 1 or step >= n:
            return order
        step *= 2


class FMIndex:
    """``symbols`` are positive; 0 is kept for the end."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0)
        order = suffix_order(text)
        self._last = text[order - 1]
        self._levels = []
        self._depth = max(1, int(text.max()).bit_length())
        at = self._last
        for level in reversed(range(self._depth)):
            bit = (at >> level) & 1
            ones = np.concatenate([[0], np.cumsum(bit)])
            self._levels.append((level, ones, len(at) - int(ones[-1])))
            at = np.concatenate([at[bit == 0], at[bit == 1]])
        self._before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=int(text.max()) + 2))])
        sampled = order % SAMPLING == 0
        self._sampled = sampled
        self._sample_rank = np.cumsum(sampled) - 1
        self._sample = order[sampled]
        self._size = len(text)

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each row of the transform."""
        start = np.zeros_like(end)
        for level, ones, zeros in self._levels:
            right = (symbol >> level) & 1 == 1
            start = np.where(right, zeros + ones[start], start - ones[start])
            end = np.where(right, zeros + ones[end], end - ones[end])
        return end - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of the phrases, one a row of ``phrases`` and aligned right."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self._size, np.int64)
        width = phrases.shape[1]
        live = np.arange(len(phrases))
        for step in range(width):
            live = live[(lengths[live] > step) & (high[live] > low[live])]
            if not len(live):
                break
            symbol = phrases[live, width - 1 - step]
            known = symbol < len(self._before) - 1
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            low[live] = self._before[symbol] + self.rank(symbol, low[live])
            high[live] = self._before[symbol] + self.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in the sequence of the suffixes in these rows."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        left = np.flatnonzero(~self._sampled[rows])
        while len(left):
            symbol = self._last[rows[left]]
            rows[left] = self._before[symbol] + self.rank(symbol, rows[left])
            steps[left] += 1
            left = left[~self._sampled[rows[left]]]
        return self._sample[self._sample_rank[rows]] + steps
