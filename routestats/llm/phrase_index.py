"""An FM-index over a sequence of integer symbols: backward search of phrases and location of their occurrences.

The Burrows-Wheeler transform is held as a wavelet matrix, one bit plane per
level with its running counts, so the number of times a symbol occurs before a
position takes one lookup per level. Every 32nd text position is sampled; an
occurrence is located by stepping back to the nearest sample. All phrases of a
search move through the index together.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 32


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in lexical order, by doubling the compared length."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    rank = np.zeros(n, np.int64)
    rank[order] = np.cumsum(np.r_[0, symbols[order][1:] != symbols[order][:-1]])
    length = 1
    while rank[order[-1]] < n - 1:
        pair = (rank + 1) * (n + 1)
        pair[:n - length] += rank[length:] + 1
        order = np.argsort(pair, kind="stable")
        rank[order] = np.cumsum(np.r_[0, pair[order][1:] != pair[order][:-1]])
        length *= 2
    return order


class PhraseIndex:
    """FM-index of a non-empty sequence of symbols from 1 on. The end of the sequence is the symbol 0."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols.astype(np.int64), 0)
        order = suffix_array(symbols)
        last = symbols[order - 1]
        self.size = len(symbols)
        self._levels = max(1, int(symbols.max()).bit_length())
        self._before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=(1 << self._levels)))])
        self._ones, self._zeros, self._bits = [], [], []
        plane = last
        for level in reversed(range(self._levels)):
            bit = (plane >> level & 1).astype(bool)
            self._bits.append(bit)
            self._ones.append(np.concatenate([[0], np.cumsum(bit)]))
            self._zeros.append(len(bit) - int(self._ones[-1][-1]))
            plane = np.concatenate([plane[~bit], plane[bit]])
        # In the last plane equal symbols stand together; this is where each begins.
        values, begins = np.unique(plane, return_index=True)
        self._begins = np.zeros(1 << self._levels, np.int64)
        self._begins[values] = begins
        self._sampled = order % SAMPLE_EVERY == 0
        self._sample_rank = np.concatenate([[0], np.cumsum(self._sampled)])
        self._samples = order[self._sampled]

    def _rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each position."""
        for level, ones, zeros in zip(reversed(range(self._levels)), self._ones, self._zeros):
            set_before = ones[position]
            position = np.where(symbol >> level & 1, zeros + set_before, position - set_before)
        return position - self._begins[symbol]

    def _symbol_at(self, position: np.ndarray) -> np.ndarray:
        symbol = np.zeros(len(position), np.int64)
        for bits, ones, zeros in zip(self._bits, self._ones, self._zeros):
            bit, set_before = bits[position], ones[position]
            symbol = symbol << 1 | bit
            position = np.where(bit, zeros + set_before, position - set_before)
        return symbol

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For phrases of equal length, one per row: the range of suffixes that begin with each."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        live = np.flatnonzero((phrases < len(self._begins)).all(axis=1) & (phrases > 0).all(axis=1))
        dead = np.ones(len(phrases), bool)
        dead[live] = False
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[live, column]
            # A symbol that never occurs has an empty range in the counts.
            known = self._before[symbol + 1] > self._before[symbol]
            dead[live[~known]] = True
            live, symbol = live[known], symbol[known]
            low[live] = self._before[symbol] + self._rank(symbol, low[live])
            high[live] = self._before[symbol] + self._rank(symbol, high[live])
            dead[live[low[live] >= high[live]]] = True
            live = live[low[live] < high[live]]
        high[dead] = low[dead]
        return low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Text positions of suffixes given by their place in the order."""
        out, at, steps = np.empty(len(suffixes), np.int64), suffixes.copy(), 0
        open_ = np.arange(len(suffixes))
        while len(open_):
            found = self._sampled[at]
            out[open_[found]] = self._samples[self._sample_rank[at[found]]] + steps
            open_, at = open_[~found], at[~found]
            symbol = self._symbol_at(at)
            at = self._before[symbol] + self._rank(symbol, at)
            steps += 1
        return out
