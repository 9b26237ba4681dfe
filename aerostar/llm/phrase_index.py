"""A full-text index over word sequences that finds many phrases at once.

The index is an FM-index: the Burrows-Wheeler transform of a text, held in a
wavelet matrix so that the occurrences of any symbol before any row are one
lookup per bit of the symbol. Phrases are searched backwards, all together,
and their places are read from suffix positions kept at regular intervals.
"""

from __future__ import annotations

import numpy as np

# Every so many positions of the text, its row in the index keeps the position.
SAMPLE_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in sorted order; each 0 is a boundary unlike any other."""
    count = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ordered = symbols[order]
    fresh = np.ones(count, dtype=bool)
    fresh[1:] = (ordered[1:] != ordered[:-1]) | (ordered[1:] == 0)
    ranks = np.empty(count, dtype=np.int64)
    # A suffix is ranked by the first row of those it still equals.
    ranks[order] = np.maximum.accumulate(np.where(fresh, np.arange(count), 0))
    length = 1
    while True:
        # Only rows that equal a neighbour in their first ``length`` symbols are sorted further.
        tied = np.flatnonzero(~fresh | np.append(~fresh[1:], False))
        if not len(tied):
            return order
        at = order[tied]
        # Boundaries are unlike each other, so a tied suffix never runs past the end.
        keys = ranks[at] * count + ranks[at + length]
        inner = np.argsort(keys)
        order[tied], keys = at[inner], keys[inner]
        fresh[tied] = np.append(True, keys[1:] != keys[:-1])
        starts = np.maximum.accumulate(np.where(fresh[tied], tied, 0))
        ranks[order[tied]] = starts
        length *= 2


class PhraseIndex:
    """Index of a text of symbols below ``alphabet``; 0 separates passages and ends the text."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        order = suffix_order(symbols)
        transform = symbols[order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=alphabet))])
        self.kept = (order % SAMPLE_EVERY == 0) | (transform == 0)
        self.positions = order[self.kept]
        self.kept_before = np.concatenate([[0], np.cumsum(self.kept)])
        self.levels = []
        self.bits = list(range(max(int(alphabet - 1).bit_length(), 1) - 1, -1, -1))
        rest = transform
        for bit in self.bits:
            ones = (rest >> bit) & 1 > 0
            before = np.zeros(len(rest) + 1, dtype=np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((before, len(rest) - int(before[-1])))
            rest = np.concatenate([rest[~ones], rest[ones]])
        self.starts = self._descend(np.arange(alphabet), np.zeros(alphabet, dtype=np.int64))

    def _descend(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        for bit, (before, zeros) in zip(self.bits, self.levels):
            ones = before[row]
            row = np.where((symbol >> bit) & 1 > 0, zeros + ones, row - ones)
        return row

    def step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The row of ``symbol`` followed by what stands at ``row``."""
        return self.first[symbol] + self._descend(symbol, row) - self.starts[symbol]

    def _previous(self, row: np.ndarray) -> np.ndarray:
        """The row of the suffix that begins one position earlier."""
        symbol, at = np.zeros_like(row), row
        for before, zeros in self.levels:
            one = before[at + 1] - before[at]
            symbol = 2 * symbol + one
            at = np.where(one > 0, zeros + before[at], at - before[at])
        return self.first[symbol] + at - self.starts[symbol]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the index, from and up to, that begin with each phrase.

        ``phrases`` has a row per phrase, filled to the right with zeros.
        """
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), self.first[-1], dtype=np.int64)
        for column in range(phrases.shape[1] - 1, -1, -1):
            alive = np.flatnonzero((column < lengths) & (low < high))
            symbol = phrases[alive, column]
            low[alive], high[alive] = self.step(symbol, low[alive]), self.step(symbol, high[alive])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in the text of rows of the index."""
        places = np.zeros(len(rows), dtype=np.int64)
        waiting, steps = np.arange(len(rows)), 0
        while len(waiting):
            known = self.kept[rows]
            places[waiting[known]] = self.positions[self.kept_before[rows[known]]] + steps
            waiting, rows = waiting[~known], self._previous(rows[~known])
            steps += 1
        return places
