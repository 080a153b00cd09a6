"""A searchable index of word sequences: an FM-index over a wavelet matrix.

The text is an array of small integers. Zeros separate runs, and phrases never
contain them. The index keeps the symbol before each suffix in sorted order of
suffixes. A phrase is found from its last symbol to its first; each step maps
an interval of suffixes by counting symbols, which the wavelet matrix answers
in one lookup per bit. All phrases of one length advance together.

Positions are kept for every eighth suffix and for the start of each run; an
occurrence is located by stepping backwards to the nearest of those.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Positions in order of the text that follows them, up to the next separator.

    Every separator counts as smaller than a later one, so no two suffixes are
    equal. Ranks by the first symbol double in reach until all differ.
    """
    n = len(text)
    separators = np.flatnonzero(text == 0)
    key = text.astype(np.int64) + len(separators)
    key[separators] = np.arange(len(separators))
    reach = 1
    while True:
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        if not n or rank[order[-1]] == n - 1:
            return order
        following = np.zeros(n, np.int64)
        following[: max(n - reach, 0)] = rank[reach:] + 1
        key = rank * (n + 1) + following
        reach *= 2


class PhraseIndex:
    """Find where phrases occur in ``text``, which must end with a zero."""

    def __init__(self, text: np.ndarray):
        order = sort_suffixes(text)
        before = text[order - 1]  # the last symbol, a zero, precedes the first
        self.before = before
        self.known = (order % SAMPLE_EVERY == 0) | (before == 0)
        self.position = np.where(self.known, order, -1)
        n_symbols = int(text.max()) + 1 if len(text) else 1
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=n_symbols))))
        self.bits = [b for b in range(max(n_symbols - 1, 1).bit_length())][::-1]
        self.ones, self.zeros = [], []
        level = before
        for b in self.bits:
            bit = (level >> b) & 1
            self.ones.append(np.concatenate(([0], np.cumsum(bit))))
            self.zeros.append(len(level) - int(bit.sum()))
            level = np.concatenate((level[bit == 0], level[bit == 1]))
        self.origin = self._descend(np.arange(n_symbols), np.zeros(n_symbols, np.int64))

    def _descend(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        for b, ones, zeros in zip(self.bits, self.ones, self.zeros):
            up = ones[row]
            row = np.where((symbol >> b) & 1 == 1, zeros + up, row - up)
        return row

    def step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The first suffix that starts with ``symbol`` followed by the text of suffix ``row`` or a later one."""
        return self.first[symbol] + self._descend(symbol, row) - self.origin[symbol]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The interval of suffixes that start with each phrase (one per row)."""
        low = np.zeros(len(phrases), np.int64)
        high = np.zeros(len(phrases), np.int64)
        left = np.flatnonzero((phrases < len(self.origin)).all(axis=1))
        high[left] = len(self.before)
        for symbol in phrases.T[::-1]:
            low[left] = self.step(symbol[left], low[left])
            high[left] = self.step(symbol[left], high[left])
            left = left[low[left] < high[left]]
        found = np.zeros(len(phrases), bool)
        found[left] = True
        return np.where(found, low, 0), np.where(found, high, 0)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text position of each suffix."""
        steps = np.zeros(len(rows), np.int64)
        rows = rows.copy()
        left = np.flatnonzero(~self.known[rows])
        while len(left):
            rows[left] = self.step(self.before[rows[left]], rows[left])
            steps[left] += 1
            left = left[~self.known[rows[left]]]
        return self.position[rows] + steps
