"""A full-text index of a symbol sequence that finds many patterns at once."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling; an ended suffix comes first."""
    n = len(symbols)
    rank = symbols.astype(np.int64) + 1
    order, length = np.argsort(rank, kind="stable"), 1
    while True:
        ranked = rank[order]
        new = np.empty(n, np.int64)
        new[order] = np.cumsum(np.concatenate([[1], ranked[1:] != ranked[:-1]]))
        if n == 0 or new[order[-1]] == n:
            return order
        follower = np.zeros(n, np.int64)
        follower[:max(0, n - length)] = new[length:]
        rank = new * (n + 1) + follower
        order, length = np.argsort(rank, kind="stable"), length * 2


class FmIndex:
    """Backward search over the Burrows-Wheeler transform of ``symbols``, held as a wavelet matrix.

    ``symbols`` are integers from 0 to ``top``, as are those of the patterns.  Every ``step``-th position
    of the text is kept, and others are located by walking back to one of
    these.  All methods take whole arrays of patterns or rows.
    """

    def __init__(self, symbols: np.ndarray, top: int, step: int = 8):
        top += 1
        symbols = np.append(symbols + 1, 0)  # an end mark below all symbols
        order = suffix_order(symbols)
        transform = symbols[order - 1]
        self.size, self.transform = len(symbols), transform
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=top + 1))])
        self.levels = []  # per bit of a symbol, highest first: ones before each row, and all zeros
        rest = transform
        for bit in reversed(range(max(1, top.bit_length()))):
            ones = (rest >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]), int((~ones).sum())))
            rest = np.concatenate([rest[~ones], rest[ones]])
        self.sampled = order % step == 0
        self.before_sampled = np.concatenate([[0], np.cumsum(self.sampled, dtype=np.int32)])
        self.positions = order[self.sampled]

    def rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before the given row."""
        begin = np.zeros_like(rows)
        for bit, ones, zeros in self.levels:
            up = (symbols >> bit & 1).astype(bool)
            begin = np.where(up, zeros + ones[begin], begin - ones[begin])
            rows = np.where(up, zeros + ones[rows], rows - ones[rows])
        return rows - begin

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last-plus-one row of the suffixes that start with each pattern (one per array row)."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size, np.int64)
        for symbols in (patterns + 1).T[::-1]:
            low, high = (self.first[symbols] + self.rank(symbols, x) for x in (low, high))
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes given by their rows."""
        found, walked, at = np.empty(len(rows), np.int64), 0, np.arange(len(rows))
        while len(rows):
            here = self.sampled[rows]
            found[at[here]] = self.positions[self.before_sampled[rows[here]]] + walked
            rows, at = rows[~here], at[~here]
            symbols = self.transform[rows]
            rows, walked = self.first[symbols] + self.rank(symbols, rows), walked + 1
        return found
