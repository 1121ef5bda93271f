"""Sparse matrices stored by rows, and their products."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Rows:
    """A sparse matrix: row ``i`` has its columns and values from ``starts[i]`` to before ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def owners(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Rows:
        order = np.argsort(self.columns, kind="stable")
        return Rows(starts_of(np.bincount(self.columns, minlength=self.width)), self.owners()[order], self.values[order], len(self.starts) - 1)

    def take(self, rows: np.ndarray) -> Rows:
        """The chosen rows, in the order given."""
        sizes = np.diff(self.starts)[rows]
        at = spread(self.starts[rows], sizes)
        return Rows(starts_of(sizes), self.columns[at], self.values[at], self.width)


def starts_of(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def spread(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``begin, begin + 1, ...`` for each begin, as many as its size says."""
    ends = np.cumsum(sizes, dtype=np.int64)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - (ends - sizes), sizes)


def incidence(columns: np.ndarray, width: int) -> Rows:
    """One row per element with a one in its column."""
    return Rows(np.arange(len(columns) + 1), columns, np.ones(len(columns), np.int64), width)


def row_products(a: Rows, b: Rows) -> Rows:
    """The product ``a b`` by rows: each row adds up the rows of ``b`` that the entries of its row in ``a`` name."""
    sizes = np.diff(b.starts)[a.columns]
    at = spread(b.starts[a.columns], sizes)
    places = np.repeat(a.owners(), sizes) * b.width + b.columns[at]
    values = np.repeat(a.values, sizes) * b.values[at]
    order = np.argsort(places, kind="stable")
    places, values = places[order], values[order]
    first = np.flatnonzero(np.diff(places, prepend=-1))
    rows, columns = np.divmod(places[first], max(1, b.width))
    return Rows(starts_of(np.bincount(rows, minlength=len(a.starts) - 1)), columns, np.add.reduceat(values, first) if len(first) else values, b.width)
