"""Sparse multinomial logistic regression, trained by follow-the-regularised-leader."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class SparseRows:
    """Rows of a sparse matrix: entry ``k`` of row ``i`` lies between ``ends[i]`` and
    ``ends[i + 1]`` in ``columns`` and ``values``."""

    ends: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.ends) - 1

    def take(self, rows: np.ndarray) -> SparseRows:
        sizes = self.ends[rows + 1] - self.ends[rows]
        ends = np.r_[0, np.cumsum(sizes)]
        at = np.repeat(self.ends[rows] - ends[:-1], sizes) + np.arange(ends[-1])
        return SparseRows(ends, self.columns[at], self.values[at])

    def with_columns(self, first: int, extra: np.ndarray) -> SparseRows:
        """The rows with dense values appended as columns ``first``, ``first + 1``, ..."""
        n, k = extra.shape
        own = np.repeat(np.arange(n), np.diff(self.ends))
        row = np.r_[own, np.repeat(np.arange(n), k)]
        order = np.argsort(row, kind="stable")
        columns = np.r_[self.columns, np.tile(np.arange(first, first + k, dtype=self.columns.dtype), n)]
        values = np.r_[self.values, extra.ravel().astype(self.values.dtype)]
        return SparseRows(self.ends + k * np.arange(n + 1), columns[order], values[order])


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def scores(rows: SparseRows, weights: np.ndarray) -> np.ndarray:
    """One score for each row and class; the last row of ``weights`` is the bias."""
    out = np.zeros((len(rows), weights.shape[1]))
    row = np.repeat(np.arange(len(rows)), np.diff(rows.ends))
    for k in range(weights.shape[1]):
        out[:, k] = np.bincount(row, rows.values * weights[rows.columns, k], len(rows))
    return out + weights[-1]


def fit_ftrl(rows: SparseRows, target: np.ndarray, width: int, classes: int, alpha: float = 0.5, beta: float = 1.0,
             l1: float = 0.5, l2: float = 0.1, epochs: int = 5, batch: int = 32, seed: int = 7) -> np.ndarray:
    """Weights of shape (``width`` + 1, ``classes``).

    Each coordinate follows its regularised leader with a step of its own; ``l1`` and ``l2`` are
    the elastic net, and features that do not earn more than ``l1`` stay exactly zero.
    """
    z, n = np.zeros((width + 1, classes)), np.zeros((width + 1, classes))
    w = np.zeros((width + 1, classes))
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), batch):
            some = order[at : at + batch]
            x = rows.take(some)
            error = softmax(scores(x, w))
            error[np.arange(len(some)), target[some]] -= 1
            used, back = np.unique(x.columns, return_inverse=True)
            row = np.repeat(np.arange(len(some)), np.diff(x.ends))
            grad = np.stack([np.bincount(back, x.values * error[row, k], len(used)) for k in range(classes)], axis=1)
            used, grad = np.r_[used, width], np.vstack([grad, error.sum(axis=0)])
            step = (np.sqrt(n[used] + grad**2) - np.sqrt(n[used])) / alpha
            z[used] += grad - step * w[used]
            n[used] += grad**2
            shrink = np.full((len(used), 1), l1)
            shrink[-1] = 0
            w[used] = -(np.sign(z[used]) * np.maximum(np.abs(z[used]) - shrink, 0)) / ((beta + np.sqrt(n[used])) / alpha + l2)
    return w


def calibrated_temperature(raw: np.ndarray, target: np.ndarray) -> float:
    """The divisor of held-out scores that makes their probabilities most likely."""
    grid = np.exp(np.linspace(np.log(0.05), np.log(20), 120))
    loss = [-np.log(np.maximum(softmax(raw / t)[np.arange(len(target)), target], 1e-12)).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])
