"""Labelled samples and the small linear models trained on them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F


def fold(key: str, folds: int) -> Column:
    """The cross-validation fold of a row: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int, key: str = "doc_id",
                    text: str = "text", where: Column | None = None) -> DataFrame:
    """(key, text, label) of at most ``limit`` labelled documents, chosen by the hash
    of their ids.  The chosen ids are at most ``limit`` rows and so are broadcast."""
    known = labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull())
    known = known if where is None else known.filter(where)
    chosen = (known.groupBy(key).agg(F.max(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64(key), key).limit(limit))
    return docs.select(key, text).join(F.broadcast(chosen), key)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


class Adam:
    """Gradient steps of like size for every weight."""

    def __init__(self, size: int, rate: float):
        self.w, self.m, self.v = (np.zeros(size) for _ in range(3))
        self.rate, self.t = rate, 0

    def step(self, gradient: np.ndarray) -> None:
        self.t += 1
        self.m += 0.1 * (gradient - self.m)
        self.v += 0.01 * (gradient ** 2 - self.v)
        self.w -= self.rate * (self.m / (1 - 0.9 ** self.t)) / (np.sqrt(self.v / (1 - 0.99 ** self.t)) + 1e-9)


class Entries:
    """A sparse matrix as (row, feature, value) entries.  Products go through it in
    steps, so they need little memory beside the entries."""

    def __init__(self, rows: np.ndarray, features: np.ndarray, values: np.ndarray, shape: tuple[int, int]):
        self.rows, self.features, self.values = rows.astype(np.int32), features.astype(np.int32), values.astype(np.float32)
        self.shape = shape

    def _sum(self, into: np.ndarray, take: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
        total = np.zeros(size)
        for at in range(0, len(into), 1 << 19):
            part = slice(at, at + (1 << 19))
            total += np.bincount(into[part], weights[take[part]] * self.values[part], size)
        return total

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """One sum for each row."""
        return self._sum(self.rows, self.features, weights, self.shape[0])

    def back(self, errors: np.ndarray) -> np.ndarray:
        """One sum for each feature."""
        return self._sum(self.features, self.rows, errors, self.shape[1])


def fit_logistic(entries: Entries, y: np.ndarray, use: np.ndarray, epochs: int = 80, rate: float = 0.3,
                 decay: float = 1e-6) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression on the rows that ``use`` marks."""
    size = entries.shape[1]
    model, share = Adam(size + 1, rate), use / max(use.sum(), 1)
    for _ in range(epochs):
        error = (sigmoid(entries.dot(model.w[:size]) + model.w[size]) - y) * share
        model.step(np.append(entries.back(error), error.sum()) + decay * np.append(model.w[:size], 0))
    return model.w[:size].astype(np.float32), float(model.w[size])


def calibrate(z: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn raw scores into probabilities (Platt scaling with
    smoothed targets).  Without both classes the scores stay as they are."""
    positive = y.sum()
    if not 0 < positive < len(y):
        return 1.0, 0.0
    target = np.where(y > 0, (positive + 1) / (positive + 2), 1 / (len(y) - positive + 2))
    mean, spread = z.mean(), z.std() or 1.0
    x, beta = np.stack([(z - mean) / spread, np.ones(len(z))], 1), np.zeros(2)
    for _ in range(100):
        p = sigmoid(x @ beta)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        move = np.linalg.solve(hessian, x.T @ (target - p) - 1e-3 * beta)
        beta = beta + np.clip(move, -1, 1)
        if np.abs(move).max() < 1e-8:
            break
    slope = max(beta[0], 1e-3) / spread
    return float(slope), float(beta[1] - slope * mean)
