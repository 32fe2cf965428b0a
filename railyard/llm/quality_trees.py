"""Quality classifier: boosted trees over statistics of a whole text.

Trees are grown on histograms of binned statistics and stored as flat arrays of
complete binary trees, so a batch of documents walks all trees with numpy lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from .learning import labelled_sample, sigmoid
from .text_arrays import LINE, WORD, TextBlock, lists, map_texts, repeated, shingles

_BYTES = np.arange(256)
_KINDS = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90), "lower": (_BYTES >= 97) & (_BYTES <= 122),
    "digit": (_BYTES >= 48) & (_BYTES <= 57), "white": WORD == 0, "wide": _BYTES >= 128,
    "stops": np.isin(_BYTES, np.frombuffer(b".,;:!?'\"()-", np.uint8)),
}
STATISTICS = ["log_words", "word_length", "word_length_spread", *_KINDS, "log_lines", "words_per_line",
              "distinct_words", "same_as_previous", "capitalised", "ends_in_symbol", "repeated_lines", "repeated_windows"]


@dataclass
class TreeModel:
    """Complete trees of one depth: inner node i has children 2i + 1 and 2i + 2."""
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    intercept: float


def statistics(block: TextBlock) -> np.ndarray:
    """One row of STATISTICS per text; shares of an empty text are 0."""
    words, lines, n = block.runs(WORD), block.runs(LINE), len(block)
    texts, length = words.text, (words.ends - words.starts).astype(float)
    share = lambda found, total: found / np.maximum(total, 1)
    mean = share(np.bincount(texts, length, n), words.counts)
    spread = np.sqrt(np.maximum(share(np.bincount(texts, length ** 2, n), words.counts) - mean ** 2, 0))
    hashes = words.hashes()
    _, later = repeated(texts, hashes)
    previous = np.zeros(len(words), bool)
    previous[1:] = (hashes[1:] == hashes[:-1]) & (texts[1:] == texts[:-1])
    begin, end = block.data[words.starts], block.data[words.ends - 1]
    symbol = (end < 128) & ~_KINDS["upper"][end] & ~_KINDS["lower"][end] & ~_KINDS["digit"][end] & ~_KINDS["stops"][end]
    _, later_lines = repeated(lines.text, lines.hashes())
    at, windows = shingles(words)
    _, later_windows = repeated(texts[at], windows)
    per = lambda flags, owner: np.bincount(owner[flags], minlength=n)
    size = np.diff(block.bounds)
    return np.stack([
        np.log1p(words.counts), mean, spread, *(share(block.per_text(k[block.data]), size) for k in _KINDS.values()),
        np.log1p(lines.counts), share(words.counts, lines.counts), 1 - share(per(later, texts), words.counts),
        share(per(previous, texts), words.counts), share(per(_KINDS["upper"][begin], texts), words.counts),
        share(per(symbol, texts), words.counts), share(per(later_lines, lines.text), lines.counts),
        share(per(later_windows, texts[at]), np.bincount(texts[at], minlength=n)),
    ], 1)


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64,
              smoothing: float = 1.0, min_rows: int = 5) -> TreeModel:
    """Gradient-boosted trees for the log-odds of ``y`` being 1.  Ties between splits
    go to the first statistic and lowest threshold."""
    inner, (n, width) = 2 ** depth - 1, x.shape
    cuts = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins)[1:-1])) if n else np.zeros(0) for j in range(width)]
    binned = np.stack([np.searchsorted(c, x[:, j], "left") for j, c in enumerate(cuts)], 1)
    model = TreeModel(np.zeros((trees, inner), np.int32), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)),
                      float(np.log((y.sum() + 0.5) / (n - y.sum() + 0.5))))
    z = np.full(n, model.intercept)
    for t in range(trees):
        p = sigmoid(z)
        g, h = y - p, p * (1 - p)
        node = np.zeros(n, int)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            best = np.full(count, 1e-9)
            for j in range(width):
                slot = (node - first) * bins + binned[:, j]
                gl, hl, nl = (np.bincount(slot, w, count * bins).reshape(count, bins).cumsum(1) for w in (g, h, None))
                gr, hr, nr = (s[:, -1:] - s for s in (gl, hl, nl))
                gain = gl ** 2 / (hl + smoothing) + gr ** 2 / (hr + smoothing) - (gl + gr)[:, :1] ** 2 / ((hl + hr)[:, :1] + smoothing)
                gain[(nl < min_rows) | (nr < min_rows)] = 0
                at = gain[:, :len(cuts[j])].argmax(1) if len(cuts[j]) else np.zeros(count, int)
                better = np.flatnonzero(gain[np.arange(count), at] > best) if len(cuts[j]) else np.zeros(0, int)
                best[better] = gain[better, at[better]]
                model.features[t, first + better] = j
                model.thresholds[t, first + better] = cuts[j][at[better]]
            node = 2 * node + 1 + (x[np.arange(n), model.features[t, node]] > model.thresholds[t, node])
        leaf = node - inner
        model.leaves[t] = rate * np.bincount(leaf, g, inner + 1) / (np.bincount(leaf, h, inner + 1) + smoothing)
        z += model.leaves[t, leaf]
    return model


def score_trees(model: TreeModel, x: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each row of statistics."""
    rows, inner = np.arange(len(x)), model.features.shape[1]
    z = np.full(len(x), model.intercept)
    for features, thresholds, leaves in zip(model.features, model.thresholds, model.leaves):
        node = np.zeros(len(x), int)
        while len(node) and node[0] < inner:
            node = 2 * node + 1 + (x[rows, features[node]] > thresholds[node])
        z += leaves[node - inner]
    return sigmoid(z)


def _row_lists(block: TextBlock) -> list:
    x = statistics(block)
    return [lists(x.ravel(), np.full(len(x), x.shape[1]))]


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 20_000, where: Column | None = None,
          key: str = "doc_id", text: str = "text") -> TreeModel:
    """Fit the trees on at most ``sample`` labelled documents among those that
    ``where`` admits.  Without a label every text scores one half."""
    rows = map_texts(labelled_sample(docs, labels, label, sample, key, text, where), [key, "_label"], text,
                     "x array<double>", _row_lists).toArrow().sort_by(key)
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(len(rows), len(STATISTICS))
    return fit_trees(x, rows["_label"].to_numpy().astype(float))


def quality_scores(docs: DataFrame, model: TreeModel, threshold: float = 0.3, keep: tuple[str, ...] = ("doc_id",),
                   text: str = "text") -> DataFrame:
    """The ``keep`` columns of each document with ``score``, the probability of label 1,
    and ``predicted``, 1 from ``threshold`` up.

    Null text scores as empty text.  Rows are scored one by one: repeated rows and
    extra columns change nothing, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score(block: TextBlock) -> list:
        p = score_trees(TreeModel(**shared.value), statistics(block))
        return [p, (p >= threshold).astype(np.int32)]

    return map_texts(docs, list(keep), text, "score double, predicted int", score)
