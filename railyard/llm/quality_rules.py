"""Quality rules: counts that reject plainly broken texts, and a classifier for the
rest.

The classifier is a logistic regression on hashed words and character trigrams,
trained on labelled documents and calibrated on a part of them that it has not seen.
A text is kept when no count rejects it and its probability of good quality reaches
a fixed threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .learning import Entries, calibrate, fit_logistic, labelled_sample, sigmoid
from .text_arrays import LINE, WORD, TextBlock, lists, map_texts, repeated, shingles

WORD_SLOTS, TRIGRAM_SLOTS = 1 << 18, 1 << 16
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
MIN_WORDS, MAX_REPEATED = 10, 0.2
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass
class QualityModel:
    weights: np.ndarray
    intercept: float
    slope: float = 1.0
    offset: float = 0.0


def ngrams(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, feature, value) for every word and every trigram of bytes.  The values
    of a text's words sum to 1, and so do those of its trigrams."""
    words = block.runs(WORD)
    size = np.diff(block.bounds)
    owner = np.repeat(np.arange(len(block)), size)
    data = block.data.astype(np.uint32)
    at = np.flatnonzero(owner[2:] == owner[:-2]) if len(data) > 2 else np.zeros(0, int)
    trigrams = (data[at] | data[at + 1] << 8 | data[at + 2] << 16) * np.uint32(2654435761) >> np.uint32(16)
    texts = np.concatenate([words.text, owner[at]])
    values = np.concatenate([(1 / np.maximum(words.counts, 1))[words.text], (1 / np.maximum(size - 2, 1))[owner[at]]])
    features = np.concatenate([(words.hashes() % np.uint64(WORD_SLOTS)).astype(np.int64), trigrams.astype(np.int64) + WORD_SLOTS])
    return texts, features, values


def _compact(block: TextBlock) -> list:
    """A text's distinct features and their summed values."""
    texts, features, values = ngrams(block)
    key, where = np.unique(texts * (WORD_SLOTS + TRIGRAM_SLOTS) + features, return_inverse=True)
    counts = np.bincount(key // (WORD_SLOTS + TRIGRAM_SLOTS), minlength=len(block))
    return [lists((key % (WORD_SLOTS + TRIGRAM_SLOTS)).astype(np.int32), counts),
            lists(np.bincount(where, values, len(key)).astype(np.float32), counts)]


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 8_000,
          key: str = "doc_id", text: str = "text") -> QualityModel:
    """Fit the classifier on at most ``sample`` labelled documents; every fifth one is
    left out of the fit and used to calibrate it.  The fit runs in one task and only the
    model comes back to the driver.  Without a label every text scores one half."""
    size = WORD_SLOTS + TRIGRAM_SLOTS
    rows = map_texts(labelled_sample(docs, labels, label, sample, key, text), [key, "_label"], text,
                     "features array<int>, weights array<float>", _compact)

    def fit(rows: pa.Table) -> pa.Table:
        y = rows["_label"].to_numpy().astype(np.float64)
        aside = np.empty(len(y), bool)
        aside[pa.compute.sort_indices(rows[key]).to_numpy()] = np.arange(len(y)) % 5 == 4
        owner = np.repeat(np.arange(len(y), dtype=np.int32), pa.compute.list_value_length(rows["features"]).to_numpy())
        entries = Entries(owner, *[pa.compute.list_flatten(rows[c]).to_numpy() for c in ("features", "weights")], (len(y), size))
        weights, intercept = fit_logistic(entries, y, ~aside)
        z = entries.dot(weights) + intercept
        return pa.table([pa.array([x]) for x in (weights, intercept, *calibrate(z[aside], y[aside]))], names=["weights", "intercept", "slope", "offset"])

    fitted = rows.groupBy().applyInArrow(fit, "weights array<float>, intercept double, slope double, offset double").toArrow()
    if not len(fitted):
        return QualityModel(np.zeros(size, np.float32), 0.0)
    return QualityModel(fitted["weights"].combine_chunks().flatten().to_numpy(), *[fitted[c][0].as_py() for c in ("intercept", "slope", "offset")])


def counts(block: TextBlock) -> tuple[np.ndarray, ...]:
    """Per text: words, characters in words, symbols, lines with a word that equal an
    earlier line, and words inside five-word windows that occur again."""
    words, lines = block.runs(WORD), block.runs(LINE)
    white = WORD[block.data] == 0
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    texts = lines.text[filled]
    _, later = repeated(texts, lines.hashes()[filled])
    at, windows = shingles(words)
    whole = words.counts[words.text[at]] >= 5
    again, _ = repeated(words.text[at[whole]], windows[whole])
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, at[whole][again], 1)
    np.subtract.at(cover, at[whole][again] + 5, 1)
    covered = np.cumsum(cover)[:-1] > 0
    return (words.counts, block.per_text(((block.data & 0xC0) != 0x80) & ~white), block.per_text(SYMBOLS[block.data]),
            np.bincount(texts[later], minlength=len(block)), np.bincount(words.text[covered], minlength=len(block)))


def quality_rules(docs: DataFrame, model: QualityModel, threshold: float = 0.5, keep: tuple[str, ...] = ("doc_id",),
                  text: str = "text") -> DataFrame:
    """The ``keep`` columns of each document, its counts, ``base_failed``, the
    calibrated ``score`` and the verdict ``kept``.

    Null text counts as empty and fails.  Rows are judged one by one, so repeated
    rows and extra columns change nothing, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def judge(block: TextBlock) -> list:
        m = QualityModel(**shared.value)
        found = counts(block)
        texts, features, values = ngrams(block)
        z = np.bincount(texts, m.weights[features] * values, len(block)) + m.intercept
        score = sigmoid(m.slope * z + m.offset)
        failed = (found[0] < MIN_WORDS) | (found[4] > MAX_REPEATED * found[0])
        return [*found, failed, score, ~failed & (score >= threshold)]

    return map_texts(docs, list(keep), text, COUNTS + ", base_failed boolean, score double, kept boolean", judge)
