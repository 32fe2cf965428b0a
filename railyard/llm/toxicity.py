"""Toxicity by multiple-instance learning.

Only whole documents carry labels, yet the offence sits in single sentences.  Each
sentence gets a probability of its own; a document is toxic unless every sentence is
clean (noisy-or).  Training passes each document's error on to the sentences that
caused it, so the fitted model also says which sentences offend.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from .learning import Adam, Entries, labelled_sample, sigmoid
from .text_arrays import LETTERS, TextBlock, lists, map_texts, mix

SLOTS = 1 << 18
PREFIXES = (4, 6, 8)
#: Sentences end at . ! ? and line feeds.
SENTENCE = np.where(np.isin(np.arange(256), np.frombuffer(b".!?\n", np.uint8)), 0, np.arange(1, 257)).astype(np.uint16)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    intercept: float


def sentence_features(block: TextBlock):
    """The block's sentences, and (sentence, feature) for every word and for the word
    beginnings of 4, 6 and 8 bytes."""
    sentences, words = block.runs(SENTENCE), block.runs(LETTERS)
    owner = np.searchsorted(sentences.starts, words.starts, "right") - 1
    owners, features = [owner], [words.hashes() % np.uint64(SLOTS)]
    for size in PREFIXES:
        long = np.flatnonzero(words.ends - words.starts > size)
        starts = words.starts[long]
        owners.append(owner[long])
        features.append(mix(words.hashes(starts, starts + size) + np.uint64(size)) % np.uint64(SLOTS))
    return sentences, np.concatenate(owners), np.concatenate(features).astype(np.int32)


def _compact(block: TextBlock) -> list:
    """Per text: how many features each sentence has, and the features."""
    sentences, owner, features = sentence_features(block)
    order = np.argsort(owner, kind="stable")
    sizes = np.bincount(owner, minlength=len(sentences)).astype(np.int32)
    per_text = np.bincount(sentences.text, sizes, len(block)).astype(int)
    return [lists(sizes, sentences.counts), lists(features[order], per_text)]


def evidence(documents: np.ndarray, features: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How far each feature's share of toxic documents lies from chance: its log-odds
    ratio, shrunk towards 0 for features of few documents."""
    pairs = np.unique(documents * SLOTS + features)
    toxic = y[pairs // SLOTS] > 0
    inside, outside = (np.bincount(pairs[k] % SLOTS, minlength=SLOTS) for k in (toxic, ~toxic))
    ratio = np.log((inside + 0.5) / (y.sum() + 1)) - np.log((outside + 0.5) / (len(y) - y.sum() + 1))
    return ratio * (inside + outside) / (inside + outside + 20)


def fit_noisy_or(texts: np.ndarray, sentences: np.ndarray, features: np.ndarray, y: np.ndarray,
                 epochs: int = 40, rate: float = 0.1, decay: float = 1e-4) -> ToxicityModel:
    """``texts`` names each sentence's document, ``sentences`` each feature's sentence.
    Each feature's weight is learned in units of its evidence, so features that mark
    single documents by chance stay small."""
    scale = evidence(texts[sentences], features, y)
    strong = np.abs(scale) > 0.3
    used = strong[features]
    features = features[used]
    entries = Entries(sentences[used], features, scale[features], (len(texts), SLOTS))
    model = Adam(SLOTS + 1, rate)
    model.w[SLOTS] = -4.0
    for _ in range(epochs):
        z = entries.dot(model.w[:SLOTS]) + model.w[SLOTS]
        clean = np.bincount(texts, np.logaddexp(0, z), len(y))  # minus the log of the chance that all are clean
        odds = 1 / np.expm1(np.clip(clean, 1e-9, 50))
        error = sigmoid(z) * np.where(y > 0, -odds, 1.0)[texts] / max(len(y), 1)
        model.step(np.append(entries.back(error), error.sum()) + decay * np.append(model.w[:SLOTS], 0))
    return ToxicityModel((model.w[:SLOTS] * np.where(strong, scale, 0)).astype(np.float32), float(model.w[SLOTS]))


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = 6_000, where: Column | None = None,
          key: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Fit the sentence model on at most ``sample`` labelled documents among those
    that ``where`` admits.  Without a label every sentence counts as nearly clean."""
    rows = map_texts(labelled_sample(docs, labels, label, sample, key, text, where), [key, "_label"], text,
                     "sizes array<int>, features array<int>", _compact).toArrow().sort_by(key)
    if not len(rows):
        return ToxicityModel(np.zeros(SLOTS, np.float32), -4.0)
    sizes = rows["sizes"].combine_chunks().flatten().to_numpy()
    texts = np.repeat(np.arange(len(rows)), pa.compute.list_value_length(rows["sizes"]).to_numpy())
    return fit_noisy_or(texts, np.repeat(np.arange(len(sizes)), sizes),
                        rows["features"].combine_chunks().flatten().to_numpy(), rows["_label"].to_numpy().astype(float))


def toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, keep: tuple[str, ...] = ("doc_id",),
             text: str = "text") -> DataFrame:
    """The ``keep`` columns of each document with its ``score``, ``predicted`` (1 from
    ``threshold`` up) and ``offending``: start, end and score of the sentences that
    alone reach the threshold, in characters from the text's start, end exclusive.

    Null and empty texts have no sentence and score 0.  Rows are scored one by one:
    repeated rows and extra columns change nothing, and an empty table gives an empty
    result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score(block: TextBlock) -> list:
        m = ToxicityModel(**shared.value)
        sentences, owner, features = sentence_features(block)
        z = np.bincount(owner, m.weights[features], len(sentences)) + m.intercept
        p = -np.expm1(-np.bincount(sentences.text, np.logaddexp(0, z), len(block)))
        bad = np.flatnonzero(sigmoid(z) >= threshold)
        at, text_of = block.code_points(), sentences.text[bad]
        offset = at[block.bounds[text_of]]
        spans = pa.StructArray.from_arrays([pa.array(at[sentences.starts[bad]] - offset), pa.array(at[sentences.ends[bad]] - offset),
                                            pa.array(sigmoid(z[bad]))], ["start", "end", "score"])
        ends = np.concatenate(([0], np.cumsum(np.bincount(text_of, minlength=len(block))))).astype(np.int32)
        return [p, (p >= threshold).astype(np.int32), pa.ListArray.from_arrays(pa.array(ends), spans)]

    return map_texts(docs, list(keep), text, "score double, predicted int, "
                     "offending array<struct<start: bigint, end: bigint, score: double>>", score)
