"""Language identification with marginalised unigram pieces.

Each language has a probability for every piece of a fixed public vocabulary.  A
word's probability is the sum over all ways to cut it into pieces, found by the
forward algorithm; training splits each word's count over its cuttings in the same
way (expectation maximisation).  A text's language is the one that makes its words
most likely.
"""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from .text_arrays import LETTERS, Runs, TextBlock, map_texts

LONGEST_PIECE = 6
#: Longer words are scored in parts of this many bytes.
LONGEST_WORD = 24


@dataclass
class LanguageModel:
    """``keys`` are the sorted hashes of the pieces; ``slots`` finds them by the top
    bits of a hash; row i of ``probabilities`` belongs to key i, its last row to none."""
    languages: list
    keys: np.ndarray
    slots: np.ndarray
    probabilities: np.ndarray


def _block(texts: list[bytes]) -> TextBlock:
    return TextBlock(np.frombuffer(b"".join(texts), np.uint8), np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64))


def piece_keys(path: str) -> np.ndarray:
    """Hashes of the letter sequences of a vocabulary file with one base64 piece a
    line, at most LONGEST_PIECE bytes each, and of every single byte."""
    with open(path, "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]).lstrip(b" ").lower() for line in lines if line.strip()}
    table = LETTERS > 0
    letters = {p for p in pieces if 0 < len(p) <= LONGEST_PIECE and all(table[c] for c in p)} | {bytes([c]) for c in np.flatnonzero(table)}
    return np.unique(_block(sorted(letters)).runs(LETTERS).hashes())


def _slots(keys: np.ndarray) -> np.ndarray:
    """For each value of a hash's top 18 bits, the first key at or above it."""
    return np.searchsorted(keys, np.arange(1 << 18, dtype=np.uint64) << np.uint64(46)).astype(np.int32)


def _find(keys: np.ndarray, slots: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The place of each hash among the keys, or len(keys)."""
    found = np.full(len(hashes), len(keys), np.int32)
    at, open_ = slots[(hashes >> np.uint64(46)).astype(np.int64)], np.arange(len(hashes))
    while len(open_):  # few keys share their top bits
        at = np.minimum(at, len(keys) - 1)
        here = keys[at]
        hit = here == hashes[open_]
        found[open_[hit]] = at[hit]
        on = (here < hashes[open_]) & (at < len(keys) - 1)
        open_, at = open_[on], at[on] + 1
    return found


def _parts(words: Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner text, start and end of each word, long words in several parts."""
    pieces = -(-(words.ends - words.starts) // LONGEST_WORD)
    owner = np.repeat(np.arange(len(words)), pieces)
    starts = words.starts[owner] + LONGEST_WORD * (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    return words.text[owner], starts, np.minimum(starts + LONGEST_WORD, words.ends[owner])


def _distinct(words: Runs):
    """Text and distinct-word index of each word part, then the distinct parts' starts
    and lengths, shortest first."""
    texts, starts, ends = _parts(words)
    _, first, index = np.unique(words.hashes(starts, ends), return_index=True, return_inverse=True)
    order = np.argsort((ends - starts)[first], kind="stable")
    place = np.empty(len(order), int)
    place[order] = np.arange(len(order))
    first = first[order]
    return texts, place[index], starts[first], (ends - starts)[first]


def _lattice(words: Runs, starts: np.ndarray, lengths: np.ndarray, keys: np.ndarray, slots: np.ndarray):
    """For each end position and piece length: the first word long enough, and the
    piece found there in every word from it on."""
    for end in range(1, int(lengths.max(initial=0)) + 1):
        first = int(np.searchsorted(lengths, end))
        for size in range(1, min(end, LONGEST_PIECE) + 1):
            stop = starts[first:] + end
            yield end, size, first, _find(keys, slots, words.hashes(stop - size, stop))


def word_likelihoods(words: Runs, starts: np.ndarray, lengths: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Log-probability of each distinct word in each language."""
    width = int(lengths.max(initial=0))
    forward = np.zeros((width + 1, len(lengths), len(model.languages)))
    forward[0] = 1
    for end, size, first, piece in _lattice(words, starts, lengths, model.keys, model.slots):
        forward[end, first:] += forward[end - size, first:] * model.probabilities[piece]
    return np.log(np.maximum(forward[lengths, np.arange(len(lengths))], 1e-300))


def fit_pieces(texts: list[str], languages: list[str], keys: np.ndarray, rounds: int = 4) -> LanguageModel:
    """Piece probabilities per language by expectation maximisation over the distinct
    words of the texts.  Every piece keeps a small share in every language."""
    names = sorted(set(languages))
    model = LanguageModel(names, keys, _slots(keys), np.full((len(keys) + 1, len(names)), 1 / len(keys)))
    model.probabilities[-1] = 0
    words = _block([t.encode("utf-8", "replace") for t in texts]).runs(LETTERS)
    owner, index, starts, lengths = _distinct(words)
    code = np.searchsorted(names, languages) if names else np.zeros(0, int)
    counts = np.bincount(index * len(names) + code[owner], minlength=len(lengths) * len(names)).reshape(len(lengths), -1) if names else np.zeros((0, 0))
    lattice = list(_lattice(words, starts, lengths, keys, model.slots))
    width = int(lengths.max(initial=0))
    for _ in range(rounds if len(lengths) else 0):
        forward, backward = (np.zeros((width + 1, len(lengths), len(names))) for _ in range(2))
        forward[0], backward[lengths, np.arange(len(lengths))] = 1, 1
        for end, size, first, piece in lattice:
            forward[end, first:] += forward[end - size, first:] * model.probabilities[piece]
        expected = np.zeros_like(model.probabilities)
        weight = counts / np.maximum(forward[lengths, np.arange(len(lengths))], 1e-300)
        for end, size, first, piece in reversed(lattice):
            through = model.probabilities[piece] * backward[end, first:]
            backward[end - size, first:] += through
            through *= forward[end - size, first:] * weight[first:]
            for k in range(len(names)):
                expected[:, k] += np.bincount(piece, through[:, k], len(keys) + 1)
        expected[:-1] += 0.01
        expected[-1] = 0
        model.probabilities = expected / expected.sum(0)
    return model


def train(docs: DataFrame, vocabulary: str | None = None, sample: int = 500, where: Column | None = None,
          key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit the piece probabilities on at most ``sample`` documents of each language
    among those that ``where`` admits, chosen by the hash of their ids, so that a rare
    language is learned too.  ``vocabulary`` is a file of base64 pieces; by default one
    in the folder TOKENIZER_DIR names.

    Documents are counted in 4,096 ranges of the hash first, and only the ranges that
    the sample needs are put in order.  Languages do not depend on each other, so each
    is fitted in a task of its own.
    """
    keys = piece_keys(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    known = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull() & F.col(key).isNotNull())
    known = (known if where is None else known.filter(where)).select(
        F.col(lang).alias("lang"), F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(key).alias("ticket"))
    known = known.withColumn("range", F.shiftright("ticket", 52))
    counts = known.groupBy("lang", "range").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("lang").orderBy("range")) - F.col("n")
    needed = counts.withColumn("before", before).filter(F.col("before") < sample).select("lang", "range")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("ticket", "key", "text"))
    chosen = known.join(F.broadcast(needed), ["lang", "range"]).withColumn("place", place).filter(F.col("place") <= sample)

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        model = fit_pieces(rows["text"].to_pylist(), rows["lang"].to_pylist(), keys)
        return pa.table({"lang": model.languages, "p": [model.probabilities[:, 0]]})

    fitted = chosen.select("lang", "text", "place").groupBy("lang").applyInArrow(fit, "lang string, p array<double>").toArrow().sort_by("lang")
    columns = [p.values.to_numpy() for p in fitted["p"]]
    return LanguageModel(fitted["lang"].to_pylist(), keys, _slots(keys), np.stack(columns, 1) if columns else np.zeros((len(keys) + 1, 0)))


def identify(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The ``keep`` columns of each document with ``lang_pred`` and ``score``, the
    posterior probability of that language when all are equally likely beforehand.

    Null texts and texts without a letter are ``und`` with score 0, as is every text if
    no language was learned.  Equally likely languages: the first by name.  Rows are
    judged one by one: repeated rows and extra columns change nothing, and an empty
    table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def judge(block: TextBlock) -> list:
        m = LanguageModel(**shared.value)
        if not m.languages:
            return [pa.nulls(len(block), pa.string()), np.zeros(len(block))]
        words = block.runs(LETTERS)
        texts, index, starts, lengths = _distinct(words)
        known = word_likelihoods(words, starts, lengths, m)
        total = np.stack([np.bincount(texts, known[index, k], len(block)) for k in range(len(m.languages))], 1)
        best = total.argmax(1)
        odds = np.exp(total - total.max(1, keepdims=True)).sum(1)
        return [pa.array(np.array(m.languages, object)[best], pa.string()), 1 / odds]

    lettered = docs.select(*keep, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("_lettered"), F.col(text).alias("_text"))
    found = map_texts(lettered, [*keep, "_lettered"], "_text", "lang_pred string, score double", judge)
    sure = F.col("_lettered") & F.col("lang_pred").isNotNull()
    return found.select(*keep, F.when(sure, F.col("lang_pred")).otherwise("und").alias("lang_pred"),
                        F.when(sure, F.col("score")).otherwise(0.0).alias("score"))
