"""Byte-level byte-pair encoding of whole texts, and back.

A vocabulary file is turned into a sentencepiece model without any training: every
byte stands for one letter, a token's score is its negated rank, and texts are not
normalised, so joining the best-scored neighbours first is joining by rank.  Texts are
cut by the vocabulary's split pattern and every cut is encoded on its own.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterable
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from .packing import SPLIT
from .text_arrays import BLOCK_BYTES

#: Cuts whose tokens a task remembers at once.
REMEMBERED = 100_000


def read_ranks(lines: Iterable[str]) -> dict[bytes, int]:
    """Tokens and their ids from a vocabulary, a base64 token and its id a line."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _letters(data: bytes) -> str:
    """One letter for each byte, from U+0100 on."""
    return (np.frombuffer(data, np.uint8).astype("<u2") + np.uint16(0x100)).tobytes().decode("utf-16-le")


def _field(number: int, value: int | float | bytes) -> bytes:
    """One field of a protocol buffer message: a count, a 32-bit float or bytes."""
    def count(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes(out + bytes([n]))

    if isinstance(value, float):
        return count(number << 3 | 5) + struct.pack("<f", value)
    return count(number << 3) + count(value) if isinstance(value, int) else count(number << 3 | 2) + count(len(value)) + value


def model_bytes(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece model of the vocabulary.  Pieces stand in order of rank; the
    unknown piece that every model needs comes last and is never produced."""
    piece = lambda text, score, kind: _field(1, _field(1, text.encode()) + _field(2, float(score)) + _field(3, kind))
    pieces = b"".join(piece(_letters(token), -rank, 1) for token, rank in sorted(ranks.items(), key=lambda item: item[1]))
    pairs = _field(3, 2) + _field(40, len(ranks)) + b"".join(_field(n, (1 << 64) - 1) for n in (41, 42, 43))  # merge by score; no control pieces
    plain = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)  # no blank added, removed or replaced
    return pieces + piece("<unk>", 0, 2) + _field(2, pairs) + _field(3, plain)


def _spans(parts: list) -> list[tuple[int, int]]:
    """Begin and end of each part when all are joined."""
    return list(pairwise(accumulate(map(len, parts), initial=0)))


class Codec:
    """Token ids of texts."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.cuts = regex.compile(split)
        self.whole = {token: struct.pack("<I", rank) for token, rank in ranks.items()}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(ranks))
        self.ids = np.array(sorted(ranks.values()), "<u4")  # piece number to token id
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, little-endian with 32 bits each.  A cut that is a token
        itself is that token, even if no joining leads to it."""
        cut = [self.cuts.findall(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = list(set().union(*cut) - self.known.keys())
        data = [c.encode() for c in new]
        letters = _letters(b"".join(data))
        spelled = self.model.encode([letters[a:b] for a, b in _spans(data)], num_threads=1)
        ids = self.ids[np.fromiter(chain.from_iterable(spelled), np.int64)].tobytes()
        self.known.update(zip(new, [self.whole.get(d) or ids[4 * a:4 * b] for d, (a, b) in zip(data, _spans(spelled))]))
        return [b"".join(map(self.known.__getitem__, cuts)) for cuts in cut]


def _vocabulary(df: DataFrame, path: str | None):
    """The vocabulary's lines for every task, so that only the driver needs the file."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")) as lines:
        return df.sparkSession.sparkContext.broadcast(list(lines))


def encode(docs: DataFrame, vocabulary: str | None = None, split: str = SPLIT, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The ``keep`` columns, ``n_tokens`` and ``ids``: little-endian unsigned 32-bit
    token ids, as training jobs load them.

    ``vocabulary`` is a file of ranks, by default one in the folder that TOKENIZER_DIR
    names.  No string is special.  A null or empty text has no tokens.  A very long
    text or cut takes time and memory in proportion to its length.  Rows are encoded one
    by one, so repeated rows and extra columns change nothing, and an empty table gives
    an empty result.
    """
    lines = _vocabulary(docs, vocabulary)
    source = docs.select(*keep, F.coalesce(text, F.lit("")).alias("_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1])

    def run(batches):
        codec = Codec(read_ranks(lines.value), split)
        for batch in batches:
            texts, at = batch.column(len(keep)), 0
            ends = np.cumsum(pa.compute.binary_length(texts).to_numpy())
            while at < len(batch):  # about a megabyte of text at once
                to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BLOCK_BYTES, "right")))
                ids = codec.encode(texts.slice(at, to - at).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*[c.slice(at, to - at) for c in batch.columns[:-1]], pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=[*keep, "n_tokens", "ids"])
                at = to

    return source.mapInArrow(run, fields + ", n_tokens long, ids binary")


def decode(tokens: DataFrame, vocabulary: str | None = None, keep: tuple[str, ...] = ("doc_id",), ids: str = "ids") -> DataFrame:
    """The ``keep`` columns and ``decoded``, the bytes that the token ids stand for: those
    of the text they were made from.  Null ids stand for no bytes; an id outside the
    vocabulary is an error."""
    lines = _vocabulary(tokens, vocabulary)
    source = tokens.select(*keep, F.coalesce(ids, F.lit(b"")).alias("_ids"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1])

    def run(batches):
        words = {rank: token for token, rank in read_ranks(lines.value).items()}
        for batch in batches:
            found = [b"".join(map(words.__getitem__, np.frombuffer(row.as_buffer(), "<u4").tolist())) for row in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.binary())], names=[*keep, "decoded"])

    return source.mapInArrow(run, fields + ", decoded binary")
