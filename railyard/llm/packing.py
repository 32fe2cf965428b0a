"""Packing documents into training sequences of fixed length.

Documents are tokenized, cut only if longer than a sequence, and placed by best fit.
A local search then swaps pieces between underfull sequences: every exchange raises
the sum of squared fills, which drains the emptiest sequences until they vanish.
"""

from __future__ import annotations

import base64
import os
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from railyard.session import cut_lineage

#: How the vocabulary's texts are split before merging: English contractions, then runs
#: of letters, digits or other signs with a blank before them, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a byte-level vocabulary file, a base64 token and its id a line.
    No string is special in it."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    return tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class TokenIds:
    """Token ids as a tokenizers file gives them.  The same vocabulary as ranks, beside it
    under the ending .tiktoken, gives them several times faster for all texts but those
    that hold a special token's string or a run of blanks too long for it."""

    def __init__(self, tokenizer: str):
        self.full = Tokenizer.from_file(tokenizer)
        self.fast = load_encoding(os.path.splitext(tokenizer)[0] + ".tiktoken")
        self.special = [token.content for token in self.full.get_added_tokens_decoder().values()]

    def __call__(self, text: str) -> np.ndarray:
        if not any(token in text for token in self.special):
            try:
                return self.fast.encode_to_numpy(text, disallowed_special=())
            except ValueError:  # its pattern search ran out of room
                pass
        return np.array(self.full.encode(text, add_special_tokens=False).ids, np.uint32)


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end: int = 0, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """(key, piece, start, length, ids_crc32): each document's tokens and the ``end``
    token in pieces of ``length``, of which the first may be shorter."""
    source = docs.select(key, F.coalesce(text, F.lit("")).alias("text"))
    kind = dict(source.dtypes)[key]

    def cut(batches):
        token_ids = TokenIds(tokenizer)
        for batch in batches:
            owner, out = [], []
            for i, value in enumerate(batch.column(1)):
                ids = np.append(token_ids(value.as_py()), np.uint32(end)).astype("<u4")
                first = len(ids) % length or length
                edges = [0, *range(first, len(ids) + 1, length)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    owner.append(i)
                    out.append((k, a, b - a, zlib.crc32(ids[a:b])))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner, pa.int64())), *columns], names=[key, "piece", "start", "length", "ids_crc32"])

    return source.mapInArrow(cut, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Place items, longest first, each into the fullest bin that can take it.  Returns
    each item's bin and the free room of each bin."""
    place, free = np.zeros(len(lengths), int), []
    waiting: list[list[int]] = [[] for _ in range(room + 1)]  # bins by free room
    open_ = 0  # bit r is set if a bin has r free
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = open_ >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            b = waiting[left].pop()
            if not waiting[left]:
                open_ ^= 1 << left
        else:
            left, b = room, len(free)
            free.append(room)
        place[i], free[b] = b, left - size
        if free[b]:
            waiting[free[b]].append(b)
            open_ |= 1 << free[b]
    return place, np.array(free, int)


def drain(lengths: np.ndarray, place: np.ndarray, free: np.ndarray, room: int, patience: int = 50, exchanges: int = 5_000) -> np.ndarray:
    """Empty bins by exchanges and return the items' new bins.

    The emptiest bin gives its items away one by one: an item moves to a bin with room
    for it, or changes places with one or two smaller items whose bin it fills up
    further.  The search ends after ``patience`` bins in a row that could not improve,
    after ``exchanges`` exchanges, or once the free room left is less than one bin.
    """
    place, free = place.copy(), free.copy()
    loose = np.flatnonzero(free[place] > 0)  # items of underfull bins
    stuck = np.zeros(len(free), bool)
    failed = done = 0
    while failed < patience and done < exchanges and free[free < room].sum() >= room:
        candidates = np.where(stuck | (free == room), -1, free)
        source = int(candidates.argmax())
        if candidates[source] <= 0:
            break
        moved, improved = True, False
        while moved and free[source] < room and done < exchanges:
            moved = False
            for i in sorted(loose[place[loose] == source], key=lambda k: -lengths[k]):
                size = lengths[i]
                # Giving to fuller bins alone raises the sum of squared fills, so this ends.
                others = loose[(place[loose] != source) & (free[place[loose]] <= free[source])]
                bins = place[others]
                fits = np.where((free >= size) & (free <= free[source]), free, room + 1)
                fits[source] = room + 1
                back: list[int] = []
                if fits.min() <= room:
                    target = int(fits.argmin())
                else:
                    gain = size - lengths[others]
                    gain[(gain > free[bins])] = 0
                    k = int(gain.argmax()) if len(gain) else 0
                    if len(gain) and gain[k] > 0:
                        target, back = int(bins[k]), [int(others[k])]
                    else:
                        target, back = _two_for_one(lengths, others, bins, free, int(size))
                        if not back:
                            continue
                given = size - sum(int(lengths[k]) for k in back)
                place[i] = target
                place[back] = source
                free[target] -= given
                free[source] += given
                moved = improved = True
                done += 1
                break
        if improved:  # the other bins have changed and may improve again
            stuck[:], failed = False, 0
        else:
            failed += 1
        stuck[source] = True
    return place


def _two_for_one(lengths, items, bins, free, size) -> tuple[int, list[int]]:
    """Two neighbours by size in one bin that together are smaller than ``size`` by at
    most the bin's free room, with the largest gain."""
    order = np.lexsort((lengths[items], bins))
    items, bins = items[order], bins[order]
    gain = np.where(bins[1:] == bins[:-1], size - lengths[items[1:]] - lengths[items[:-1]], 0)
    gain[gain > free[bins[1:]]] = 0
    if not len(gain) or gain.max() <= 0:
        return -1, []
    k = int(gain.argmax())
    return int(bins[k]), [int(items[k]), int(items[k + 1])]


def pack(pieces: DataFrame, length: int = 2048, group: int = 50_000) -> DataFrame:
    """``pieces`` with sequence_id and offset, gapless from 0 in each sequence.

    Pieces are dealt by hash to groups of about ``group``, each packed in a task of its
    own; a group wastes less than one sequence more than packing all at once.
    """
    pieces = cut_lineage(pieces)
    groups = max(1, -(-pieces.count() // group))
    names = pieces.columns
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*names), F.lit(groups)).cast("long"))

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([(n, "ascending") for n in names])
        lengths = table["length"].to_numpy()
        where, free = best_fit(lengths, length)
        where = drain(lengths, where, free, length)
        order = np.argsort(where, kind="stable")
        before = np.concatenate(([0], np.cumsum(lengths[order])))[:-1]
        first = np.searchsorted(where[order], where[order])
        offset = np.empty(len(order), np.int64)
        offset[order] = before - before[first]
        ids = (table["_group"][0].as_py() << 32) + where if len(table) else where
        return table.drop_columns("_group").append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offset))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("_group").applyInArrow(place, schema + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's pieces with their place in sequences of at most ``length``
    tokens.

    ``tokenizer`` is a byte-level tokenizers file, by default one in the folder that
    TOKENIZER_DIR names.  A null or empty text is just its end token.  Repeated rows
    are packed as often as they occur, extra columns are ignored, and an empty table
    gives an empty result.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(token_pieces(docs, tokenizer, length, key=key, text=text), length)
