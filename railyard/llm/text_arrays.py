"""Texts as flat numpy arrays.

A block holds the UTF-8 bytes of several texts side by side.  Words, lines and
n-grams are index ranges into it, and the 64-bit hash of any range costs two array
reads, so statistics over whole corpora need no Python strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

BLOCK_BYTES = 1 << 20
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
#: Class of each byte: its value plus one, or 0 for what lies between words (blank,
#: tab to carriage return), between lines, or between runs of lower-cased letters.
WORD = np.where(WHITE, 0, np.arange(1, 257)).astype(np.uint16)
LINE = np.where(np.arange(256) == 10, 0, np.arange(1, 257)).astype(np.uint16)
LETTERS = np.array([c + 1 if c >= 128 or 97 <= c <= 122 else c + 33 if 65 <= c <= 90 else 0 for c in range(256)], np.uint16)

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 62, 257).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def unit(h: np.ndarray) -> np.ndarray:
    """Mixed 64-bit integers as numbers from 0 up to 1."""
    return (h >> np.uint64(11)).astype(np.float64) * 2.0 ** -53


class _Powers:
    """The powers of a number modulo 2**64, kept as far as they were needed.  Tasks are
    sent the number alone."""

    def __init__(self, base: int):
        self.base, self.table = base, np.zeros(0, np.uint64)

    def __reduce__(self):
        return _Powers, (self.base,)

    def upto(self, n: int) -> np.ndarray:
        if len(self.table) < n:
            table = np.full(max(n, BLOCK_BYTES + 1), self.base, np.uint64)
            table[0] = 1
            self.table = np.multiply.accumulate(table)
        return self.table[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


class TextBlock:
    """The bytes of some texts; text i lies at ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def runs(self, classes: np.ndarray) -> "Runs":
        """Longest ranges of bytes whose class is not 0, none across two texts."""
        coded = classes[self.data]
        inside = coded != 0
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = self.bounds[(self.bounds > 0) & (self.bounds < len(self.data))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        return Runs(self, coded, np.flatnonzero(first), np.flatnonzero(last) + 1)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Number of set bytes in each text."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def code_points(self) -> np.ndarray:
        """Characters before each byte position, counted from the block's start."""
        return np.concatenate(([0], np.cumsum((self.data & 0xC0) != 0x80, dtype=np.int64)))


class Runs:
    """Ranges ``starts[i]:ends[i]`` of a block, in order."""

    def __init__(self, block: TextBlock, coded: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.block, self.starts, self.ends = block, starts, ends
        self.first = np.searchsorted(starts, block.bounds)  # runs of text i: first[i]:first[i + 1]
        self._coded, self._sums = coded, None

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The text that each run belongs to."""
        return np.repeat(np.arange(len(self.block)), self.counts)

    def hashes(self, starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> np.ndarray:
        """A hash of the coded bytes of each range; equal bytes give equal hashes
        wherever they lie."""
        if self._sums is None:
            terms = _VALUES[self._coded] * _UP.upto(len(self._coded))
            self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))
        starts = self.starts if starts is None else starts
        ends = self.ends if ends is None else ends
        return mix((self._sums[ends] - self._sums[starts]) * _DOWN.upto(len(self._coded) + 1)[starts])


def shingles(words: Runs, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every window of ``size`` words.  A shorter text that
    has a word has one window, all its words."""
    hashes, n = words.hashes(), len(words)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    counts = words.counts
    left = np.repeat(words.first[1:], counts) - np.arange(n)  # words from here to the text's end
    begin = (left >= size) | ((np.arange(n) == np.repeat(words.first[:-1], counts)) & (np.repeat(counts, counts) < size))
    at = np.flatnonzero(begin)
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        inside = left[at] > k
        total[inside] += hashes[at[inside] + k] * factors[k]
    return at, mix(total)


def repeated(texts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks items whose hash occurs again in the same text, and those among them
    that are not the text's first with it."""
    key = hashes ^ mix(texts.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    again, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:][same]] = True
    again[order[1:][same]] = again[order[:-1][same]] = True
    return again, later


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, TextBlock]]:
    """The texts of an Arrow column (null: empty) in blocks of about ``size`` bytes,
    each with the index of its first row.  A longer text is a block of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, TextBlock(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


def map_texts(docs: DataFrame, keep: list[str], text: str, fields: str,
              compute: Callable[[TextBlock], list]) -> DataFrame:
    """One row per row of ``docs``: its ``keep`` columns, then what ``compute``
    returns for its block, one array for each of ``fields`` (a DDL string)."""
    source = docs.select(*keep, text)
    schema = StructType([*source.schema.fields[:-1], *DataType.fromDDL(fields).fields])
    n, names = len(keep), schema.names

    def run(batches):
        for batch in batches:
            for at, block in text_blocks(batch.column(n)):
                new = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(block)]
                kept = [batch.column(i).slice(at, len(block)) for i in range(n)]
                yield pa.RecordBatch.from_arrays(kept + new, names=names)

    return source.mapInArrow(run, schema)


def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A list column: ``counts[i]`` of the values for row i."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32)), pa.array(values))
