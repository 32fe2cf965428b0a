"""Drawing the documents that look most like a target text collection.

Documents and targets are compared by hashed runs of one to three words.  A document's
weight adds up how much likelier each of its runs is in the target; Gumbel noise made
from its id turns taking the highest scores into a weighted draw without replacement.
The score at which the draw ends is found without sorting: every partition names the
median of what may still be the cutoff, the median of those medians, weighted by what
each partition has left, becomes the pivot, and what lies on its wrong side is
discarded, at least a quarter each time.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from railyard.operators.numbering import number_rows
from railyard.session import cut_lineage

from .text_arrays import TextBlock, map_texts, text_blocks

#: Class of each byte: letters in lower case, digits and all bytes above ASCII form words.
ALNUM = np.array([c + 1 if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else c + 33 if 65 <= c <= 90 else 0 for c in range(256)], np.uint16)
LONGEST = 64  # bytes of a word whose checksum is shifted by table


def _crc_table() -> np.ndarray:
    crc = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crc = np.where(crc & 1, crc >> 1 ^ np.uint32(0xEDB88320), crc >> 1)
    return crc


CRC = _crc_table()


def _shift_tables() -> np.ndarray:
    """[n, k, b]: what byte k of a checksum, if b, becomes when n zero bytes follow."""
    out = np.empty((LONGEST + 2, 4, 256), np.uint32)
    out[0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for n in range(1, len(out)):
        out[n] = out[n - 1] >> 8 ^ CRC[out[n - 1] & 255]
    return out


class _Checksums:
    """CRC-32 of whole arrays of strings, and of strings joined to others."""

    def __init__(self):
        self.tables = _shift_tables()
        self.blank = np.uint32(zlib.crc32(b" "))

    def shift(self, crc: np.ndarray, by: np.ndarray) -> np.ndarray:
        """What each checksum adds to that of a string with ``by`` further bytes."""
        crc, by = crc.copy(), by.copy()
        while len(by) and by.max() >= len(self.tables):  # a very long word: in steps
            far = by >= len(self.tables)
            crc[far] = self.shift(crc[far], np.full(int(far.sum()), len(self.tables) - 1))
            by[far] -= len(self.tables) - 1
        out = np.zeros(len(crc), np.uint32)
        for k in range(4):
            out ^= self.tables[by, k, crc >> np.uint32(8 * k) & np.uint32(255)]
        return out

    def words(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        out = np.zeros(len(starts), np.uint32)
        short = np.flatnonzero(sizes <= LONGEST)
        short = short[np.argsort(-sizes[short], kind="stable")]
        at, left = starts[short], sizes[short]
        crc = np.full(len(short), 0xFFFFFFFF, np.uint32)
        for i in range(int(left[0]) if len(left) else 0):
            n = np.searchsorted(-left, -i)  # words with more than i bytes come first
            crc[:n] = CRC[(crc[:n] ^ data[at[:n] + i]) & 255] ^ crc[:n] >> 8
        out[short] = ~crc
        for i in np.flatnonzero(sizes > LONGEST):
            out[i] = zlib.crc32(data[starts[i]:starts[i] + sizes[i]])
        return out


def features(block: TextBlock, sums: _Checksums, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, bucket) of every run of one to three words, and the words of each text.
    Words are in lower case and joined by one blank."""
    words = block.runs(ALNUM)
    lower = np.where((block.data >= 65) & (block.data <= 90), block.data + 32, block.data).astype(np.uint8)
    sizes, text = words.ends - words.starts, words.text
    one = sums.words(lower, words.starts, sizes)
    texts, found, run = [text], [one % buckets], one
    led = sums.shift(np.full(len(one), sums.blank), sizes) ^ one  # a blank and the word
    for n in (2, 3):
        run = sums.shift(run[:-1], sizes[n - 1:] + 1) ^ led[n - 1:]
        whole = text[n - 1:] == text[:len(text) - n + 1]
        texts.append(text[n - 1:][whole])
        found.append(run[whole] % buckets)
    return np.concatenate(texts), np.concatenate(found).astype(np.int64), words.counts


def bucket_counts(docs: DataFrame, buckets: int = 10_000, text: str = "text") -> np.ndarray:
    """How many runs of words of all texts fall in each bucket.  Tasks add up their own
    texts first, so the driver gets one number a bucket."""
    def count(batches):
        sums, total = _Checksums(), np.zeros(buckets, np.int64)
        for batch in batches:
            for _, block in text_blocks(batch.column(0)):
                total += np.bincount(features(block, sums, buckets)[1], minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[at])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in docs.select(text).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of a nat that a run in each bucket speaks for the target."""
    s, t, n = source.astype(float), target.astype(float), len(source)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def noise(key: str, seed: int) -> Column:
    """Gumbel noise in thousandths, the same for an id in every run."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")).cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0))).cast("long")


def cutoff(keys: DataFrame, take: int) -> tuple[int, int] | None:
    """The (score, id) of the row at place ``take``, highest score first and ties by
    smaller id.  ``keys`` has these two columns; each of its partitions is sorted so.

    A round is one pass over the keys.  It splits what each partition has left at the
    pivot and brings back the size and the median of both sides, so the next pivot is
    known whichever side holds the place.
    """
    def halves(pivot, low, high):
        """``low`` and ``high`` bound what is left, both excluded."""
        def run(batches):
            batches = [b for b in batches if len(b)]
            score = np.concatenate([np.zeros(0, np.int64), *[b["score"].to_numpy() for b in batches]])
            ids = np.concatenate([np.zeros(0, np.int64), *[b["id"].to_numpy() for b in batches]])
            before = lambda key: int(((score > key[0]) | (score == key[0]) & (ids < key[1])).sum())
            upto = lambda key: before(key) + int(((score == key[0]) & (ids == key[1])).sum())
            begin, end = upto(high) if high else 0, before(low) if low else len(score)
            sides = [(begin, end)] if pivot is None else [(begin, before(pivot)), (upto(pivot), end)]
            rows = [(side, b - a, int(score[(a + b) // 2]), int(ids[(a + b) // 2])) for side, (a, b) in enumerate(sides) if b > a]
            if pivot is not None and upto(pivot) > before(pivot):
                rows.append((2, upto(pivot) - before(pivot), *pivot))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["side", "n", "score", "id"])
        return run

    pivot = low = high = None
    while True:
        rows = keys.mapInArrow(halves(pivot, low, high), "side long, n long, score long, id long").collect()
        held = [sum(r.n for r in rows if r.side == side) for side in range(3)]
        if pivot is None:
            side = 0
        elif take <= held[0]:
            side, low = 0, pivot
        elif take <= held[0] + held[2]:
            return pivot
        else:
            side, high, take = 1, pivot, take - held[0] - held[2]
        if not 0 < take <= held[side]:
            return None
        seen = 0
        for r in sorted((r for r in rows if r.side == side), key=lambda r: (-r.score, r.id)):
            seen += r.n
            if 2 * seen >= held[side]:
                pivot = (r.score, r.id)
                break


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, buckets: int = 10_000, seed: int = 42,
             key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_features, weight, score, rank) of every document.  Of those with at least
    ``least_words`` words, ``percent`` of a hundred are drawn and ranked from 1, highest
    score first and ties by smaller id; the others have no rank.

    Null and empty texts have no words and a weight of 0.  A document without an id has
    neither score nor rank.  Repeated rows are scored and drawn as often as they occur.
    Extra columns are ignored, and an empty table gives an empty result.
    """
    gain = docs.sparkSession.sparkContext.broadcast(gains(bucket_counts(docs, buckets, text), bucket_counts(target, buckets, text)))

    def weigh(block: TextBlock) -> list:
        texts, found, words = features(block, _Checksums(), buckets)
        total = np.zeros(len(block), np.int64)
        np.add.at(total, texts, gain.value[found])
        return [np.bincount(texts, minlength=len(block)), total, words]

    scored = map_texts(docs.select(F.col(key).cast("long").alias("id"), text), ["id"], text, "n_features long, weight long, n_words long", weigh)
    scored = scored.withColumn("score", F.col("weight") + noise("id", seed))
    scored = cut_lineage(scored.sortWithinPartitions(F.desc("score"), "id"))
    able = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    take = percent * scored.filter(able).count() // 100
    last = cutoff(scored.filter(able).select("score", "id"), take)
    drawn = F.lit(False) if last is None else able & ((F.col("score") > last[0]) | (F.col("score") == last[0]) & (F.col("id") <= last[1]))
    columns = [F.col("id").alias(key), "n_features", "weight", "score"]
    ranked = number_rows(scored.filter(drawn).withColumn("_order", F.struct(-F.col("score"), "id")), "_order", "rank", reliable=True)
    return ranked.select(*columns, F.when(F.col("rank") <= take, F.col("rank")).alias("rank")).unionByName(
        scored.filter(~drawn | drawn.isNull()).select(*columns, F.lit(None).cast("long").alias("rank")))
