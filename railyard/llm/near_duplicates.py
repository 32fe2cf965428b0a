"""Near-duplicate documents by DartMinHash.

A document is the weighted set of its five-word shingles.  Random darts, drawn from
the shingles' hashes, land on the plane of weight and time over each shingle; a dart
counts when it lands below the shingle's weight, and each signature coordinate keeps
its earliest one.  Two documents share a coordinate with a probability equal to their
weighted similarity, and a long document costs no more darts than a short one.  A
document that repeats itself gets a second signature, in which every shingle weighs 1,
so it also meets copies that repeat more or less of it.  Documents that agree in a
whole band of coordinates form candidate groups, inside which exact similarities of the
plain sets decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from railyard.session import cut_lineage

from .components import connected_components
from .text_arrays import WORD, TextBlock, lists, map_texts, mix, shingles, text_blocks, unit

#: Ends of the time cells in which darts are drawn; more follow by the same factor.
FIRST_CELL, GROWTH = 1 / 8, 2.0


def weighted_shingles(block: TextBlock, size: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, weight), sorted by text.  A shingle that occurs n times weighs
    1 + ln n, so long repetition adds little."""
    words = block.runs(WORD)
    at, hashes = shingles(words, size)
    order = np.lexsort((hashes, words.text[at]))
    texts, hashes = words.text[at][order], hashes[order]
    new = np.ones(len(texts), bool)
    new[1:] = (texts[1:] != texts[:-1]) | (hashes[1:] != hashes[:-1])
    first = np.flatnonzero(new)
    return texts[first], hashes[first], 1 + np.log(np.diff(np.append(first, len(texts))))


def _poisson(mean: float) -> np.ndarray:
    """Cumulative probabilities of 0, 1, 2, ... darts."""
    terms = np.concatenate(([0.0], np.log(mean) - np.log(np.arange(1, int(mean + 12 * mean ** 0.5 + 16)))))
    return np.cumsum(np.exp(np.cumsum(terms) - mean))


def dart_signatures(texts: np.ndarray, items: np.ndarray, weights: np.ndarray, n: int, coordinates: int) -> np.ndarray:
    """For each of n weighted sets the time of the earliest dart in every coordinate; a
    time is a dart's own random number and so identifies it.  Sets without items keep
    infinity."""
    signatures = np.full((n, coordinates), np.inf)
    total = np.bincount(texts, weights, n)
    until = np.divide(coordinates * (np.log(coordinates) + 2), total, out=np.zeros(n), where=total > 0)
    low, width, level = 0.0, FIRST_CELL, 0
    active = np.arange(len(texts))
    while len(active):
        chances = _poisson(width)
        for strip in range(int(np.ceil(weights[active].max()))):
            part = active[weights[active] > strip]
            seed = mix(items[part] + np.uint64((level << 8 | strip) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
            darts = np.searchsorted(chances, unit(seed), "right")
            owner = np.repeat(np.arange(len(part)), darts)
            number = np.arange(len(owner)) - np.repeat(np.cumsum(darts) - darts, darts)
            first = mix(seed[owner] + (number.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD1B54A32D192ED03))
            second = mix(first ^ np.uint64(0xA0761D6478BD642F))
            hit = strip + unit(second) < weights[part][owner]
            slot = texts[part][owner[hit]] * coordinates + (first[hit] % np.uint64(coordinates)).astype(np.int64)
            np.minimum.at(signatures.ravel(), slot, low + width * unit(mix(second[hit])))
        low, level = low + width, level + 1
        width = low * (GROWTH - 1)
        open_ = (low < until) | ~np.isfinite(signatures).all(1)  # until every coordinate has a dart
        active = active[open_[texts[active]]]
    return signatures


def _sketch(size: int, bands: int, rows: int):
    factors = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)

    def band_keys(texts: np.ndarray, items: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
        times = dart_signatures(texts, items, weights, n, bands * rows).view(np.uint64).reshape(n, bands, rows)
        return mix((mix(times) * factors).sum(2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64)).view(np.int64)

    def sketch(block: TextBlock) -> list:
        texts, items, weights = weighted_shingles(block, size)
        plain = band_keys(texts, items, np.ones(len(items)), len(block))
        # Without repetition both signatures are the same, so one is enough.
        repeats = np.bincount(texts, weights > 1, len(block)) > 0
        of = repeats[texts]
        weighted = band_keys((np.cumsum(repeats) - 1)[texts[of]], items[of], weights[of], int(repeats.sum()))
        counts = np.bincount(texts, minlength=len(block))
        content = np.zeros(len(block), np.uint64)
        np.add.at(content, texts, mix(items))
        content = pa.array(content.view(np.int64), mask=counts == 0)
        owner = np.concatenate((np.flatnonzero(counts), np.flatnonzero(repeats)))
        keys = np.concatenate((plain[counts > 0], weighted))[np.argsort(owner, kind="stable")]
        return [content, counts, lists(keys.ravel(), bands * np.bincount(owner, minlength=len(block)))]

    return sketch


def similar_pairs(column: pa.Array, similarity: float, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs that connect all texts of the column whose shingle sets have at least
    this Jaccard similarity; every overlap is counted exactly, but a pair is given only
    if earlier ones do not connect its rows yet."""
    parts = [(at + t, s) for at, block in text_blocks(column) for t, s, _ in [weighted_shingles(block, size)]]
    texts, items = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, int), np.zeros(0, np.uint64))
    n = len(column)
    sizes = np.bincount(texts, minlength=n)
    _, code, df = np.unique(items, return_inverse=True, return_counts=True)
    shared = df[code] > 1
    texts, code = texts[shared], code[shared]
    order = np.lexsort((texts, code))
    holders, begin = texts[order], np.searchsorted(code[order], np.arange(len(df) + 1))
    mine = np.searchsorted(texts, np.arange(n + 1))
    root, a, b = np.arange(n), [], []
    for i in range(n):
        own = code[mine[i]:mine[i + 1]]
        if not len(own):
            continue
        overlap = np.bincount(np.concatenate([holders[begin[c]:begin[c + 1]] for c in own]), minlength=n)[:i]
        for j in np.flatnonzero(overlap >= similarity * (sizes[:i] + sizes[i] - overlap) - 1e-9):
            if root[j] != root[i]:
                a.append(j)
                b.append(i)
                root[root == root[i]] = root[j]
    return np.array(a, int), np.array(b, int)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8, size: int = 5,
                    bands: int = 40, rows: int = 7, group_shingles: int = 200_000) -> DataFrame:
    """(key, class_id, class_size, representative) for each document: documents linked
    by a similarity of at least ``similarity``, directly or through others, form a
    class named by its least key, whose document represents it.

    Texts with the same shingles, exact copies above all, are joined before anything
    else and compared once.  Candidate groups of more than ``group_shingles`` shingles
    are split into blocks, and all pairs of blocks are compared, so no group meets in
    one task and no link is lost.  A link at 0.8 goes unseen with a chance of 1 in
    10,000, however often either text repeats itself.  Null texts, texts without a word and null keys stay alone.  Repeated keys
    are one document per text; extra columns are ignored; an empty table gives an
    empty result.
    """
    sketches = cut_lineage(map_texts(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), ["id"], "text",
                                     "content long, shingles long, keys array<long>", _sketch(size, bands, rows)))
    known = sketches.filter(F.col("id").isNotNull() & F.col("content").isNotNull())
    first = known.groupBy("content", "shingles").agg(F.min("id").alias("first"))
    copies = cut_lineage(known.select("id", "content", "shingles").join(first, ["content", "shingles"]).select("id", "first").distinct())
    single = known.join(copies.filter("id = first").select("id"), "id", "left_semi")

    buckets = single.select("id", F.explode(F.array_distinct("keys")).alias("bucket"))
    least = buckets.groupBy("bucket").agg(F.min("id").alias("least"), F.count("*").alias("n")).filter("n > 1").drop("n")
    groups = connected_components(buckets.join(least, "bucket").filter("id <> least").select(F.col("id").alias("a"), F.col("least").alias("b")))
    groups = groups.join(single.select(F.col("id").alias("node"), "shingles").distinct(), "node")
    totals = groups.groupBy("component").agg(F.sum("shingles").alias("total"))
    blocks = F.ceil(F.col("total") / group_shingles).cast("int")
    bins = F.greatest(F.lit(1), F.ceil(totals.agg(F.sum("total").alias("t")).select("t").scalar() / group_shingles)).cast("int")
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    members = (groups.join(totals, "component").withColumn("blocks", blocks).withColumn("own", own)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("node", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), bins).cast("long"))
                       .otherwise(F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))).alias("bin")))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        a, b = similar_pairs(table["text"], similarity, size)
        return pa.table({"a": table["node"].take(a), "b": table["node"].take(b)})

    kind = dict(sketches.dtypes)["id"]
    links = (docs.select(F.col(key).alias("node"), F.col(text).alias("text")).join(members, "node")
             .groupBy("bin").applyInArrow(compare, f"a {kind}, b {kind}"))
    classes = connected_components(links).select(F.col("node").alias("first"), F.col("component"))
    named = copies.join(classes, "first", "left").select("id", F.coalesce("component", "first").alias("class_id"))
    sizes = named.groupBy("class_id").agg(F.count("*").alias("class_size"))
    alone = sketches.filter(F.col("id").isNull() | F.col("content").isNull()).select("id", F.col("id").alias("class_id"), F.lit(1).cast("long").alias("class_size"))
    return named.join(sizes, "class_id").select("id", "class_id", "class_size").union(alone).select(
        F.col("id").alias(key), "class_id", "class_size", F.coalesce(F.col("id") == F.col("class_id"), F.lit(True)).alias("representative"))
