"""Hard negatives: rows of another label that lie almost as near to an anchor as a row
of its own label does.

Vectors are compared as integers.  Beside each lies a short code: it is rotated, the
signs of its components are kept as bits together with how far the vector lies along
them, and what the signs miss is rotated and coded again.  Counting common bits then
estimates the product of an anchor with a row, and by Cauchy-Schwarz the true one
differs from it by at most the anchor's length times that of the uncoded rest.  Only
rows whose interval can still hold one of the wanted scores are multiplied out, so the
result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from .stored import stored
from .text_arrays import lists

LEVELS, PLANES = 4, 6
#: Longest vector of integers that takes part; products then fit 64 bits 80 times over.
MAX_LENGTH = 2.0 ** 28
FAR = 1 << 62


def rotations(width: int, levels: int = LEVELS, seed: int = 17) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return np.array([np.linalg.qr(rng.standard_normal((width, width)))[0] for _ in range(levels)])


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    packed = np.packbits(bits.astype(bool), axis=1, bitorder="little")
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def encode(x: np.ndarray, turns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sign bits (row, level, word), the length along them (row, level), and the length
    of the rest of each row."""
    codes, along = [], []
    root = np.sqrt(x.shape[1])
    for turn in turns:
        x = x @ turn
        codes.append(_words(x >= 0))
        along.append(np.abs(x).sum(1) / root)
        x = x - np.where(x >= 0, 1, -1) * (along[-1] / root)[:, None]
    return np.stack(codes, 1), np.stack(along, 1), np.linalg.norm(x, axis=1)


def estimate(anchors: np.ndarray, turns: np.ndarray, codes: np.ndarray, along: np.ndarray, rest: np.ndarray):
    """(product, error) of every anchor with every coded row; the true product differs
    by at most the error."""
    half, root = 2 ** (PLANES - 1) - 1, np.sqrt(anchors.shape[1])
    a, product = anchors, np.zeros((len(anchors), len(codes)))
    error = np.linalg.norm(a, axis=1)[:, None] * rest
    for level, turn in enumerate(turns):
        a = a @ turn
        step = np.maximum(np.abs(a).max(1), 1e-300)[:, None] / half
        whole = np.rint(a / step)
        ones = np.zeros(product.shape, np.int32)
        for plane in reversed(range(PLANES)):
            ones <<= 1
            mask = _words((whole + half).astype(int) >> plane & 1)
            for word in range(mask.shape[1]):
                ones += np.bitwise_count(mask[:, word, None] & codes[None, :, level, word])
        ones -= half * np.bitwise_count(codes[:, level]).sum(1, dtype=np.int32)
        signed = (2 * ones - whole.sum(1)[:, None]) * (step / root)
        product += signed * along[:, level]
        error += np.linalg.norm(a - whole * step, axis=1)[:, None] * along[:, level]
    return product, error * (1 + 1e-9) + 1e-6


def best_in_range(anchors: np.ndarray, rows: np.ndarray, ids: np.ndarray, coded: tuple, turns: np.ndarray, allowed,
                  owner: np.ndarray, least: np.ndarray, most: np.ndarray, k: int, chunk: int = 16):
    """(ask, row, score): for each ask, the k allowed rows whose product with the anchor
    ``owner`` of the ask is highest among those from ``least`` to ``most``, ties to
    the smaller id.  ``owner`` ascends; ``allowed`` tells, for a slice of the anchors,
    which rows each may be given."""
    found = [(np.zeros(0, int),) * 3]

    def score(ask, row):
        step = max(1, (1 << 22) // max(1, rows.shape[1]))
        return np.concatenate([np.zeros(0, np.int64), *[np.einsum("ij,ij->i", anchors[owner[ask[i:i + step]]], rows[row[i:i + step]])
                                                        for i in range(0, len(ask), step)]])

    for at in range(0, len(anchors), chunk):
        some = slice(at, at + chunk)
        guess, error = estimate(anchors[some].astype(float), turns, *coded)
        guess[~allowed(some)] = -np.inf
        first, last = np.searchsorted(owner, [at, at + chunk])
        asks = np.arange(first, last)
        mid, off, low, high = guess[owner[asks] - at], error[owner[asks] - at], least[asks], most[asks]
        if len(rows) > k:  # the k-th best of some rows surely in range bounds the k-th best of all
            sure = np.where((mid + off <= high[:, None]) & (mid - off >= low[:, None]), mid, -np.inf)
            top = np.argpartition(-sure, k - 1, axis=1)[:, :k]
            known = score(np.repeat(asks, k), top.ravel()).reshape(-1, k).min(1)
            low = np.where(np.isfinite(np.take_along_axis(sure, top, 1)).all(1), np.maximum(low, known), low)
        ask, row = np.nonzero((mid - off <= high[:, None]) & (mid + off >= low[:, None]) & np.isfinite(mid))
        exact = score(asks[ask], row)
        fits = (exact >= low[ask]) & (exact <= high[ask])
        ask, row, exact = ask[fits], row[fits], exact[fits]
        order = np.lexsort((ids[row], -exact, ask))
        ask, row, exact = ask[order], row[order], exact[order]
        place = np.arange(len(ask)) - np.searchsorted(ask, ask)
        found.append((asks[ask[place < k]], row[place < k], exact[place < k]))
    return [np.concatenate(c) for c in zip(*found)]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _coded(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    along = _matrix(rows["along"])
    codes = _matrix(rows["code"]).astype(np.int64).view(np.uint64).reshape(len(rows), along.shape[1], -1)
    return codes, along, rows["rest"].to_numpy()


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least: int = 80,
                   most: int = 100, scale: int = 256, block: int = 1 << 20, key: str = "vec_id",
                   vector: str = "embedding", label: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A component x counts as floor(scale * x), and a row's score is its product with the
    anchor.  Each row that ``anchors`` selects is paired with the ``positives`` best
    other rows of its label.  Each pair gets the ``negatives`` best rows of other labels
    that score from ``least`` to ``most`` percent of the positive.  Ties go to the
    smaller id; a pair without such a row gives none.

    Rows and anchors are dealt by hash to blocks of about ``block`` components, and
    every block of anchors meets every block of rows it needs, so neither a frequent
    label nor many equal vectors meet in one task.  Rows with a null key or label, or a
    vector that is null, holds null or non-finite components, is longer than MAX_LENGTH
    once scaled, or has not the commonest number of components take no part.  A repeated
    row is found as often as it occurs, but an anchor asks once.  Extra columns are
    ignored and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    scaled = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    length = F.aggregate("x", F.lit(0.0), lambda total, x: total + x * x)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), scaled.alias("x"),
                          F.coalesce(anchors, F.lit(False)).alias("asks"),
                          F.forall(F.col(vector).cast("array<double>"), lambda x: x.isNotNull() & (F.abs(x) < float("inf"))).alias("finite"))
    rows = rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("finite") & (length <= MAX_LENGTH ** 2))
    sizes = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = sizes["width"] if sizes else 1
    held = max(1, block // max(1, width))
    turns = spark.sparkContext.broadcast(rotations(width))

    def code(batches):
        for batch in batches:
            if not len(batch):
                continue
            x = batch["x"].flatten().to_numpy().reshape(len(batch), width)
            codes, along, rest = encode(x, turns.value)
            arrays = [lists(a.ravel(), np.full(len(x), a[0].size)) for a in (x.astype(np.int64), codes.view(np.int64), along)]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], batch["asks"], *arrays, pa.array(rest)],
                                             names=["id", "label", "asks", "v", "code", "along", "rest"])

    rows = stored(rows.filter(F.size("x") == width).filter(F.size("x") > 0).select("id", "label", "asks", "x").mapInArrow(
        code, "id long, label long, asks boolean, v array<long>, code array<long>, along array<double>, rest double"), "coded-vectors")
    asked = stored(rows.filter("asks").groupBy("id").agg(F.min(F.struct("label", "v")).alias("a")).select("id", "a.*"), "anchors")

    def meet(asking: DataFrame, of: DataFrame, fields: list[str], search, schema: str) -> DataFrame:
        """Run ``search`` on every pair of a block of anchors and a block of rows.  Both
        sides carry ``row_blocks`` and ``anchor_blocks``, how many there are."""
        deal = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks))
        every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
        left = asking.withColumn("_a", deal("anchor_blocks")).withColumn("_r", every("row_blocks"))
        right = of.withColumn("_r", deal("row_blocks")).withColumn("_a", every("anchor_blocks"))
        return left.groupBy(*fields, "_a", "_r").cogroup(right.groupBy(*fields, "_a", "_r")).applyInArrow(search, schema)

    names = ["anchor_id", "positive_id", "score"]

    def alike(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table([pa.array([], pa.int64())] * 3, names=names)
        own, ids, n = left["id"].to_numpy(), right["id"].to_numpy(), len(left)
        ask, row, score = best_in_range(_matrix(left["v"]), _matrix(right["v"]), ids, _coded(right), turns.value,
                                        lambda some: own[some, None] != ids, np.arange(n), np.full(n, -FAR), np.full(n, FAR), positives)
        return pa.table([own[ask], ids[row], score], names=names)

    def unlike(left: pa.Table, right: pa.Table) -> pa.Table:
        wanted = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        if not len(left) or not len(right):
            return pa.table([pa.array([], pa.int64())] * 5, names=wanted)
        own, labels, ids = left["id"].to_numpy(), left["label"].to_numpy(), right["id"].to_numpy()
        pairs = left["near"].combine_chunks()
        owner = np.repeat(np.arange(len(left)), pairs.value_lengths().to_numpy())
        positive, top = (pairs.flatten().field(c).to_numpy() for c in ("positive_id", "score"))
        ask, row, score = best_in_range(_matrix(left["v"]), _matrix(right["v"]), ids, _coded(right), turns.value,
                                        lambda some: labels[some, None] != right["label"].to_numpy(),
                                        owner, -(-least * top // 100), most * top // 100, negatives)
        return pa.table([own[owner[ask]], positive[ask], top[ask], ids[row], score], names=wanted)

    by_label = stored(rows.groupBy("label").agg(F.ceil(F.count("*") / held).alias("row_blocks"), F.ceil(F.count_if("asks") / held).alias("anchor_blocks"))
                      .filter("anchor_blocks > 0"), "label-blocks")
    near = meet(asked.join(by_label, "label"), rows.join(by_label.toDF(*by_label.columns), "label"), ["label"], alike, "anchor_id long, positive_id long, score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    near = (near.withColumn("_n", F.row_number().over(best)).filter(F.col("_n") <= positives)
            .groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set(F.struct("positive_id", "score")).alias("near")))
    counts = [F.lit(max(1, -(-table.count() // held))).cast("long").alias(name) for table, name in ((rows, "row_blocks"), (asked, "anchor_blocks"))]
    found = meet(asked.join(near, "id").select("*", *counts), rows.select("*", *counts), [], unlike,
                 "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
