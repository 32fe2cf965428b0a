"""Approximate nearest neighbours by learned partitions.

A sample of the vectors is linked to its nearest neighbours, and that graph is cut
into parts of equal size with few links between them.  A small classifier learns from
the sample which parts hold a vector's neighbours.  It assigns every vector to a part
and sends each query to the parts it finds most probable, where exact inner products
decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from railyard.session import cut_lineage

from .learning import Adam


@dataclass
class Router:
    """Softmax regression from vectors of one length to parts."""
    weights: np.ndarray
    intercepts: np.ndarray

    def chances(self, x: np.ndarray) -> np.ndarray:
        """The share of each vector's neighbours to expect in each part."""
        z = x @ self.weights + self.intercepts
        p = np.exp(z - z.max(1, keepdims=True))
        return p / p.sum(1, keepdims=True)


def neighbour_graph(x: np.ndarray, k: int, block: int = 1024) -> np.ndarray:
    """The k rows with the largest inner product for each row, itself excluded."""
    out = np.empty((len(x), k), int)
    for at in range(0, len(x), block):
        near = x[at:at + block] @ x.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        out[at:at + block] = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return out


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, passes: int = 12) -> np.ndarray:
    """Split the graph's nodes into ``parts`` (a power of two) parts of equal size.

    Each half starts as the lower and upper side of its widest direction; then the
    nodes that have most links to the other half change sides in pairs, as long as
    that cuts fewer links.
    """
    label = np.zeros(len(x), int)
    a, b = np.repeat(np.arange(len(x)), graph.shape[1]), graph.ravel()
    for _ in range(int(np.log2(parts))):
        side = np.zeros(len(x), int)
        for part in range(label.max() + 1):
            own = np.flatnonzero(label == part)
            centred = x[own] - x[own].mean(0)
            direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            side[own[np.argsort(centred @ direction, kind="stable")[len(own) // 2:]]] = 1
        inside = label[a] == label[b]
        ia, ib = a[inside], b[inside]
        for _ in range(passes):
            cut = np.where(side[ia] != side[ib], 1, -1)
            gain = np.bincount(ia, cut, len(x)) + np.bincount(ib, cut, len(x))
            before = (cut > 0).sum()
            new = side.copy()
            for part in range(label.max() + 1):
                own = np.flatnonzero(label == part)
                left, right = (own[side[own] == s] for s in (0, 1))
                left, right = left[np.argsort(-gain[left], kind="stable")], right[np.argsort(-gain[right], kind="stable")]
                n = min(len(left), len(right))
                pairs = int((gain[left[:n]] + gain[right[:n]] > 2).sum() // 2 + 1)
                if n and gain[left[0]] + gain[right[0]] > 0:
                    new[left[:pairs]], new[right[:pairs]] = 1, 0
            if (new[ia] != new[ib]).sum() >= before:
                break
            side = new
        label = 2 * label + side
    return label


def fit_router(x: np.ndarray, parts: int, k: int = 10, epochs: int = 150) -> Router:
    """Learn to tell in which parts a vector and its neighbours lie."""
    if parts < 2:
        return Router(np.zeros((x.shape[1], 1)), np.zeros(1))
    graph = neighbour_graph(x, k)
    label = balanced_parts(x, graph, parts)
    target = np.zeros((len(x), parts))
    np.add.at(target, (np.repeat(np.arange(len(x)), k + 1), np.column_stack([label, label[graph]]).ravel()), 1 / (k + 1))
    inputs, model = np.column_stack([x, np.ones(len(x))]), Adam((x.shape[1] + 1) * parts, 0.1)
    view = model.w.reshape(-1, parts)
    for _ in range(epochs):
        p = Router(view[:-1], view[-1]).chances(x)
        model.step((inputs.T @ (p - target)).ravel() / len(x))
    return Router(view[:-1].copy(), view[-1].copy())


def usable(vector: str) -> Column:
    """Whether a vector is not null or zero and all its components are finite."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """(query, vector id, inner product) of each query's k best other vectors, ties to
    the smaller id.  Products are summed in the same order for every pair, so equal
    vectors tie exactly."""
    found = []
    for at in range(0, len(queries), 256):
        part = queries[at:at + 256]
        near = part @ vectors.T
        near[query_ids[at:at + 256, None] == ids[None, :]] = -np.inf
        least = np.partition(near, -k, axis=1)[:, -k] if near.shape[1] > k else np.full(len(part), -np.inf)
        slack = 1e-9 * np.maximum(1, np.abs(np.where(np.isfinite(least), least, 1)))
        for i, row in enumerate(near):
            some = np.flatnonzero((row >= least[i] - slack[i]) & (row > -np.inf))
            exact = (vectors[some] * part[i]).sum(1)
            best = np.lexsort((ids[some], -exact))[:k]
            found.append((np.full(len(best), query_ids[at + i]), ids[some][best], exact[best]))
    return [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]


def search(vectors: DataFrame, queries: Column, k: int = 20, share: float = 0.96, part_size: int = 4_000, least_parts: int = 4, max_parts: int = 256,
           sample: int = 12_000, block: int = 8_000, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each row that ``queries`` selects, the k
    other rows found with the largest inner product, ties to the smaller id.

    The parts are learned from at most ``sample`` vectors; their number is the power of
    two next below the number of vectors over ``part_size``, from ``least_parts`` to
    ``max_parts``, as long as each can be learned from 40 vectors.  Every
    vector is indexed.  A query visits its most probable parts until it can expect to
    meet ``share`` of its neighbours, and more if those hold k vectors or fewer.  Parts are searched in blocks of about ``block``
    vectors, so many equal vectors do not meet in one task.

    Null, zero and non-finite vectors, null keys, and vectors whose length is not that
    of most sampled ones take no part.  Repeated rows are found as often as they occur.
    Extra columns are ignored and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.filter(F.col("id").isNotNull() & usable("v"))
    learn = rows.orderBy(F.xxhash64("id"), "id").limit(sample).select("v").toArrow()["v"].to_pylist()
    widths = np.bincount([len(v) for v in learn]) if learn else np.zeros(1, int)
    width = int(widths.argmax())
    rows = rows.filter(F.size("v") == width)
    total = rows.count()
    parts = 2 ** int(np.log2(min(max(total / part_size, least_parts), max_parts, max(len(learn) / 40, 1))))
    learned = np.array([v for v in learn if len(v) == width], float).reshape(-1, max(width, 1))
    router = spark.sparkContext.broadcast(vars(fit_router(learned, parts)))

    def assign(batches):
        route = Router(**router.value)
        for batch in batches:
            part = route.chances(_matrix(batch["v"])).argmax(1) if len(batch) else np.zeros(0, int)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part.astype(np.int32))], names=[*batch.schema.names, "part"])

    indexed = cut_lineage(rows.mapInArrow(assign, "id long, v array<double>, asks boolean, part int"))
    held = np.zeros(parts, int)
    for part, n in indexed.groupBy("part").count().collect():
        held[part] = n
    blocks = np.maximum(1, -(-held // block)).tolist()

    def visit(batches):
        route = Router(**router.value)
        for batch in batches:
            chance = route.chances(_matrix(batch["v"])) if len(batch) else np.zeros((0, parts))
            order = np.argsort(-chance, axis=1, kind="stable")
            before = lambda x: np.cumsum(x, axis=1) - x  # the sum over the parts visited earlier
            take = (before(np.take_along_axis(chance, order, 1)) < share) | (before(held[order]) <= k)
            owner, _ = np.nonzero(take)
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(owner)), batch["v"].take(pa.array(owner)), pa.array(order[take].astype(np.int32))],
                                             names=["id", "v", "part"])

    asked = indexed.filter("asks").select("id", "v").mapInArrow(visit, "id long, v array<double>, part int")
    count = F.array(*map(F.lit, blocks))[F.col("part")]
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), count - 1)))
    stored = indexed.select("id", "v", "part", F.pmod(F.xxhash64("id"), count).cast("int").alias("block"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        else:
            found = nearest(_matrix(left["v"]), left["id"].to_numpy(), _matrix(right["v"]), right["id"].to_numpy(), k)
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()), "score": pa.array(found[2], pa.float64())})

    found = (asked.groupBy("part", "block").cogroup(stored.groupBy("part", "block"))
             .applyInArrow(compare, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
