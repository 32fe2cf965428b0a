"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from railyard.session import cut_lineage


def _to_least(pairs: DataFrame) -> DataFrame:
    """(u, v, m): each pair with the least of u and all its v.  The minimum is taken
    map-side first and joined back, so a node with very many edges can be split."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m"))
    return pairs.join(least, "u").select("u", "v", F.least("u", "m").alias("m"))


def connected_components(edges: DataFrame, rounds: int = 60) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b); a component is
    named by its least node.

    Alternates two steps until nothing changes: every node links its larger neighbours
    to its least neighbour, then its smaller ones.  Each round's edges are written to
    the checkpoint folder.  Loops and repeated edges change nothing.
    """
    def checked(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        pairs = cut_lineage(pairs)
        return pairs, tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    pairs, state = checked(edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    for _ in range(rounds):
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_least(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _to_least(large)
        pairs, new = checked(small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", F.col("m").alias("v")))
                             .filter("u <> v").distinct())
        if new == state:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = new
    raise RuntimeError(f"components did not settle in {rounds} rounds")
