"""Dense 1-based ids in a given order, without moving the table into one task.

The table is range-partitioned on the order key and sorted within partitions; each
row's place is its partition's offset plus its index inside the partition.  Offsets
come from per-partition counts, a table with one row per partition, so the only
broadcast is bounded by the partition count.

Ids do not depend on where the range bounds fall: a row's id is the number of rows
before it in the global order plus one, and the order key is unique, so a partition
recomputed after an executor loss gets the same ids.  The tagged table is persisted
so the counts and the rows are read from one materialisation; ``reliable=True``
checkpoints it to the shared checkpoint folder instead, which also cuts lineage.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.session import checkpoint_root

_INDEX_BITS = 33


def number_rows(df: DataFrame, order_col: str, id_col: str, partitions: int | None = None,
                reliable: bool = False) -> DataFrame:
    """Add ``id_col`` = 1, 2, ... following ascending ``order_col`` (unique)."""
    spark = df.sparkSession
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    ranged = df.repartitionByRange(n, F.col(order_col)).sortWithinPartitions(order_col)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    if reliable:
        checkpoint_root(spark)
        tagged = tagged.checkpoint(eager=True)
    else:
        tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
    tagged = tagged.withColumns({
        "_pid": F.shiftright(F.col("_mid"), _INDEX_BITS),
        "_idx": F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)),
    })
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_pid", "inner")
            .withColumn(id_col, (F.col("_off") + F.col("_idx") + 1).cast("bigint"))
            .drop("_mid", "_pid", "_idx", "_off"))
