"""Streaming request metrics: per-minute volume, server errors and rate by handler.

The request log is read as a file stream in arrival order.  Event time is ``ts``
with a watermark (one minute by default); redelivered copies are dropped by
``request_id`` within the watermark, and finished one-minute windows are appended
to a Parquet table.  Offsets and state live in the checkpoint folder, so a job
stopped and started again neither loses nor double-counts requests.

A window is finished once the watermark passes its end.  ``drain_open_windows``
gives the windows still open when the input ends, counted from the same files,
so the full result is the appended windows plus those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WINDOW = "1 minute"
WINDOW_SECONDS = 60.0


def _counts(events: DataFrame) -> DataFrame:
    w = F.window("ts", WINDOW)
    return (events.groupBy(w.alias("w"), "handler")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("status").startswith("5"), 1)).alias("errors_5xx"))
            .select(F.col("w.start").alias("window_start"), "handler", "requests", "errors_5xx",
                    (F.col("requests") / WINDOW_SECONDS).alias("rate_per_s")))


def request_metrics_query(spark: SparkSession, source_dir: str, schema: StructType, output_dir: str,
                          checkpoint_dir: str, watermark: str = WINDOW, files_per_batch: int = 1):
    """Start the stream until the files present now are read; returns the query.

    A file stream takes new files in modification-time order, so files must be
    closed in arrival order: the watermark then never passes a request that
    arrived on time."""
    events = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir)
              .withWatermark("ts", watermark)
              .dropDuplicates(["request_id", "ts"]))
    return (_counts(events).writeStream.outputMode("append").format("parquet")
            .option("path", output_dir).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def final_watermark(query) -> str | None:
    progress = query.recentProgress or []
    for p in reversed(progress):
        wm = (p.get("eventTime") or {}).get("watermark")
        if wm:
            return wm
    return None


def drain_open_windows(spark: SparkSession, source_dir: str, schema: StructType, watermark_ts: str | None,
                       done: DataFrame) -> DataFrame:
    """Windows ending after the final watermark, counted in batch from the source
    files with copies removed, minus any window already appended."""
    events = spark.read.schema(schema).parquet(source_dir)
    if watermark_ts:
        wm = F.to_timestamp(F.lit(watermark_ts))
        events = events.where(F.col("ts") >= wm - F.expr("INTERVAL 1 MINUTE"))
    counts = _counts(events.dropDuplicates(["request_id"]))
    if watermark_ts:
        counts = counts.where(F.col("window_start") + F.expr("INTERVAL 1 MINUTE") > F.to_timestamp(F.lit(watermark_ts)))
    return counts.join(done.select("window_start", "handler"), ["window_start", "handler"], "left_anti")


def run_request_metrics(spark: SparkSession, source_dir: str, schema: StructType, output_dir: str,
                        checkpoint_dir: str, watermark: str = WINDOW, files_per_batch: int = 1) -> DataFrame:
    """Read every file now in ``source_dir`` through the stream and return the
    appended windows together with the still-open ones."""
    q = request_metrics_query(spark, source_dir, schema, output_dir, checkpoint_dir, watermark, files_per_batch)
    q.awaitTermination()
    done = spark.read.parquet(output_dir)
    open_windows = drain_open_windows(spark, source_dir, schema, final_watermark(q), done)
    return done.unionByName(open_windows).select(
        "window_start", "handler", F.col("requests").cast("bigint").alias("requests"),
        F.col("errors_5xx").cast("bigint").alias("errors_5xx"), "rate_per_s")
