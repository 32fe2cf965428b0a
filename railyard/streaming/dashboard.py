"""The dashboard's latency and status panels, kept current from the request log.

The log is read as a file stream.  A request counts once: copies are dropped by id, and
the watermark tells how late a request may still arrive.  Counts of each five-minute
window are state, so a job that stops goes on where its checkpoint ends.

Every batch appends the panel rows that it changed, with its own number.  A batch that
is run again after a failure appends the same values once more, and readers take the
latest row of each key, so open windows show at once and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from railyard.operators.metrics import LATENCY_BOUNDS, bucket_quantile

WINDOW = "5 minutes"
LATENESS = "24 hours"
KEY = ("window_start", "panel", "label")


def panel_rows(requests: DataFrame, q: float = 0.95, bounds=LATENCY_BOUNDS) -> DataFrame:
    """(window_start, panel, label, value) of distinct requests: quantile ``q`` of the
    duration by handler, and the number of requests by status.  Works on streams and
    tables alike."""
    panel = lambda name, label: F.struct(F.lit(name).alias("panel"), F.col(label).alias("label"))
    shown = requests.select("ts", "duration_s", F.inline(F.array(panel("latency_p95", "handler"), panel("status_volume", "status"))))
    within = [F.count(F.lit(1)) if b == float("inf") else F.count_if(F.col("duration_s") <= b) for b in bounds]
    counts = shown.groupBy(F.window("ts", WINDOW).alias("w"), "panel", "label").agg(
        F.array(*[F.struct(F.lit(float(b)).alias("le"), n.cast("double").alias("c")) for b, n in zip(bounds, within)]).alias("buckets"))
    total = F.element_at("buckets", -1)["c"]
    latency = bucket_quantile(F.col("buckets"), total, F.lit(float(bounds[-2])), q)
    return counts.select(F.col("w.start").alias("window_start"), "panel", "label",
                         F.when(F.col("panel") == "latency_p95", latency).otherwise(total).alias("value"))


def dashboard_query(spark: SparkSession, source: str, schema: StructType, output_dir: str, checkpoint_dir: str,
                    lateness: str = LATENESS, files_per_batch: int = 16) -> StreamingQuery:
    """Start the stream until the files present now are read; returns the query.

    ``source`` is a Parquet folder, or a pattern, whose files arrive in order of ingestion.  A
    request that is later than ``lateness`` behind the newest one may be left out."""
    requests = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
                .withWatermark("ts", lateness).dropDuplicates(["request_id", "ts"]))

    def append(changed: DataFrame, batch: int) -> None:
        changed.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(output_dir)

    return (panel_rows(requests).writeStream.outputMode("update").foreachBatch(append)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def current_panels(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest value of every panel row that the stream has written."""
    return spark.read.parquet(output_dir).groupBy(*KEY).agg(F.max_by("value", "batch").alias("value"))


def run_dashboard(spark: SparkSession, source: str, schema: StructType, output_dir: str, checkpoint_dir: str) -> DataFrame:
    """Bring the panels up to date with ``source`` and return them."""
    dashboard_query(spark, source, schema, output_dir, checkpoint_dir).awaitTermination()
    return current_panels(spark, output_dir)
