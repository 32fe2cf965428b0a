"""Service metrics over request events and scraped counter samples.

Counter series are small per key (one sample per scrape interval), so per-series
windows (running sums, previous sample) stay bounded by the time span, not by the
request volume.  Request events are pre-aggregated per 5-second sample and series
before any per-series window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.session import cut_lineage

REQUESTS_TOTAL = "http_requests_total"
DURATION_BUCKET = "http_request_duration_seconds_bucket"
UP = "up"

# Upper bounds (seconds) of the request-duration histogram, +Inf last.
LATENCY_BOUNDS = (0.05, 0.1, 0.25, 0.5, 1.0, 2.5, float("inf"))

SERIES = ("metric", "job", "instance", "handler", "status", "le")


def _sample_time(ts: Column, every: str) -> Column:
    """End of the ``every``-long interval holding ``ts``: the first sample boundary
    strictly after it."""
    return F.window(ts, every).end


def request_counters(requests: DataFrame, bounds=LATENCY_BOUNDS, every: str = "5 seconds") -> DataFrame:
    """Cumulative request counts per (handler, status) and latency buckets per
    (handler, le), emitted at each sample time where the series grew."""
    reqs = requests.dropDuplicates(["request_id"]).withColumn("t", _sample_time(F.col("ts"), every))
    within = [F.count(F.lit(1)) if b == float("inf") else F.count_if(F.col("duration_s") <= b) for b in bounds]
    samples = reqs.groupBy("handler", "status", "t").agg(F.count(F.lit(1)).alias("n"), F.array(*within).alias("within"))
    # Both kinds of series come from these few rows: counts by status, and latency
    # buckets summed over the statuses.
    row = lambda metric, status, le, inc: F.struct(
        F.lit(metric).alias("metric"), status.cast("string").alias("status"), F.lit(le).cast("double").alias("le"),
        inc.cast("double").alias("inc"))
    rows = [row(REQUESTS_TOTAL, F.col("status"), None, F.col("n")),
            *[row(DURATION_BUCKET, F.lit(None), float(b), F.col("within")[i]) for i, b in enumerate(bounds)]]
    series = (samples.select("t", "handler", F.inline(F.array(*rows))).where(F.col("inc") > 0)
              .groupBy("t", "metric", "handler", "status", "le").agg(F.sum("inc").alias("inc")))
    w = (Window.partitionBy("metric", "handler", "status", "le").orderBy("t")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return series.select(F.col("t").alias("ts"), "metric", "handler", "status", "le",
                         F.sum("inc").over(w).alias("value"))


def counter_increase(samples: DataFrame) -> DataFrame:
    """Growth between consecutive samples of each counter series; a drop marks a
    restart, where the new value is the growth."""
    counters = samples.where(F.col("metric") != UP).dropDuplicates()
    # Samples of one series at the same instant are ordered by value, the order a
    # counter grows in, so the result does not depend on row order.
    w = Window.partitionBy(*SERIES).orderBy("ts", "value")
    prev = F.lag("value").over(w)
    d = counters.withColumn("_prev", prev).where(F.col("_prev").isNotNull())
    return d.select("ts", *SERIES, F.when(F.col("value") < F.col("_prev"), F.col("value"))
                    .otherwise(F.col("value") - F.col("_prev")).alias("delta"))


def service_availability(samples: DataFrame) -> DataFrame:
    ups = samples.where(F.col("metric") == UP)
    return ups.groupBy("job", "instance").agg(F.max("ts").alias("ts"), F.max_by("value", "ts").alias("up"))


def _windowed(deltas: DataFrame, length: str, step: str | None) -> DataFrame:
    w = F.window("ts", length, step) if step and step != length else F.window("ts", length)
    return deltas.withColumn("window_start", w.start)


def request_rate(deltas: DataFrame, step: str = "60 seconds") -> DataFrame:
    d = _windowed(deltas.where(F.col("metric") == REQUESTS_TOTAL), "60 seconds", step)
    return (d.groupBy("window_start", "handler").agg(F.sum("delta").alias("requests"))
            .withColumn("rate_per_s", F.col("requests") / 60.0))


def error_ratio(deltas: DataFrame) -> DataFrame:
    d = _windowed(deltas.where(F.col("metric") == REQUESTS_TOTAL), "5 minutes", None)
    err = F.col("status").rlike("^5..$")
    return (d.groupBy("window_start").agg(F.sum("delta").alias("requests"),
                                          F.coalesce(F.sum(F.when(err, F.col("delta"))), F.lit(0.0)).alias("errors"))
            .withColumn("error_ratio", F.col("errors") / F.greatest(F.col("requests"), F.lit(1e-9))))


def status_volume(deltas: DataFrame, step: str = "5 minutes") -> DataFrame:
    d = _windowed(deltas.where(F.col("metric") == REQUESTS_TOTAL), "5 minutes", step)
    return d.groupBy("window_start", "status").agg(F.sum("delta").alias("requests"))


def bucket_quantile(buckets: Column, total: Column, top_finite: Column, q: float) -> Column:
    """Quantile ``q`` from cumulative buckets, an array of (le, c) in order of le,
    interpolated linearly inside the first one that reaches rank q * total."""
    rank = F.lit(q) * total
    idx = F.array_position(F.transform(buckets, lambda x: x["c"] >= rank), True)
    hit = F.element_at(buckets, F.greatest(idx.cast("int"), F.lit(1)))
    before = F.when(idx > 1, F.element_at(buckets, (idx - 1).cast("int")))
    a, ca = F.coalesce(before["le"], F.lit(0.0)), F.coalesce(before["c"], F.lit(0.0))
    b, cb = hit["le"], hit["c"]
    return (F.when(total.isNull() | (total <= 0), F.lit(None).cast("double"))
            .when(idx == 0, top_finite)
            .when(b == float("inf"), top_finite)
            .otherwise(a + (b - a) * (rank - ca) / (cb - ca)))


def latency_p95(deltas: DataFrame, q: float = 0.95) -> DataFrame:
    """Quantile ``q`` per five-minute window and handler from cumulative buckets."""
    # A bucket series without a bound cannot place any request; it is left out.
    d = _windowed(deltas.where((F.col("metric") == DURATION_BUCKET) & F.col("le").isNotNull()), "5 minutes", None)
    per_bound = d.groupBy("window_start", "handler", "le").agg(F.sum("delta").alias("c"))
    # One row per window and handler holding its few bucket bounds.
    g = per_bound.groupBy("window_start", "handler").agg(
        F.array_sort(F.collect_list(F.struct("le", "c"))).alias("b"),
        F.sum(F.when(F.col("le") == float("inf"), F.col("c"))).alias("total"),
        F.max(F.when(F.col("le") != float("inf"), F.col("le"))).alias("top_finite"))
    p95 = bucket_quantile(F.col("b"), F.col("total"), F.col("top_finite"), q)
    return g.select("window_start", "handler", F.coalesce(F.col("total"), F.lit(0.0)).alias("total"),
                    p95.alias("p95_s"))


def outage_report(requests: DataFrame, samples: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Longest runs of adjacent five-minute windows in which at least ``threshold`` of
    the requests failed with a 5xx status, the handler with most errors in each, and
    the share of ``up`` samples that found the process alive."""
    width = F.expr("INTERVAL 5 MINUTES")
    failed = F.col("status").rlike("^5..$")
    counts = cut_lineage(requests.dropDuplicates(["request_id"]).groupBy(F.window("ts", "5 minutes").start.alias("w"), "handler")
                         .agg(F.count(F.lit(1)).alias("requests"), F.count_if(failed).alias("errors")))
    windows = (counts.groupBy("w").agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
               .withColumn("ratio", F.col("errors") / F.col("requests")).where(F.col("ratio") >= threshold))
    # One row per window: a run goes on while the window before is exactly five minutes earlier.
    order = Window.orderBy("w")
    begins = F.when(F.lag("w").over(order) + width == F.col("w"), 0).otherwise(1)
    runs = windows.withColumn("begins", begins).withColumn("run", F.sum("begins").over(order))
    outages = runs.groupBy("run").agg(
        F.min("w").alias("outage_start"), (F.max("w") + width).alias("outage_end"), F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors_5xx"), F.max("ratio").alias("peak_error_ratio"))
    worst = (counts.join(runs.select("w", "run"), "w").groupBy("run", "handler").agg(F.sum("errors").alias("errors"))
             .groupBy("run").agg(F.min_by("handler", F.struct(-F.col("errors"), F.col("handler"))).alias("worst_handler")))
    ups = samples.where(F.col("metric") == UP).dropDuplicates().select(F.window("ts", "5 minutes").start.alias("w"), "value")
    alive = runs.select("w", "run").join(ups, "w").groupBy("run").agg(F.avg((F.col("value") == 1).cast("double")).alias("up_ratio"))
    return outages.join(worst, "run").join(alive, "run", "left").select(
        "outage_start", "outage_end", "requests", "errors_5xx", "peak_error_ratio", "worst_handler", "up_ratio")
