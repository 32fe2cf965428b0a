"""Service metrics and model helpers, on small rows built here."""

import datetime as dt
import gc
import weakref

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from railyard.operators import metrics, ml_data

T0 = dt.datetime(2026, 11, 2, 10, 0, 0)


def samples(spark, rows):
    return spark.createDataFrame(rows, "ts timestamp, metric string, job string, instance string, handler string, "
                                       "status string, le double, value double")


def test_counter_increase_restart(spark):
    vals = [10.0, 15.0, 3.0, 8.0]
    df = samples(spark, [(T0 + dt.timedelta(seconds=5 * i), "http_requests_total", "j", "i", "/h", "200", None, v)
                         for i, v in enumerate(vals)])
    got = [r.delta for r in metrics.counter_increase(df.unionByName(df)).orderBy("ts").collect()]
    assert got == [5.0, 3.0, 5.0]


def test_latency_p95_interpolates(spark):
    rows = []
    for le, c in [(0.1, 50.0), (0.5, 90.0), (1.0, 100.0), (float("inf"), 100.0)]:
        rows.append((T0, "http_request_duration_seconds_bucket", "j", "i", "/h", None, le, 0.0))
        rows.append((T0 + dt.timedelta(seconds=5), "http_request_duration_seconds_bucket", "j", "i", "/h", None, le, c))
    r = metrics.latency_p95(metrics.counter_increase(samples(spark, rows))).first()
    assert abs(r.p95_s - 0.75) < 1e-12 and r.total == 100.0


def test_error_ratio_and_rate(spark):
    rows = [(T0, "http_requests_total", "j", "i", "/h", "200", None, 0.0),
            (T0 + dt.timedelta(seconds=30), "http_requests_total", "j", "i", "/h", "200", None, 60.0),
            (T0, "http_requests_total", "j", "i", "/h", "503", None, 0.0),
            (T0 + dt.timedelta(seconds=30), "http_requests_total", "j", "i", "/h", "503", None, 20.0)]
    d = metrics.counter_increase(samples(spark, rows))
    e = metrics.error_ratio(d).first()
    assert (e.requests, e.errors, e.error_ratio) == (80.0, 20.0, 0.25)
    r = metrics.request_rate(d).first()
    assert r.rate_per_s == 80.0 / 60


def test_request_counters_are_cumulative(spark):
    reqs = spark.createDataFrame(
        [(i, T0 + dt.timedelta(seconds=i), "/h", "200", 0.07 if i % 2 else None) for i in range(12)],
        "request_id long, ts timestamp, handler string, status string, duration_s double")
    out = metrics.request_counters(reqs.unionByName(reqs.limit(3)))
    totals = [r.value for r in out.where(F.col("metric") == "http_requests_total").orderBy("ts").collect()]
    assert totals == [5.0, 10.0, 12.0]
    inf = out.where((F.col("metric") == "http_request_duration_seconds_bucket") & (F.col("le") == float("inf")))
    assert inf.agg(F.max("value")).first()[0] == 12.0
    b01 = out.where(F.col("le") == 0.1).agg(F.max("value")).first()[0]
    assert b01 == 6.0


def test_split_is_stable(spark):
    ids = spark.createDataFrame([(f"T{i}",) for i in range(300)], "trip_id string")
    a = ml_data.train_val_test_split(ids).orderBy("trip_id").collect()
    b = ml_data.train_val_test_split(ids.repartition(7)).orderBy("trip_id").collect()
    assert a == b and {r.split for r in a} == {"train", "val", "test"}


def test_histogram_counts_sum(spark):
    df = spark.createDataFrame([(float(i), float(i % 5), i % 8) for i in range(100)] + [(None, None, None)],
                               "distance_km double, duree_h double, frequence_semaine int")
    h = ml_data.feature_histograms(df)
    sums = {r.feature: r.n for r in h.groupBy("feature").agg(F.sum("n").alias("n")).collect()}
    assert sums == {"distance_km": 100, "duree_h": 100, "frequence_semaine": 100}
    assert h.where(F.col("feature") == "distance_km").count() == 40
    last = h.where((F.col("feature") == "distance_km") & (F.col("bin") == 39)).first()
    assert last.n >= 1 and abs(last.upper - 99.0) < 1e-9
