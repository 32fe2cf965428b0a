"""Streamed dashboard panels against hand-worked values and a batch run."""

from datetime import datetime, timedelta

from railyard.sources.schemas import METRIC_SCHEMAS
from railyard.streaming.dashboard import dashboard_query, panel_rows, run_dashboard

SCHEMA = METRIC_SCHEMAS["api_requests"]
START = datetime(2026, 11, 3, 10, 0)


def request(i, minute, handler="/a", status="200", seconds=0.2, late=0):
    ts = START + timedelta(minutes=minute)
    row = {"request_id": i, "ts": ts, "ingested_at": ts + timedelta(minutes=late), "instance": "api:1", "method": "GET",
           "handler": handler, "status": status, "duration_s": seconds}
    return tuple(row[c] for c in SCHEMA.names)


def add_file(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_values_by_hand(spark, tmp_path):
    source = str(tmp_path / "log")
    rows = [request(i, 1, seconds=0.03) for i in range(90)] + [request(100 + i, 4.9, seconds=0.3) for i in range(10)]
    rows += [request(200, 5, "/b", "500", None), request(201, 6, "/b", "503", float("nan")), request(200, 5, "/b", "500", None)]
    add_file(spark, source, rows)
    found = {(r.window_start, r.panel, r.label): r.value for r in
             run_dashboard(spark, source, SCHEMA, str(tmp_path / "out"), str(tmp_path / "state")).collect()}
    later = START + timedelta(minutes=5)
    # Rank 95 of 100 lies halfway through the ten requests between 0.25 and 0.5 seconds.
    assert found == {(START, "latency_p95", "/a"): 0.375, (START, "status_volume", "200"): 100.0, (later, "latency_p95", "/b"): 2.5,
                     (later, "status_volume", "500"): 1.0, (later, "status_volume", "503"): 1.0}


def test_a_restart_neither_loses_nor_repeats_requests(spark, tmp_path):
    source, out, state = (str(tmp_path / n) for n in ("log", "out", "state"))
    first = [request(i, i % 30, "/ab"[:1 + i % 2], "200" if i % 7 else "500", (i % 40) / 10) for i in range(400)]
    add_file(spark, source, first)
    run_dashboard(spark, source, SCHEMA, out, state)
    # Copies of counted requests, and new ones for the same windows, some hours late.
    add_file(spark, source, first[:50] + [request(1000 + i, i % 45, late=600) for i in range(100)])
    add_file(spark, source, first[60:90] + [request(2000 + i, 600 + i) for i in range(20)])
    streamed = run_dashboard(spark, source, SCHEMA, out, state).collect()
    batch = panel_rows(spark.read.parquet(source).dropDuplicates(["request_id"])).collect()
    assert {tuple(r) for r in streamed} == {tuple(r) for r in batch} and len(streamed) == len(batch)


def test_a_batch_that_runs_again_changes_nothing(spark, tmp_path):
    source, out = str(tmp_path / "log"), str(tmp_path / "out")
    add_file(spark, source, [request(i, i) for i in range(20)])
    once = run_dashboard(spark, source, SCHEMA, out, str(tmp_path / "state")).collect()
    dashboard_query(spark, source, SCHEMA, out, str(tmp_path / "lost state")).awaitTermination()
    again = run_dashboard(spark, source, SCHEMA, out, str(tmp_path / "state")).collect()
    assert sorted(map(tuple, once)) == sorted(map(tuple, again))
