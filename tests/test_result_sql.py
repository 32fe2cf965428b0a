"""The Spark jobs against DuckDB statements of the same results."""

import os

import pytest

from railyard.operators.result_sql import statements
from railyard.plans import catalog as C

CASES = {
    "gtfs_service_frequency": (C.run_gtfs_service_frequency, ["service_id"]),
    "gtfs_trips": (C.run_gtfs_trips, ["line_no"]),
    "clean_trips": (C.run_clean_trips, ["source_file", "line_no"]),
    "quality_report": (C.run_quality_report, ["nb_lignes_lues"]),
    "dim_operator": (C.run_dim_operator, ["id_operateur"]),
    "dim_station": (C.run_dim_station, ["id_gare"]),
    "dim_line": (C.run_dim_line, ["id_ligne"]),
    "dim_country": (C.run_dim_country, ["code_pays"]),
    "night_trips": (C.run_night_trips, ["trip_id"]),
    "trip_train_type": (C.run_trip_train_type, ["line_no"]),
    "counter_increase": (C.run_counter_increase, ["metric", "instance", "handler", "status", "le", "ts"]),
    "request_rate": (C.run_request_rate, ["window_start", "handler"]),
    "error_ratio": (C.run_error_ratio, ["window_start"]),
    "status_volume": (C.run_status_volume, ["window_start", "status"]),
    "request_counters": (C.run_request_counters, ["metric", "handler", "status", "le", "ts"]),
    "latency_p95": (C.run_latency_p95, ["window_start", "handler"]),
    "gtfs_rail_trips": (C.run_gtfs_rail_trips, ["line_no"]),
    "night_active_trips": (C.run_night_active_trips, ["trip_key"]),
    "night_operator": (C.run_night_operator, ["trip_key"]),
    "night_schedule": (C.run_night_schedule, ["trip_key"]),
    "gtfs_stop_calls": (C.run_gtfs_stop_calls, ["trip_id", "stop_sequence", "stop_id", "arrival_time"]),
    "gtfs_trip_endpoints": (C.run_gtfs_trip_endpoints, ["trip_id"]),
    "trip_day_night": (C.run_trip_day_night, ["trip_id"]),
    "trip_duration": (C.run_trip_duration, ["trip_id"]),
    "trip_distance": (C.run_trip_distance, ["trip_id"]),
    "cross_border_routes": (C.run_cross_border_routes, ["first_line_no"]),
    "trip_emissions": (C.run_trip_emissions, ["line_no"]),
    "trip_countries": (C.run_trip_countries, ["trip_id"]),
    "gtfs_trip_schedule": (C.run_gtfs_trip_schedule, ["line_no"]),
}


def test_operator_ranking_over_written_star(spark, sf001, tmp_path):
    """The ranking computed by Spark equals SQL over the warehouse files it wrote."""
    import duckdb
    from railyard.sources.warehouse import current_snapshot
    from railyard.operators import queries
    root = C.warehouse_root(spark, sf001)
    snap = current_snapshot(spark, root)
    if snap.startswith("file:"):
        snap = snap[len("file:"):]
    con = duckdb.connect()
    for t in ("desserte", "ligne", "operateur"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{snap}/{t}/*.parquet')")
    expected = con.execute(statements()["services_by_operator_of_star"]).df()
    got = queries.services_by_operator(C.warehouse(spark, sf001)).toPandas()
    assert got.values.tolist() == expected.values.tolist()
