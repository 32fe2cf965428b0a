"""Physical plans: the table jobs stay in the JVM and never gather fact rows into
one partition."""

import pytest

from railyard.plans import catalog as C

JOBS = ["gtfs_trips", "night_trips", "union_sources", "clean_trips", "quality_report", "fact_service",
        "service_view", "services_by_operator", "services_by_country", "count_services", "day_night_split",
        "extract_value_counts", "counter_increase", "request_counters", "latency_p95"]


def plan_text(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_no_single_partition(spark, sf0001, name):
    text = plan_text(getattr(C, "run_" + name)(spark, sf0001))
    assert "EvalPython" not in text and "PythonUDF" not in text
    lines = text.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only partial aggregates (one row per partition) or the per-partition
            # row counts used for numbering may meet in one partition.
            nxt = lines[i + 1]
            assert ("HashAggregate(keys=[]" in nxt and "partial_" in nxt) or "_pid" in nxt, nxt


def test_scans_prune_and_push(spark, sf0001):
    df = C.run_gtfs_trips(spark, sf0001)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(route_type), EqualTo(route_type,2)" in text
    # The calls scan reads only the five columns the job uses.
    assert "ReadSchema: struct<trip_id:string,arrival_time:string,departure_time:string,stop_id:string,stop_sequence:int>" in text


def test_night_trips_are_read_once(spark, sf0001):
    plan = C.run_night_trips(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("origin_departure_time#") and plan.count("Relation [trip_key") == 1
