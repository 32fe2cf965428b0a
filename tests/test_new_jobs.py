"""Reference data, traffic, links and outages on hand-made rows."""

import re
from datetime import date, datetime

from pyspark.sql import functions as F

from railyard.operators import gtfs, kpis, metrics, reference


def test_times_out_of_range_are_null(spark):
    calls = spark.createDataFrame(
        [("t", 1, "a", "A", 0.0, 0.0, "99999999999:00", "8:00"), ("t", 2, "b", "B", 1.0, 1.0, "99999999999:00", "9:00"),
         ("u", 1, "a", "A", 0.0, 0.0, "1:00", "1:00"), ("u", 2, "b", "B", 1.0, 1.0, "999999999999999999:00", "9:00")],
        "trip_id string, stop_sequence int, stop_id string, stop_name string, stop_lat double, stop_lon double, arrival_time string, departure_time string")
    ends = gtfs.trip_endpoints(calls)
    rows = ends.select("trip_id", "arrival_hour", gtfs.duration_h(F.col("departure_time"), F.col("arrival_time")).alias("h")).collect()
    assert {r.trip_id: r.arrival_hour for r in rows} == {"t": None, "u": None}
    assert {r.trip_id: r.h for r in rows}["u"] is None


def test_station_coordinates_come_from_one_stop(spark):
    feed = spark.createDataFrame([("s2", " Gare A ", 1.0, 2.0), ("s1", "Gare A", None, 5.0), ("s3", "Gare B", 95.0, 1.0)],
                                 "stop_id string, stop_name string, stop_lat double, stop_lon double")
    night = spark.createDataFrame([("Gare A", "9", "9", "FR"), ("Gare B", "3.5", "4", " fr "), ("Gare B", "48,5", "4", "DE"), ("X", "1", "1", None)],
                                  "stop_key string, stop_lat string, stop_lon string, stop_country string")
    rows = {(r.nom_gare, r.code_pays): (r.latitude, r.longitude) for r in reference.station_coordinates(feed, night, {}).collect()}
    assert rows == {("Gare A", "FR"): (1.0, 2.0), ("Gare B", "FR"): (3.5, 4.0), ("Gare B", "DE"): (None, None)}


def test_operator_country_is_never_guessed(spark):
    operators = spark.createDataFrame([("SNCF",), ("Nachtzug",), ("Two",), ("raw-id",)], "nom_operateur string")
    agencies = spark.createDataFrame([("Nachtzug ", "at"), ("Nachtzug", None), ("Two", "DE"), ("Two", "AT"), ("raw-id", "???")],
                                     "agency_name string, agency_state string")
    rows = dict(reference.operator_country(operators, agencies).collect())
    assert rows == {"SNCF": "FR", "Nachtzug": "AT", "Two": None, "raw-id": None}


def test_station_traffic_counts_a_trip_once_a_day(spark):
    rail = spark.createDataFrame([("t", "s1"), ("t", "s2"), ("u", "s1"), ("u", "s1")], "trip_id string, service_id string")
    calls = spark.createDataFrame([("t", 1, "A"), ("t", 1, "A"), ("t", 5, "A "), ("u", 1, "A"), ("u", 2, "B")],
                                  "trip_id string, stop_sequence int, stop_name string")
    days = spark.createDataFrame([("s1", "20261101", 1), ("s2", "20261101", 1), ("s2", "20261102", 1), ("s2", "20261103", 2), ("s1", "2026-02-30", 1)],
                                 "service_id string, date string, exception_type int")
    rows = {(r.service_date, r.station): (r.trains, r.calls) for r in gtfs.station_traffic(rail, calls, days).collect()}
    assert rows == {(date(2026, 11, 1), "A"): (2, 3), (date(2026, 11, 1), "B"): (1, 1), (date(2026, 11, 2), "A"): (1, 2)}


def test_station_traffic_has_tasks_for_its_trips(spark):
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions")) + 5
    rail = spark.range(tasks).selectExpr("cast(id as string) AS trip_id", "'s' AS service_id")
    calls = rail.selectExpr("trip_id", "1 AS stop_sequence", "'A' AS stop_name")
    days = spark.createDataFrame([("s", "20261101", 1)], "service_id string, date string, exception_type int")
    traffic = gtfs.station_traffic(rail, calls, days, trips_per_task=1)
    assert f"hashpartitioning(trip_id, {tasks}" in re.sub(r"#\d+L?", "", traffic._jdf.queryExecution().executedPlan().toString())
    assert [tuple(r) for r in traffic.collect()] == [(date(2026, 11, 1), "A", tasks, tasks)]


def test_distance_follows_the_calls(spark):
    calls = spark.createDataFrame([("t", 1, 0.0, 0.0), ("t", 5, 0.0, 1.0), ("t", 5, 0.0, 1.0), ("t", 6, None, 9.0), ("t", 9, 0.0, 0.0), ("u", 1, 0.0, 0.0), ("u", 2, None, None)],
                                  "trip_id string, stop_sequence int, stop_lat double, stop_lon double")
    trips = spark.createDataFrame([("t", 0.0, 4.0), ("t", 0.0, 4.0), ("u", 10.0, None), ("v", None, 1.0)], "trip_id string, distance_km double, emission_gco2e_pkm double")
    rows = {r.trip_id: tuple(r)[1:] for r in gtfs.distance_by_stops(trips, calls).collect()}
    there_and_back = 2 * 111.19492664455873  # a degree of a circle of 6371 km
    assert abs(rows["t"][0] - there_and_back) < 1e-6 and rows["t"][1:3] == (0.0, None) and abs(rows["t"][3] - 4 * there_and_back) < 1e-5
    assert rows["u"] == (None, 10.0, None, None) and rows["v"] == (None, None, None, None)


def test_corridor_balance_ignores_nulls(spark):
    wh = {"gare": spark.createDataFrame([(1, "FR"), (2, "DE")], "id_gare long, code_pays string"),
          "desserte": spark.createDataFrame(
              [(1, 2, "Jour", 7.0, 100.0, None, 1.0), (1, 2, "Jour", None, None, None, 3.0), (1, 2, "Nuit", 1.0, 10.0, 2.0, 1.0), (2, 2, "Jour", 1.0, 5.0, 1.0, 1.0)],
              "id_gare_origine long, id_gare_destination long, service_type string, frequence_semaine double, distance_km double, duree_h double, emission_totale_gco2e double")}
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in kpis.corridor_balance(wh).collect()}
    assert rows[("FR", "DE", "Jour")] == (2, 2 / 3, 7.0, 100.0, None, 2.0)
    assert rows[("DE", "DE", "Jour")] == (1, 1.0, 1.0, 5.0, 1.0, 1.0)


def test_outages_join_adjacent_windows(spark):
    at = lambda h, m: datetime(2026, 11, 5, h, m)
    log = [(1, at(14, 1), "/b", "500"), (1, at(14, 1), "/b", "500"), (2, at(14, 6), "/a", "503"), (3, at(14, 7), "/a", "200"),
           (4, at(14, 12), "/a", "200"), (5, at(14, 16), "/a", "500")]
    samples = spark.createDataFrame([(at(14, 2), "up", 1.0), (at(14, 2), "up", 1.0), (at(14, 3), "up", 0.0)], "ts timestamp, metric string, value double")
    rows = metrics.outage_report(spark.createDataFrame(log, "request_id long, ts timestamp, handler string, status string"), samples).orderBy("outage_start").collect()
    assert [tuple(r) for r in rows] == [(at(14, 0), at(14, 10), 3, 2, 1.0, "/a", 0.5), (at(14, 15), at(14, 20), 1, 1, 1.0, "/a", None)]
