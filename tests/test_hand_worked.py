"""Warehouse tables, indicators and model data of one small load, worked out by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from railyard.operators import clean, constraints, kpis, metrics, ml_data, queries, star
from railyard.plans.warehouse import export_load, stack_sources
from railyard.sources.schemas import TRIP_COLUMNS
from railyard.sources.warehouse import read_quality_log, read_warehouse
from tests.test_pipeline import export_rows, valid

RUN = datetime(2027, 1, 10, 6, 30)
ROWS = [
    valid(line_no=2, trip_id="t1", source_dataset="S1", duration_h="1.005", frequency_per_week="3.5", emission_gco2e_pkm="34"),
    valid(line_no=3, trip_id="t2", source_dataset="S1", duration_h="2", frequency_per_week="7", origin_stop_name="É", service_type="nuit"),
    valid(line_no=4, trip_id="t2", source_dataset="S1"),
    valid(line_no=5, trip_id="t3", source_dataset="S2", duration_h="3", frequency_per_week="2.5", agency_name="Zug", destination_country="de", train_type="TGV", distance_km="99.995"),
    valid(line_no=6, trip_id="t4", source_dataset="S2", agency_name="Zug", origin_country="DE", route_name="R2", distance_km=None),
    valid(line_no=7, trip_id="t5", source_dataset="S2", arrival_time=None),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warehouse"))
    export_load(spark, export_rows(spark, ROWS), path, RUN)
    return path


@pytest.fixture(scope="module")
def wh(spark, root):
    return read_warehouse(spark, root)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_stored_services(wh):
    assert sorted(rows(wh["source_donnees"])) == [(1, "S1", None, date(2027, 1, 10)), (2, "S2", None, date(2027, 1, 10))]
    facts = {r.trip_id: r for r in wh["desserte"].collect()}
    stations = {r.id_gare: (r.nom_gare, r.code_pays) for r in wh["gare"].collect()}
    assert {t: (stations[r.id_gare_origine], stations[r.id_gare_destination], r.id_source) for t, r in facts.items()} == {
        "t1": (("A", "FR"), ("B", "FR"), 1), "t2": (("É", "FR"), ("B", "FR"), 1), "t3": (("A", "FR"), ("B", "DE"), 2), "t4": (("A", "DE"), ("B", "FR"), 2)}
    assert [facts[t].frequence_semaine for t in ("t1", "t2", "t3", "t4")] == [4, 7, 2, None]  # halves go to the even number
    assert facts["t3"].distance_km == Decimal("100.00") and facts["t4"].distance_km is None


def test_stored_types_hold_what_fits(spark):
    fact = "trip_id string, id_ligne long, id_gare_origine long, id_gare_destination long, service_type string, heure_depart string, heure_arrivee string"
    measures = "distance_km double, duree_h double, emission_gco2e_pkm double, emission_totale_gco2e double, frequence_semaine double, traction string, id_source long"
    table = spark.createDataFrame([("t", 1, 1, 2, "Jour", "08:00:00", "09:00:00", 999999.994, 1000.0, 0.125, -1.0, 99999.0, None, 1)], f"{fact}, {measures}")
    assert rows(constraints.conform_fact(table))[0][7:12] == (Decimal("999999.99"), None, Decimal("0.13"), Decimal("-1.00"), None)


def test_rankings_and_coverage(wh):
    assert rows(kpis.top_operators(wh)) == [(1, "Op", 2, 100.0), (2, "Zug", 2, 100.0)]
    assert rows(kpis.top_countries(wh, 1)) == [(1, "France", "FR", 3, 100.0)]
    assert rows(kpis.coverage_summary(wh)) == [(2, "Op", 2, 1, 2, 1)]


def test_lookup_lists(wh):
    assert rows(queries.list_operators(wh)) == [(1, "Op"), (2, "Zug")]
    assert rows(queries.list_stations(wh)) == [("A", "DE"), ("A", "FR"), ("B", "DE"), ("B", "FR"), ("É", "FR")]
    assert rows(queries.station_names(wh)) == [("A",), ("B",), ("É",)]


def test_quality_log(spark, root):
    log = read_quality_log(spark, root)
    assert rows(log) == [(1, RUN, 6, 4, 1, 2, 66.67)]
    assert rows(queries.latest_quality_runs(log)) == rows(log)
    # Two of 36 tracked cells are missing.
    assert rows(kpis.latest_run_kpis(log)) == [(1, RUN, 6, 4, 1, 66.67, 94.444)]
    assert rows(kpis.retention_trend(log)) == [(1, RUN, 66.67)]


def test_model_dataset(wh):
    ds = ml_data.ml_dataset(wh)
    found = {r.trip_id: r for r in ds.collect()}
    assert set(found) == {"t1", "t2", "t3"} and found["t3"].asDict() == {
        "trip_id": "t3", "service_type": "Jour", "distance_km": 100.0, "duree_h": 3.0, "traction": None, "type_train": "TGV", "nom_operateur": "Zug",
        "pays_origine": "FR", "pays_destination": "DE", "trajet_domestique": False, "frequence_semaine": 2}
    assert rows(ml_data.mean_frequency_by_type(ds)) == [("Regional", 5.5, 2), ("TGV", 2.0, 1)]
    profile = {r.column_name: r for r in ml_data.dataset_profile(ds).collect()}
    assert (profile["frequence_semaine"]["count"], profile["frequence_semaine"]["q50"], profile["frequence_semaine"]["max"]) == (3, 4.0, 7.0)
    assert (profile["nom_operateur"].top, profile["nom_operateur"].freq, profile["nom_operateur"].unique) == ("Op", 2, 2)
    assert tuple(profile["traction"])[1:5] == (0, None, None, None)


def test_features_are_fitted_on_training_rows(spark):
    split = spark.createDataFrame([("a", "train", 1.0, 5.0, "x"), ("b", "train", 3.0, 5.0, "é"), ("c", "test", 5.0, 6.0, "y"), ("d", "test", 2.0, 5.0, None)],
                                  "trip_id string, split string, distance_km double, duree_h double, kind string")
    assert sorted(rows(ml_data.standardize_features(split))) == [("a", "train", -1.0, 0.0), ("b", "train", 1.0, 0.0), ("c", "test", 3.0, 1.0), ("d", "test", 0.0, 0.0)]
    assert sorted(rows(ml_data.one_hot_features(split, ("kind",)))) == [("a", "kind", 0, 2), ("b", "kind", 1, 2), ("c", "kind", None, 2), ("d", "kind", None, 2)]


def test_latest_state_of_each_instance(spark):
    at = lambda m: datetime(2026, 11, 5, 10, m)
    samples = spark.createDataFrame([(at(1), "up", "api", "a", 1.0), (at(2), "up", "api", "a", 0.0), (at(1), "up", "api", "b", 1.0), (at(9), "other", "api", "b", 0.0)],
                                    "ts timestamp, metric string, job string, instance string, value double")
    assert sorted(rows(metrics.service_availability(samples))) == [("api", "a", at(2), 0.0), ("api", "b", at(1), 1.0)]


def test_stacked_trips_and_their_values(spark):
    trips = clean.trim_text(export_rows(spark, [valid(line_no=7, trip_id=" T ", train_type=None)]))
    one = lambda key: trips.select(trips.line_no.alias(key), *TRIP_COLUMNS)
    stacked = stack_sources(one("line_no"), one("record_pos"))
    assert sorted(rows(stacked.select("source_rank", "pos", "trip_id"))) == [(0, 7, "T"), (1, 7, "T")]
    assert rows(kpis.extract_value_counts(stacked)) == [("origin_country", "FR", 2), ("service_type", "Jour", 2)]


def test_sources_are_numbered_as_they_appear(spark):
    trips = export_rows(spark, [valid(line_no=3, source_dataset="A"), valid(line_no=2, source_dataset="B"), valid(line_no=4, source_dataset=None)])
    assert [r[:2] for r in sorted(rows(star.dim_source(trips, date(2027, 1, 1))))] == [(1, "B"), (2, "A"), (3, None)]
