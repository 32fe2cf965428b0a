"""Changes to a loaded warehouse: reloaded trips, reference data, and loads at once."""

from collections import Counter
from datetime import datetime

import pytest

from railyard.operators import queries
from railyard.plans import catalog as C
from railyard.plans.enrichment import enrich_warehouse
from railyard.plans.quarantine import reload_quarantine
from railyard.plans.warehouse import export_load
from railyard.sources.warehouse import (SnapshotChanged, claim_number, current_snapshot, read_quality_log, read_side_tables,
                                        read_warehouse, write_snapshot)
from tests.test_pipeline import export_rows, valid

NOW = datetime(2027, 1, 10)


def rows_of(wh):
    return {name: Counter(map(tuple, df.collect())) for name, df in wh.items()}


def load(spark, root, rows):
    return export_load(spark, export_rows(spark, rows), str(root), NOW)


@pytest.fixture
def loaded(spark, tmp_path):
    load(spark, tmp_path, [
        valid(line_no=2, trip_id="ok", source_dataset="S", origin_stop_name="Z"),
        valid(line_no=3, trip_id="unnamed"),
        valid(line_no=4, trip_id="new ends", origin_stop_name="C", destination_country="DE", agency_name="New", train_type="TGV"),
        valid(line_no=5, trip_id="circle", destination_stop_name="A"),
        valid(line_no=6, trip_id="far away", distance_km="-4", destination_stop_name="Only here", destination_country="IT")])
    return str(tmp_path)


def test_repaired_trips_load_and_others_stay_refused(spark, loaded):
    before = rows_of(read_warehouse(spark, loaded))
    found = {r.trip_id: (r.reloaded, r.rules) for r in reload_quarantine(spark, loaded, {"source_dataset": "unlabelled"}, NOW).collect()}
    assert found == {"unnamed": (True, []), "new ends": (True, []), "circle": (False, ["desserte.origin_ne_destination"]),
                     "far away": (False, ["desserte.distance_km:check"])}
    wh = read_warehouse(spark, loaded)
    after = rows_of(wh)
    assert all(not before[name] - after[name] for name in before)  # earlier rows and ids stay
    assert sorted(r.trip_id for r in wh["desserte"].collect()) == ["new ends", "ok", "unnamed"]
    for child, key, parent in (("desserte", "id_ligne", "ligne"), ("desserte", "id_source", "source_donnees"), ("ligne", "id_operateur", "operateur"), ("gare", "code_pays", "pays")):
        assert wh[child].join(wh[parent], key, "left_anti").isEmpty()
        ids = [r[0] for r in wh[parent].select(key).collect()]
        assert len(ids) == len(set(ids))
    kept = {r.trip_id: r for r in read_side_tables(spark, loaded)["_refused_trips"].collect()}
    assert set(kept) == {"circle", "far away"} and kept["far away"].distance_km == -4
    snapshot = current_snapshot(spark, loaded)
    again = reload_quarantine(spark, loaded, {"source_dataset": "unlabelled"}, NOW).collect()
    assert not any(r.reloaded for r in again) and len(again) == 2 and current_snapshot(spark, loaded) == snapshot


def test_without_repair_the_same_rules_are_broken(spark, sf0001, tmp_path):
    export_load(spark, C._raw(spark, sf0001), str(tmp_path), NOW)
    first = {r.trip_id: r.rules for r in read_side_tables(spark, str(tmp_path))["_refused_trips"].collect()}
    again = {r.trip_id: r.rules for r in reload_quarantine(spark, str(tmp_path), {}, NOW).collect()}
    assert first == again and len(first) > 20


def test_reference_data_is_added_and_ids_stay(spark, loaded):
    before = read_warehouse(spark, loaded)
    old, refused = rows_of(before), read_side_tables(spark, loaded)["_refused_trips"].count()
    places = spark.createDataFrame([("Z", "FR", 48.5, 2.25), ("Z", "DE", 1.0, 1.0)], "nom_gare string, code_pays string, latitude double, longitude double")
    agencies = spark.createDataFrame([("Op", "at")], "agency_name string, agency_state string")
    wh = enrich_warehouse(spark, loaded, places, agencies, NOW)
    new = rows_of(wh)
    assert all(new[name] == old[name] for name in ("ligne", "source_donnees", "desserte"))
    assert {(r.id_gare, r.nom_gare) for r in wh["gare"].collect()} == {(r.id_gare, r.nom_gare) for r in before["gare"].collect()}
    assert {r.nom_gare: (r.latitude and float(r.latitude), r.longitude and float(r.longitude)) for r in wh["gare"].collect()}["Z"] == (48.5, 2.25)
    assert {r.nom_operateur: r.code_pays for r in wh["operateur"].collect()}["Op"] == "AT"
    assert {r.code_pays: r.nom_pays for r in wh["pays"].collect()}["AT"] != "AT"
    assert read_side_tables(spark, loaded)["_refused_trips"].count() == refused
    # Trips can still be reloaded into the enriched tables.
    assert any(r.reloaded for r in reload_quarantine(spark, loaded, {"source_dataset": "unlabelled"}, NOW).collect())


def test_trains_sold_twice_are_found(spark, tmp_path):
    load(spark, tmp_path, [
        valid(line_no=2, trip_id="a1", source_dataset="S"), valid(line_no=3, trip_id="a2", source_dataset="S", route_name="R2"),
        valid(line_no=4, trip_id="b1", source_dataset="S", agency_name="Other"), valid(line_no=5, trip_id="b2", source_dataset="S", agency_name="Other", arrival_time="09:01"),
        valid(line_no=6, trip_id="c1", source_dataset="S", destination_country="DE"), valid(line_no=7, trip_id="c2", source_dataset="S", destination_country="DE")])
    rows = queries.duplicate_services(read_warehouse(spark, str(tmp_path))).collect()
    assert [tuple(r)[:4] + tuple(r)[6:] for r in rows] == [("A", "FR", "B", "FR", ["Op", "Other"], ["a1", "a2", "b1"], 3, 2)]


def test_every_source_trip_has_one_fate(spark, sf0001, tmp_path):
    fates = C.run_trip_lineage(spark, sf0001).collect()
    result = C._etl(spark, sf0001)
    report, count = result.report.first(), Counter(r.fate for r in fates)
    assert len(fates) == sum(C.read_table(spark, sf0001, t).count() for t in ("feed_trips", "night_trips"))
    assert count["duplicate"] == report.nb_doublons_supprimes and count["loaded"] + count["refused"] == report.nb_lignes_chargees
    assert sorted(r.trip_id.strip() for r in fates if r.fate == "loaded") == sorted(r.trip_id for r in result.facts.collect())


def test_numbers_taken_by_another_load_are_skipped(spark, loaded):
    wh = read_warehouse(spark, loaded)
    assert claim_number(spark, f"{loaded}/_commits", 2) and not claim_number(spark, f"{loaded}/_commits", 2)
    with pytest.raises(SnapshotChanged):
        write_snapshot(spark, loaded, wh, NOW, after=1)
    claim_number(spark, f"{loaded}/_log_numbers", 2)
    result = load(spark, loaded, [valid(line_no=2, trip_id="next", source_dataset="S")])
    assert current_snapshot(spark, loaded) == result.snapshot
    assert [r.id_log for r in read_quality_log(spark, loaded).orderBy("id_log").collect()] == [1, 3]


def test_half_frequencies_are_summed_before_rounding(spark, sf0001):
    links = C.run_corridor_balance(spark, sf0001)
    facts = C._etl(spark, sf0001).facts
    total = lambda df, column: sum(r[0] or 0 for r in df.select(column).collect())
    assert total(links, "departs_semaine") == total(facts, "frequence_semaine") != round(total(facts, "frequence_semaine"))
