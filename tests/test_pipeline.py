"""Cleaning, star schema and warehouse invariants."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from railyard.operators import clean, constraints, kpis, queries
from railyard.operators.numbering import number_rows
from railyard.operators.star import Star, build_star
from railyard.plans import catalog as C
from railyard.sources.schemas import RAW_EXPORT_SCHEMA, TRIP_COLUMNS


def export_rows(spark, rows):
    """Flat export rows from dicts of the fields that matter; the rest are NULL."""
    full = [tuple([r.get("source_file", "f.csv"), r["line_no"]] + [r.get(c) for c in TRIP_COLUMNS]) for r in rows]
    return spark.createDataFrame(full, RAW_EXPORT_SCHEMA)


def valid(**kw):
    base = {"agency_name": "Op", "route_name": "R", "train_type": "Regional", "service_type": "Jour",
            "origin_stop_name": "A", "origin_country": "FR", "destination_stop_name": "B",
            "destination_country": "FR", "departure_time": "08:00", "arrival_time": "09:00",
            "distance_km": "10", "total_emission_gco2e": "340"}
    base.update(kw)
    return base


def test_first_copy_wins_even_when_invalid(spark):
    raw = export_rows(spark, [valid(line_no=2, trip_id="A", service_type="soir"), valid(line_no=3, trip_id=" A ")])
    r = clean.clean_trips(raw)
    assert r.trips.count() == 0
    rep = r.report.first()
    assert (rep.nb_lignes_lues, rep.nb_lignes_chargees, rep.nb_doublons_supprimes) == (2, 0, 1)


def test_null_ids_form_one_group_and_empty_strings_pass(spark):
    raw = export_rows(spark, [valid(line_no=2, trip_id=None), valid(line_no=3, trip_id=None),
                              valid(line_no=4, trip_id="X", origin_country="")])
    r = clean.clean_trips(raw)
    assert [t.trip_id for t in r.trips.collect()] == ["X"]
    assert r.report.first().nb_doublons_supprimes == 1


def test_empty_input_report(spark):
    r = clean.clean_trips(export_rows(spark, []))
    rep = r.report.first()
    assert (rep.nb_lignes_lues, rep.nb_lignes_chargees, rep.taux_completude_pct) == (0, 0, None)


def test_station_and_line_numbering(spark):
    raw = export_rows(spark, [
        valid(line_no=2, trip_id="t1", origin_stop_name="A", destination_stop_name="B", train_type="Regional"),
        valid(line_no=3, trip_id="t2", origin_stop_name="C", destination_stop_name="A", train_type="Intercites"),
    ])
    trips = clean.clean_trips(raw).trips
    star = build_star(trips, dt.date(2027, 1, 1))
    ids = {r.nom_gare: r.id_gare for r in star.gare.collect()}
    assert ids == {"A": 1, "C": 2, "B": 3}
    lines = star.ligne.collect()
    assert len(lines) == 1 and lines[0].type_train == "Regional"
    assert star.desserte.count() == 2


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 100003).alias("k"))
    got = number_rows(df, "k", "i", partitions=5).orderBy("k").collect()
    assert [r.i for r in got] == list(range(1, 5001))


def test_quality_law_and_partitioning(spark, sf001):
    raw = C._raw(spark, sf001)
    a = clean.clean_trips(raw)
    b = clean.clean_trips(raw.repartition(5, "trip_id"))
    rep = a.report.first()
    dropped = a.normalized.count() - a.trips.count()
    assert rep.nb_lignes_lues == rep.nb_lignes_chargees + rep.nb_doublons_supprimes + dropped
    assert a.trips.exceptAll(b.trips).count() == 0 and b.trips.exceptAll(a.trips).count() == 0


@pytest.fixture(scope="module")
def wh(spark, sf001):
    return C.warehouse(spark, sf001)


def test_view_and_rankings_cover_every_service(wh):
    n = wh["desserte"].count()
    assert queries.service_view(wh).count() == n
    assert queries.services_by_operator(wh).agg(F.sum("nb_dessertes")).first()[0] == n
    assert queries.services_by_country(wh).agg(F.sum("nb_dessertes")).first()[0] == n
    assert queries.count_services(wh).first().total == n
    split = kpis.day_night_split(wh).first()
    assert split.jour + split.nuit == n


def test_search_rules(wh):
    total = lambda **kw: queries.count_services(wh, **kw).first().total
    assert total(ville_depart="a") == total(ville_depart="A")
    assert total(ville_depart="a", service_type="Jour") <= total(ville_depart="a")
    rows = queries.search_services(wh, pays_origine="fr", type_train="REGIONAL").collect()
    assert rows and all(r.pays_origine == "FR" and r.type_train == "Regional" for r in rows)
    assert total(type_train="Intercites") == queries.service_view(wh).where(F.col("type_train") == "Intercites").count()
    assert total(ville_depart="%") == wh["desserte"].count()


def test_paging(wh):
    page = queries.page_services(wh, limit=7, offset=3).collect()
    assert [r.position for r in page] == list(range(4, 11))
    full = queries.service_view(wh).orderBy("heure_depart", "trip_id").limit(10).collect()
    assert [r.trip_id for r in page] == [r.trip_id for r in full[3:10]]
    for bad in ({"limit": 10000}, {"limit": 0}, {"offset": -1}):
        with pytest.raises(ValueError):
            queries.page_services(wh, **bad)
    everything = [r.trip_id for r in queries.service_view(wh).orderBy("heure_depart", "trip_id").collect()]
    for offset in (500, len(everything) - 20, len(everything), len(everything) + 5):
        found = queries.page_services(wh, limit=40, offset=offset).collect()
        assert [(r.position, r.trip_id) for r in found] == [(offset + i + 1, t) for i, t in enumerate(everything[offset:offset + 40])]
    tid = page[0].trip_id
    assert queries.service_by_id(wh, tid).count() == 1
    assert queries.service_by_id(wh, tid + " ").count() == 0


def test_lookup_lists(wh):
    types = [r.type_train for r in queries.list_train_types(wh).collect()]
    assert len(types) == len(set(types)) and types == sorted(types)
    names = [r.nom_pays for r in queries.list_countries(wh).collect()]
    assert "France" in names


def test_key_audit_catches_edited_star(spark, wh):
    star = Star(**{k: v for k, v in wh.items()})
    assert constraints.key_constraint_violations(star).count() == 0
    fact = wh["desserte"]
    edited = fact.unionByName(fact.limit(1)).unionByName(
        fact.limit(1).withColumn("trip_id", F.lit("orphan")).withColumn("id_ligne", F.lit(10 ** 9)))
    v = {(r.rule, r.key_value) for r in constraints.key_constraint_violations(
        Star(**{**{k: v for k, v in wh.items()}, "desserte": edited})).collect()}
    assert ("foreign_key:id_ligne", str(10 ** 9)) in v
    assert any(rule == "primary_key" for rule, _ in v)


def test_row_audit_rules(spark, wh):
    fact = wh["desserte"].limit(1)
    bad = (fact.withColumn("distance_km", F.lit(-1.0)).withColumn("frequence_semaine", F.lit(8))
           .withColumn("id_gare_destination", F.col("id_gare_origine")).withColumn("traction", F.lit("steam")))
    rules = {r.rule for r in constraints.row_violations(bad, "desserte").collect()}
    assert {"distance_km:check", "frequence_semaine:check", "origin_ne_destination", "traction:check"} <= rules


def test_rerun_changes_only_the_log_and_refusal_keeps_snapshot(spark, sf0001, tmp_path):
    from railyard.plans import warehouse as W
    from railyard.sources.warehouse import current_snapshot, read_quality_log, read_warehouse
    root = str(tmp_path / "wh")
    raw = C._raw(spark, sf0001)
    t = dt.datetime(2027, 1, 1)
    W.export_load(spark, raw, root, t)
    first = {k: v.collect() for k, v in read_warehouse(spark, root).items()}
    snap1 = current_snapshot(spark, root)
    W.export_load(spark, raw, root, t)
    second = {k: v.collect() for k, v in read_warehouse(spark, root).items()}
    assert current_snapshot(spark, root) != snap1
    assert {k: sorted(map(tuple, v)) for k, v in first.items()} == {k: sorted(map(tuple, v)) for k, v in second.items()}
    log = read_quality_log(spark, root).orderBy("id_log").collect()
    assert [r.id_log for r in log] == [1, 2] and log[0].nb_lignes_lues == raw.count()
    snap2 = current_snapshot(spark, root)
    # Without quarantine, rule violations (the exports have some) stop the job before it writes.
    with pytest.raises(W.ConstraintViolation):
        W.export_load(spark, raw, root, t + dt.timedelta(days=2), quarantine=False)
    assert current_snapshot(spark, root) == snap2
    assert read_quality_log(spark, root).count() == 2
