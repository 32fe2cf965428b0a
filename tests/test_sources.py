"""The file readers keep every column and record, and the warehouse keeps its log."""

import csv
import json
from datetime import datetime

import pytest

from railyard.plans import warehouse as jobs
from railyard.sources.schemas import TRIP_COLUMNS
from railyard.sources.tables import read_table
from railyard.sources.warehouse import read_quality_log, read_warehouse

RUN = datetime(2027, 1, 1)


def write_csv(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f, lineterminator="\n")
        out.writerow(header)
        out.writerows(rows)


def test_refresh_leaves_the_log_and_refused_trips_stay_whole(spark, sf0001, tmp_path):
    raw = read_table(spark, sf0001, "raw_services")
    first = jobs.export_load(spark, raw, str(tmp_path), RUN)
    log = read_quality_log(spark, str(tmp_path)).collect()
    again = jobs.refresh_warehouse(spark, raw, str(tmp_path), RUN)
    jobs.refresh_warehouse(spark, raw, str(tmp_path), RUN)
    assert read_quality_log(spark, str(tmp_path)).collect() == log and len(log) == 1
    loaded = {r.trip_id for r in read_warehouse(spark, str(tmp_path))["desserte"].collect()}
    refused = spark.read.parquet(f"{again.snapshot}/_{jobs.REFUSED_TRIPS}").collect()
    assert log[0].nb_lignes_chargees == len(loaded) + len(refused)
    assert not loaded & {r.trip_id for r in refused}
    assert all(r.rules == sorted(set(r.rules)) and r.rules for r in refused)
    assert all(("source_donnees.nom_source:not_null" in r.rules) == (r.source_dataset is None) for r in refused)
    # A steward repairs a missing source label and loads the row again.
    table = spark.read.parquet(f"{again.snapshot}/_{jobs.REFUSED_TRIPS}")
    repaired = (table.where("size(rules) = 1 AND rules[0] = 'source_donnees.nom_source:not_null'").orderBy("trip_id").limit(1)
                .fillna("repaired", ["source_dataset"]).drop("rules"))
    texts = repaired.select("source_file", "line_no", *[repaired[c].cast("string").alias(c) for c in TRIP_COLUMNS])
    fixed = jobs.refresh_warehouse(spark, texts, str(tmp_path / "repaired"), RUN)
    assert [r.trip_id for r in fixed.facts.collect()] == [repaired.first().trip_id]
    assert first.facts.count() == len(loaded)
