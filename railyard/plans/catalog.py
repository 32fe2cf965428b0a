"""Runnable jobs: each takes a session and the folder holding the input tables and
returns a DataFrame.  These are the named entry points of the library.

Jobs that read the warehouse build it from the folder's flat trip exports with
``export_load`` the first time they are asked for in a session, into a new folder
under the session's checkpoint root, and reuse that warehouse afterwards.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.functions.lookups import BRAND_TRAIN_TYPES
from railyard.operators import clean as cleaning
from railyard.operators import frequency_classes as classes
from railyard.operators import constraints as cons
from railyard.operators import gtfs, kpis, metrics, ml_data, models, night, queries
from railyard.operators import profiles, reference, star
from railyard.operators.star import build_star
from railyard.plans import enrichment, increments, lineage, quarantine
from railyard.plans import warehouse as wh_jobs
from railyard.session import cut_lineage, new_work_dir
from railyard.streaming import dashboard
from railyard.streaming import scoring as scoring_stream
from railyard.sources.schemas import CLEAN_TRIP_SCHEMA, METRIC_SCHEMAS, ML_DATASET_SCHEMA, TRIP_COLUMNS
from railyard.sources.files import read_csv, write_csv
from railyard.sources.tables import read_feed, read_night, read_table
from railyard.sources.warehouse import append_quality_runs, current_snapshot, read_quality_log, read_warehouse

# Foreign termini of the timetable feed in the bundled tables, by exact name.
TABLE_TERMINI = {
    "Aldenbrück Hbf": "DE", "Kessling Hbf": "DE", "Vilanova de Serra": "ES",
    "Porta Nuova di Valbrenta": "IT", "Lauzerne Gare": "CH", "Zürchberg HB": "CH",
    "Esch-Moselle": "LU", "Brugelles Centraal": "BE",
}

# Run time stamped on warehouse loads started from the catalog.
RUN_TIME = datetime(2027, 1, 10, 0, 0, 0)

_warehouses: dict[tuple[str, str], str] = {}


# ---------------------------------------------------------------- timetable feed

def _feed(spark, data_dir):
    return read_feed(spark, data_dir)


def _rail(spark, data_dir):
    f = _feed(spark, data_dir)
    return gtfs.rail_trips(f["feed_trips"], f["feed_routes"], f["feed_agency"])


def _calls(spark, data_dir):
    f = _feed(spark, data_dir)
    return gtfs.stop_calls(f["feed_stop_times"], _rail(spark, data_dir), f["feed_stops"])


def _endpoints(spark, data_dir):
    return gtfs.trip_endpoints(_calls(spark, data_dir))


def run_gtfs_rail_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rail(spark, data_dir)


def run_gtfs_stop_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return _calls(spark, data_dir)


def run_gtfs_trip_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return _endpoints(spark, data_dir)


def run_gtfs_service_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return gtfs.service_frequency(read_table(spark, data_dir, "feed_calendar_dates"))


def run_gtfs_trip_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _feed(spark, data_dir)
    s = gtfs.trip_schedule(_rail(spark, data_dir), _endpoints(spark, data_dir),
                           gtfs.service_frequency(f["feed_calendar_dates"]))
    return s.select("line_no", "trip_id", "service_id", "route_long_name", "origin_stop_name", "departure_time",
                    "destination_stop_name", "arrival_time", "arrival_hour", "frequency_per_week")


def run_trip_train_type(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = read_table(spark, data_dir, "feed_trips")
    return gtfs.with_train_type(trips, BRAND_TRAIN_TYPES).select("line_no", "trip_id", "brand", "train_type")


def run_trip_day_night(spark: SparkSession, data_dir: str) -> DataFrame:
    e = _endpoints(spark, data_dir)
    return e.select("trip_id", "arrival_hour", gtfs.day_night(F.col("arrival_hour")).alias("service_type"))


def run_trip_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    e = _endpoints(spark, data_dir)
    return e.select("trip_id", "origin_stop_name",
                    gtfs.country_of(F.col("origin_stop_name"), TABLE_TERMINI).alias("origin_country"),
                    "destination_stop_name",
                    gtfs.country_of(F.col("destination_stop_name"), TABLE_TERMINI).alias("destination_country"))


def run_trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    e = _endpoints(spark, data_dir)
    return e.select("trip_id", gtfs.distance_km(F.col("origin_lat"), F.col("origin_lon"), F.col("destination_lat"),
                                                F.col("destination_lon")).alias("distance_km"))


def run_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    e = _endpoints(spark, data_dir)
    return e.select("trip_id", gtfs.duration_h(F.col("departure_time"), F.col("arrival_time")).alias("duration_h"))


def run_gtfs_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return gtfs.gtfs_trips(_feed(spark, data_dir), termini=TABLE_TERMINI)


def run_trip_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_gtfs_trips(spark, data_dir).select("line_no", "train_type", "distance_km", "emission_gco2e_pkm",
                                                  "total_emission_gco2e")


def run_cross_border_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.cross_border_routes(run_gtfs_trips(spark, data_dir))


# ---------------------------------------------------------------- night trains

def run_night_active_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    n = read_night(spark, data_dir)
    return night.active_trips(n["night_trips"], n["night_stops"])


def run_night_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    n = read_night(spark, data_dir)
    return night.operator_names(n["night_trips"], n["night_agencies"])


def run_night_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return night.schedule(read_table(spark, data_dir, "night_trips"))


def run_night_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return night.frequency(read_table(spark, data_dir, "night_trips"))


def run_night_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return night.night_trips(read_night(spark, data_dir))


def run_union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh_jobs.extract_sources(spark, data_dir, termini=TABLE_TERMINI)


def run_extract_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.extract_value_counts(run_union_sources(spark, data_dir))


# ---------------------------------------------------------------- cleaning

def _raw(spark, data_dir):
    return read_table(spark, data_dir, "raw_services")


def run_trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.trim_text(_raw(spark, data_dir))


def run_dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.keep_first(cleaning.trim_text(_raw(spark, data_dir)))


def run_normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    d = cleaning.normalize_categories(run_dedup_keep_first(spark, data_dir))
    return d.select("source_file", "line_no", "trip_id", "service_type", "origin_country", "destination_country",
                    "traction")


def run_normalize_clock_times(spark: SparkSession, data_dir: str) -> DataFrame:
    d = cleaning.normalize_clock_times(cleaning.trim_text(_raw(spark, data_dir), ("departure_time", "arrival_time")))
    return d.select("source_file", "line_no", "departure_time", "arrival_time")


def run_coerce_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ("distance_km", "duration_h", "emission_gco2e_pkm", "total_emission_gco2e", "frequency_per_week")
    d = cleaning.coerce_numerics(cleaning.trim_text(_raw(spark, data_dir), cols))
    return d.select("source_file", "line_no", *cols)


def run_missing_value_count(spark: SparkSession, data_dir: str) -> DataFrame:
    n = cleaning.deduplicated(_raw(spark, data_dir))
    return n.agg(F.coalesce(F.sum(cleaning.missing_cells()), F.lit(0)).cast("bigint").alias("nb_valeurs_manquantes"))


def run_drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_incomplete(cleaning.deduplicated(_raw(spark, data_dir))).select(
        "source_file", "line_no", "trip_id")


def run_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_trips(_raw(spark, data_dir)).report


def run_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_trips(_raw(spark, data_dir)).trips


def run_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips written as CSV to a new folder and read back with their schema."""
    path = new_work_dir(spark, "clean_trips_csv")
    write_csv(run_clean_trips(spark, data_dir), path, mode="errorifexists")
    return read_csv(spark, path, CLEAN_TRIP_SCHEMA)


# ---------------------------------------------------------------- star schema

def _clean(spark, data_dir):
    return cut_lineage(run_clean_trips(spark, data_dir))


def _star(spark, data_dir):
    return build_star(_clean(spark, data_dir), RUN_TIME.date())


def run_dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_country(_clean(spark, data_dir))


def run_dim_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_operator(_clean(spark, data_dir))


def run_dim_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_station(_clean(spark, data_dir))


def run_dim_line(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = _clean(spark, data_dir)
    return star.dim_line(trips, star.dim_operator(trips))


def run_dim_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_source(_clean(spark, data_dir), RUN_TIME.date())


def run_fact_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir).desserte


def run_row_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cons.row_constraint_violations(_star(spark, data_dir))


def run_key_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cons.key_constraint_violations(_star(spark, data_dir))


def run_warehouse_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    return cons.conform_fact(_star(spark, data_dir).desserte)


# ---------------------------------------------------------------- warehouse

def load_exports(spark: SparkSession, data_dir: str) -> wh_jobs.LoadResult:
    """Run ``export_load`` on the folder's flat exports into a new warehouse."""
    root = new_work_dir(spark, "warehouse")
    result = wh_jobs.export_load(spark, _raw(spark, data_dir), root, RUN_TIME)
    _warehouses[(spark.sparkContext.applicationId, data_dir)] = root
    return result


def warehouse_root(spark: SparkSession, data_dir: str) -> str:
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _warehouses:
        load_exports(spark, data_dir)
    return _warehouses[key]


def warehouse(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_warehouse(spark, warehouse_root(spark, data_dir))


def run_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_exports(spark, data_dir).facts


def _etl(spark, data_dir) -> wh_jobs.LoadResult:
    return wh_jobs.warehouse_etl(spark, data_dir, new_work_dir(spark, "warehouse_etl"), RUN_TIME, termini=TABLE_TERMINI)


def run_warehouse_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    return _etl(spark, data_dir).facts


def run_corridor_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between countries, from the services as loaded, before they are rounded to
    their stored types."""
    load = _etl(spark, data_dir)
    return kpis.corridor_balance({"gare": spark.read.parquet(f"{load.snapshot}/gare"), "desserte": load.facts})


def run_trip_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.trip_lineage(spark, data_dir, new_work_dir(spark, "trip_lineage"), RUN_TIME, termini=TABLE_TERMINI)


def run_warehouse_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations with coordinates and operators with home countries, as a new snapshot of
    the warehouse holds them."""
    root = new_work_dir(spark, "warehouse_enrich")
    wh_jobs.warehouse_etl(spark, data_dir, root, RUN_TIME, termini=TABLE_TERMINI)
    tables = enrichment.enrich_warehouse(spark, root, run_station_coordinates(spark, data_dir), read_table(spark, data_dir, "night_agencies"), RUN_TIME)
    return enrichment.reference_rows(tables)


def run_export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of all exports up to each file, from what every file left behind."""
    store = new_work_dir(spark, "export_profiles")
    profiles.create_store(spark, store)
    profiles.add_exports(spark, store, _raw(spark, data_dir))
    return profiles.running_profile(spark.read.parquet(store))


def run_duplicate_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains sold by several operators, among our own exports and then those of partners."""
    root, order = new_work_dir(spark, "duplicate_services"), ("source_rank", *cleaning.EXPORT_ORDER)
    ours, theirs = (df.withColumn("source_rank", F.lit(i)) for i, df in enumerate((_raw(spark, data_dir), read_table(spark, data_dir, "partner_services"))))
    wh_jobs.load_trips(spark, ours.unionByName(theirs), root, RUN_TIME, order)
    return queries.duplicate_services(read_warehouse(spark, root))


# What a refused trip gets where it has no value.
REPAIRS = {"source_dataset": "unlabelled export"}


def run_quarantine_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flat exports, then the refused trips that pass once repaired."""
    root = new_work_dir(spark, "quarantine_reload")
    wh_jobs.export_load(spark, _raw(spark, data_dir), root, RUN_TIME)
    return quarantine.reload_quarantine(spark, root, REPAIRS, RUN_TIME)


def run_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flat exports one file after another into an empty warehouse."""
    root, raw = new_work_dir(spark, "incremental_load"), _raw(spark, data_dir)
    for row in raw.select("source_file").distinct().orderBy("source_file").collect():  # one row per file
        increments.load_new_exports(spark, root, raw.where(F.col("source_file") == row["source_file"]), RUN_TIME)
    return increments.services_by_export(spark, root)


def run_operator_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The home country of each operator that the whole warehouse job writes."""
    operators = spark.read.parquet(f"{_etl(spark, data_dir).snapshot}/operateur")
    return reference.operator_country(operators, read_table(spark, data_dir, "night_agencies"))


def run_station_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reference.station_coordinates(read_table(spark, data_dir, "feed_stops"), read_table(spark, data_dir, "night_stops"), TABLE_TERMINI)


def run_distance_by_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return gtfs.distance_by_stops(run_gtfs_trips(spark, data_dir), _calls(spark, data_dir))


def run_station_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return gtfs.station_traffic(_rail(spark, data_dir), _calls(spark, data_dir), read_table(spark, data_dir, "feed_calendar_dates"))


def run_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a warehouse from the exports; returns the row count of every table of
    the current snapshot."""
    root = new_work_dir(spark, "warehouse_refresh")
    wh_jobs.refresh_warehouse(spark, _raw(spark, data_dir), root, RUN_TIME)
    out = None
    for name, df in read_warehouse(spark, root).items():
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = c if out is None else out.unionByName(c)
    return out


def build_quality_log(spark: SparkSession, data_dir: str) -> str:
    """A new quality log with one run per export file, in file-name order, each
    dated by the yyyyMMdd in its name."""
    root = new_work_dir(spark, "quality_log")
    reports = cleaning.per_file_quality_reports(_raw(spark, data_dir)).withColumn(
        "run_time", F.to_timestamp(F.regexp_extract("source_file", r"([0-9]{8})\.csv$", 1), "yyyyMMdd"))
    append_quality_runs(spark, root, reports, "run_time", ["source_file"])
    return root


def run_quality_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_quality_log(spark, build_quality_log(spark, data_dir))


def _log(spark, data_dir):
    return read_quality_log(spark, build_quality_log(spark, data_dir))


def run_latest_quality_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return queries.latest_quality_runs(_log(spark, data_dir))


def run_latest_run_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.latest_run_kpis(_log(spark, data_dir))


def run_retention_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.retention_trend(_log(spark, data_dir))


def run_service_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return queries.service_view(warehouse(spark, data_dir))


# Search parameters of the catalog entries: all left unset, which means no filter.
DEFAULT_SEARCH: dict = {}


def run_search_services(spark: SparkSession, data_dir: str) -> DataFrame:
    return queries.search_services(warehouse(spark, data_dir), **DEFAULT_SEARCH)


def run_count_services(spark: SparkSession, data_dir: str) -> DataFrame:
    return queries.count_services(warehouse(spark, data_dir), **DEFAULT_SEARCH)


def run_page_services(spark: SparkSession, data_dir: str) -> DataFrame:
    return queries.page_services(warehouse(spark, data_dir), limit=50, offset=0, **DEFAULT_SEARCH)


def run_service_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir)
    first = wh["desserte"].agg(F.min("trip_id")).first()[0]
    return queries.service_by_id(wh, first or "")


def run_list_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return queries.list_countries(warehouse(spark, data_dir))


def run_list_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    return queries.list_operators(warehouse(spark, data_dir))


def run_list_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return queries.list_stations(warehouse(spark, data_dir))


def run_list_train_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return queries.list_train_types(warehouse(spark, data_dir))


def run_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return queries.station_names(warehouse(spark, data_dir))


def run_services_by_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    return queries.services_by_operator(warehouse(spark, data_dir))


def run_services_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return queries.services_by_country(warehouse(spark, data_dir))


def run_day_night_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.day_night_split(warehouse(spark, data_dir))


def run_top_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.top_operators(warehouse(spark, data_dir), 15)


def run_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.top_countries(warehouse(spark, data_dir), 15)


def run_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.coverage_summary(warehouse(spark, data_dir))


# ---------------------------------------------------------------- service metrics

def _deltas(spark, data_dir):
    return metrics.counter_increase(read_table(spark, data_dir, "metric_samples"))


def run_request_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.request_counters(read_table(spark, data_dir, "api_requests"))


def run_counter_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    return _deltas(spark, data_dir)


def run_service_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.service_availability(read_table(spark, data_dir, "metric_samples"))


def run_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.request_rate(_deltas(spark, data_dir))


def run_error_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.error_ratio(_deltas(spark, data_dir))


def run_latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.latency_p95(_deltas(spark, data_dir))


def run_status_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.status_volume(_deltas(spark, data_dir))


# ---------------------------------------------------------------- model dataset and models

def _ml_dataset(spark, data_dir):
    return ml_data.ml_dataset(warehouse(spark, data_dir))


def _split(spark, data_dir):
    return ml_data.train_val_test_split(_ml_dataset(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)


def run_ml_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ml_dataset(spark, data_dir)


def run_ml_dataset_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model dataset written as CSV with a header and read back with its schema."""
    path = new_work_dir(spark, "ml_dataset_csv")
    write_csv(_ml_dataset(spark, data_dir), path)
    return read_csv(spark, path, ML_DATASET_SCHEMA)


def run_mean_frequency_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml_data.mean_frequency_by_type(_ml_dataset(spark, data_dir))


def run_feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml_data.feature_histograms(_ml_dataset(spark, data_dir))


def run_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml_data.dataset_profile(_ml_dataset(spark, data_dir))


def run_dataset_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml_data.dataset_profile_approx(_ml_dataset(spark, data_dir))


def run_train_val_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(spark, data_dir).select("trip_id", "bucket", "split")


def run_standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml_data.standardize_features(_split(spark, data_dir))


def run_one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml_data.one_hot_features(_split(spark, data_dir))


_fitted: dict[tuple[str, str], dict] = {}
_trained: dict[tuple[str, str], dict] = {}


def fitted(spark: SparkSession, data_dir: str, *names: str) -> tuple[DataFrame, dict]:
    """The split dataset and the search results of the named candidates (default: all).
    Each candidate is trained when it is first asked for in a session."""
    key = (spark.sparkContext.applicationId, data_dir)
    done = _fitted.setdefault(key, {})
    if "split" not in done:
        done["split"], done["results"] = _split(spark, data_dir), {}
    missing = [n for n in names or models.candidates() if n not in done["results"]]
    if missing:
        done["results"].update(models.train_candidates(done["split"], missing))
    return done["split"], done["results"]


def train_and_store(spark: SparkSession, data_dir: str) -> dict:
    """Search, compare and store the winner once per session and data folder."""
    key = (spark.sparkContext.applicationId, data_dir)
    if key in _trained:
        return _trained[key]
    split, results = fitted(spark, data_dir)
    results = {n: results[n] for n in models.candidates()}
    board = models.leaderboard_rows(spark, results, split).persist()
    root = new_work_dir(spark, "models")
    write_csv(board, f"{root}/leaderboard")
    winner = board.where(F.col("rank") == 1).first()
    meta = {"modele": winner["modele"], "features": list(models.FEATURES), "target": ml_data.TARGET,
            "mae_val": winner["mae_val"], "mae_test": winner["mae_test"], "rmse_test": winner["rmse_test"],
            "r2_test": winner["r2_test"], "best_params": winner["best_params"]}
    models.save_model(results[winner["modele"]]["model"], f"{root}/best", meta)
    _trained[key] = {"results": results, "board": board, "store": f"{root}/best", "split": split}
    return _trained[key]


def run_fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    _, results = fitted(spark, data_dir, "ridge")
    return models.ridge_coefficient_rows(spark, results["ridge"]["models"], (0.1, 1.0, 10.0))


def run_fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    split, results = fitted(spark, data_dir, "random_forest")
    return models.setting_scores(spark, results["random_forest"]["models"], (12, None), split)


def run_fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    split, results = fitted(spark, data_dir, "boosted_trees")
    return models.setting_scores(spark, results["boosted_trees"]["models"], (4, 6), split)


def run_fit_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    split, results = fitted(spark, data_dir, "mlp")
    m = results["mlp"]["model"]
    return spark.createDataFrame([(int(m.stages[-1].epochs_run), *models.split_maes(m, split))],
                                 "epochs int, mae_train double, mae_val double")


def run_grid_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    t = train_and_store(spark, data_dir)
    rows = []
    for name, r in t["results"].items():
        for i, (p, s) in enumerate(zip(r["params"], r["cv_mae"])):
            rows.append((name, p, float(s), i == r["best"]))
    return spark.createDataFrame(rows, "modele string, params string, cv_mae double, chosen boolean")


def run_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_and_store(spark, data_dir)["board"].select(
        "modele", "best_params", "mae_val", "mae_test", "rmse_test", "r2_test", "fit_seconds", "rank")


def run_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    board = models.rank_models(train_and_store(spark, data_dir)["board"].drop("rank"), "test")
    return board.select("modele", "mae_val", "mae_test", "rank", (F.col("rank") == 1).alias("selected"))


def run_model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    _, meta = models.load_model(train_and_store(spark, data_dir)["store"])
    return spark.createDataFrame([(meta["modele"], meta["features"], meta["target"], meta["mae_val"],
                                   meta["mae_test"], meta["rmse_test"], meta["r2_test"])],
                                 "modele string, features array<string>, target string, mae_val double, "
                                 "mae_test double, rmse_test double, r2_test double")


def run_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.feature_importance(train_and_store(spark, data_dir)["results"]["random_forest"]["model"])


def run_frequency_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = models.load_model(train_and_store(spark, data_dir)["store"])
    return models.score(model, _ml_dataset(spark, data_dir)).select("trip_id", "prediction")


def run_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = train_and_store(spark, data_dir)
    model, _ = models.load_model(t["store"])
    scored = models.score(model, t["split"]).withColumn("prediction", F.col("raw_prediction"))
    return models.regression_metrics(scored)


def run_model_error_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the stored model on unseen services, by operator, country and kind of train."""
    t = train_and_store(spark, data_dir)
    model, _ = models.load_model(t["store"])
    rows = lambda part: t["split"].where(F.col("split") == part)
    return models.error_by_group(models.score(model, rows("test")), rows("train"))


def run_frequency_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of unseen services, from a classifier that is stored and loaded again."""
    split, store = _split(spark, data_dir), new_work_dir(spark, "frequency_classes")
    models.save_model(classes.fit_classes(split), store, {"classes": classes.CLASSES, "bounds": classes.BOUNDS})
    return classes.predict_classes(models.load_model(store)[0], split.where(F.col("split") == "test"))


def run_predict_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model dataset exported as files, read back as a stream and scored."""
    t = train_and_store(spark, data_dir)
    work = new_work_dir(spark, "scoring_stream")
    _ml_dataset(spark, data_dir).write.parquet(f"{work}/input")
    return scoring_stream.score_files(spark, t["store"], f"{work}/input", ML_DATASET_SCHEMA, f"{work}/output",
                                      f"{work}/checkpoint")


def run_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the last warehouse load refused, counted by table and broken rule."""
    snap = current_snapshot(spark, warehouse_root(spark, data_dir))
    refused = spark.read.parquet(f"{snap}/_{wh_jobs.QUARANTINE}")
    return (refused.select("table_name", F.explode("rules").alias("rule"))
            .groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col("rows").desc(), "table_name", "rule"))


def run_quarantined_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that the export load refused, with all columns and the rules they break."""
    snap = current_snapshot(spark, warehouse_root(spark, data_dir))
    return spark.read.parquet(f"{snap}/_{wh_jobs.REFUSED_TRIPS}")


def run_outage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.outage_report(read_table(spark, data_dir, "api_requests"), read_table(spark, data_dir, "metric_samples"))


def run_request_dashboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's latency and status panels, streamed from the request log."""
    work = new_work_dir(spark, "dashboard")
    log = f"{data_dir}/api_requests.parquet*"  # a pattern, as a stream takes a single file in no other way
    return dashboard.run_dashboard(spark, log, METRIC_SCHEMAS["api_requests"], f"{work}/panels", f"{work}/checkpoint")
