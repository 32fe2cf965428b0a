"""Declared schemas of the raw inputs and the flat trip layout."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, ShortType,
                               StringType, StructField, StructType, TimestampType)


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, I, L, D = StringType(), IntegerType(), LongType(), DoubleType()

FEED_SCHEMAS = {
    "feed_agency": _schema(("agency_id", S), ("agency_name", S), ("agency_url", S), ("agency_timezone", S)),
    "feed_routes": _schema(("route_id", S), ("agency_id", S), ("route_short_name", S),
                           ("route_long_name", S), ("route_type", I)),
    "feed_stops": _schema(("stop_id", S), ("stop_name", S), ("stop_lat", D), ("stop_lon", D),
                          ("location_type", I), ("platform_code", S)),
    "feed_trips": _schema(("trip_id", S), ("route_id", S), ("service_id", S), ("trip_headsign", S),
                          ("direction_id", I), ("line_no", L)),
    "feed_stop_times": _schema(("trip_id", S), ("arrival_time", S), ("departure_time", S), ("stop_id", S),
                               ("stop_sequence", I), ("pickup_type", I), ("drop_off_type", I),
                               ("shape_dist_traveled", D)),
    "feed_calendar_dates": _schema(("service_id", S), ("date", S), ("exception_type", I)),
}

NIGHT_SCHEMAS = {
    "night_agencies": _schema(("agency_key", S), ("agency_name", S), ("agency_url", S), ("agency_lang", S),
                              ("agency_state", S)),
    "night_stops": _schema(("stop_key", S), ("stop_lat", S), ("stop_lon", S), ("stop_country", S),
                           ("stop_timezone", S)),
    "night_trips": _schema(("trip_key", S), ("record_pos", L), ("is_active", S), ("trip_origin", S),
                           ("trip_headsign", S), ("origin_departure_time", S), ("destination_arrival_time", S),
                           ("agency_id", S), ("service_id", S), ("trip_short_name", S)),
}

TRIP_COLUMNS = (
    "trip_id", "agency_name", "route_name", "train_type", "service_type", "origin_stop_name",
    "origin_country", "destination_stop_name", "destination_country", "departure_time", "arrival_time",
    "distance_km", "duration_h", "emission_gco2e_pkm", "total_emission_gco2e", "frequency_per_week",
    "source_dataset", "traction",
)
MEASURE_COLUMNS = ("distance_km", "duration_h", "emission_gco2e_pkm", "total_emission_gco2e",
                   "frequency_per_week")
TEXT_TRIP_COLUMNS = tuple(c for c in TRIP_COLUMNS if c not in MEASURE_COLUMNS)

# The flat layout with measures as numbers.
FLAT_TRIP_SCHEMA = _schema(*[(c, D if c in MEASURE_COLUMNS else S) for c in TRIP_COLUMNS])

# Flat exports as text, with the file and line each row came from.
RAW_EXPORT_SCHEMA = _schema(("source_file", S), ("line_no", L), *[(c, S) for c in TRIP_COLUMNS])

# Cleaned trips, as written by the CSV export and read back.
CLEAN_TRIP_SCHEMA = _schema(("source_file", S), ("line_no", L),
                            *[(c, D if c in MEASURE_COLUMNS else S) for c in TRIP_COLUMNS])

METRIC_SCHEMAS = {
    "api_requests": _schema(("request_id", L), ("ts", TimestampType()), ("ingested_at", TimestampType()),
                            ("instance", S), ("method", S), ("handler", S), ("status", S), ("duration_s", D)),
    "metric_samples": _schema(("ts", TimestampType()), ("metric", S), ("job", S), ("instance", S),
                              ("handler", S), ("status", S), ("le", D), ("value", D)),
}

RAW_SCHEMAS = {**FEED_SCHEMAS, **NIGHT_SCHEMAS, **METRIC_SCHEMAS, "raw_services": RAW_EXPORT_SCHEMA,
               "partner_services": RAW_EXPORT_SCHEMA}

# The model dataset read from the warehouse.
ML_DATASET_SCHEMA = StructType([
    StructField("trip_id", S), StructField("service_type", S), StructField("distance_km", D),
    StructField("duree_h", D), StructField("traction", S), StructField("type_train", S),
    StructField("nom_operateur", S), StructField("pays_origine", S), StructField("pays_destination", S),
    StructField("trajet_domestique", BooleanType()), StructField("frequence_semaine", ShortType()),
])
