"""Keyed night-train records to flat trips in the same layout as the timetable.

The stop and agency record sets are small fixed lists joined by exact key; the
trip records are filtered before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.functions.clock import service_minutes
from railyard.functions.geo import haversine_km
from railyard.functions.lookups import NIGHT_EMISSION_FACTOR, NIGHT_SOURCE_LABEL, NIGHT_TRAIN_TYPE
from railyard.functions.text import parse_decimal
from railyard.functions.trips import weekly_frequency_from_text

TRIP_ID_PREFIX = "BOT_"


def _filled(c):
    return c.isNotNull() & (c != "")


def _with_ends(trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Active trips ('Y' exactly) between known stop keys, with both ends' fields."""
    o = stops.select(F.col("stop_key").alias("trip_origin"), F.col("stop_country").alias("origin_country"),
                     F.col("stop_lat").alias("origin_lat"), F.col("stop_lon").alias("origin_lon"))
    d = stops.select(F.col("stop_key").alias("trip_headsign"),
                     F.col("stop_country").alias("destination_country"),
                     F.col("stop_lat").alias("destination_lat"), F.col("stop_lon").alias("destination_lon"))
    kept = trips.where((F.col("is_active") == "Y") & _filled(F.col("trip_origin")) & _filled(F.col("trip_headsign")))
    return kept.join(o, "trip_origin", "inner").join(d, "trip_headsign", "inner")


def _with_operator(trips: DataFrame, agencies: DataFrame) -> DataFrame:
    a = agencies.select("agency_key", F.col("agency_name").alias("_name"))
    name = F.when(F.col("agency_key").isNotNull(), F.col("_name")).otherwise(F.col("agency_id"))
    return (trips.join(a, F.col("agency_id") == F.col("agency_key"), "left")
            .withColumn("agency_name", name).drop("agency_key", "_name"))


def _with_schedule(trips: DataFrame) -> DataFrame:
    dep_raw, arr_raw = F.col("origin_departure_time"), F.col("destination_arrival_time")
    dep, arr = F.substring(dep_raw, 12, 5), F.substring(arr_raw, 12, 5)
    dm, am = service_minutes(dep), service_minutes(arr)
    hours = F.when(am <= dm, (am - dm) / 60.0 + 24.0).otherwise((am - dm) / 60.0)
    return (trips.where(_filled(dep_raw) & _filled(arr_raw) & (dep != "") & (arr != ""))
            .withColumns({"departure_time": dep, "arrival_time": arr, "duration_h": F.bround(hours, 2)}))


def active_trips(trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Active trips ('Y' exactly) whose two ends are known stop keys, with each
    end's country and coordinates as stored text."""
    return _with_ends(trips, stops).select(
        "trip_key", "record_pos", "trip_origin", "origin_country", "origin_lat", "origin_lon",
        "trip_headsign", "destination_country", "destination_lat", "destination_lon")


def operator_names(trips: DataFrame, agencies: DataFrame) -> DataFrame:
    """Agency name of each trip, or the raw agency id when no agency has that key."""
    return _with_operator(trips, agencies).select("trip_key", "agency_id", "agency_name")


def schedule(trips: DataFrame) -> DataFrame:
    """HH:MM cut from characters 12-16 of each ISO time (no zone conversion) and a
    duration that wraps past midnight, in (0, 24] hours."""
    return _with_schedule(trips).select("trip_key", "departure_time", "arrival_time", "duration_h")


def frequency(trips: DataFrame) -> DataFrame:
    return trips.select("trip_key", "service_id",
                        weekly_frequency_from_text(F.col("service_id")).alias("frequency_per_week"))


def night_trips(night: dict, factor: float = NIGHT_EMISSION_FACTOR, train_type: str = NIGHT_TRAIN_TYPE,
                source_label: str = NIGHT_SOURCE_LABEL) -> DataFrame:
    """Flat trips from the three record sets, carrying ``record_pos``.  The trips are
    read once and joined only to stops and agencies."""
    df = _with_operator(_with_ends(_with_schedule(night["night_trips"]), night["night_stops"]), night["night_agencies"])
    df = df.withColumn("frequency_per_week", weekly_frequency_from_text(F.col("service_id")))
    dist = F.bround(haversine_km(parse_decimal(F.col("origin_lat")), parse_decimal(F.col("origin_lon")),
                                 parse_decimal(F.col("destination_lat")), parse_decimal(F.col("destination_lon"))), 1)
    df = df.withColumn("distance_km", dist)
    return df.select(
        "record_pos",
        F.concat(F.lit(TRIP_ID_PREFIX), F.col("trip_key")).alias("trip_id"),
        "agency_name",
        F.concat_ws(" - ", F.col("trip_origin"), F.col("trip_headsign")).alias("route_name"),
        F.lit(train_type).alias("train_type"),
        F.lit("Nuit").alias("service_type"),
        F.col("trip_origin").alias("origin_stop_name"),
        "origin_country",
        F.col("trip_headsign").alias("destination_stop_name"),
        "destination_country",
        "departure_time", "arrival_time", "distance_km", "duration_h",
        F.lit(factor).alias("emission_gco2e_pkm"),
        F.bround(F.col("distance_km") * F.lit(factor), 2).alias("total_emission_gco2e"),
        "frequency_per_week",
        F.lit(source_label).alias("source_dataset"),
        F.lit(None).cast("string").alias("traction"),
    )
