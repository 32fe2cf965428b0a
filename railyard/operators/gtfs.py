"""Timetable feed to flat origin-destination trips.

Each function takes and returns DataFrames.  Only calls of rail trips reach the
endpoint aggregation, which shuffles once by ``trip_id``; the frequency aggregation
shuffles the calendar once by ``service_id``.  Small tables (routes, agencies, stops)
are joined by equality and left to the planner, which broadcasts them when their
measured size is under the broadcast threshold and otherwise splits skewed keys
(the hub stop holds a large share of calls) with adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.clock import leading_hour, service_minutes
from railyard.functions.geo import haversine_km
from railyard.functions.lookups import (BRAND_TRAIN_TYPES, DEFAULT_COUNTRY, EMISSION_FACTORS,
                                        GTFS_OPERATOR, GTFS_SOURCE_LABEL, lookup)
from railyard.functions.text import strip_blanks
from railyard.functions.trips import brand_code, emission_factor, train_type_of

RAIL_ROUTE_TYPE = 2
ADDED_SERVICE = 1
# Trips whose calls a task counts at once.
TRIPS_PER_TASK = 40_000


def rail_trips(trips: DataFrame, routes: DataFrame, agency: DataFrame,
               operator: str = GTFS_OPERATOR) -> DataFrame:
    """Trips on rail routes whose route and agency exist; the operator name is
    replaced by one consolidated name."""
    rail_routes = routes.where(F.col("route_type") == RAIL_ROUTE_TYPE).select(
        "route_id", "agency_id", "route_long_name")
    return (trips.join(rail_routes, "route_id", "inner")
            .join(agency.select("agency_id"), "agency_id", "left_semi")
            .select("line_no", "trip_id", "route_id", "service_id", "route_long_name",
                    F.lit(operator).alias("agency_name")))


def stop_calls(stop_times: DataFrame, rail: DataFrame, stops: DataFrame) -> DataFrame:
    """Stop times of rail trips with stop name and coordinates.  A semi join keeps a
    trip listed twice from doubling its calls; calls at unknown stops vanish."""
    calls = stop_times.join(rail.select("trip_id"), "trip_id", "left_semi")
    return calls.join(stops.select("stop_id", "stop_name", "stop_lat", "stop_lon"), "stop_id", "inner").select(
        "trip_id", "stop_sequence", "stop_id", "stop_name", "stop_lat", "stop_lon",
        "arrival_time", "departure_time")


def _first(c: str, order: str = "stop_sequence"):
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order)))


def _last(c: str, order: str = "stop_sequence"):
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order)))


def trip_endpoints(calls: DataFrame) -> DataFrame:
    """First and last call of each trip in stop order, each column taking its first
    (or last) non-NULL value.  Trips whose end names are equal are dropped."""
    ends = calls.groupBy("trip_id").agg(
        _first("stop_name").alias("origin_stop_name"),
        _first("stop_lat").alias("origin_lat"),
        _first("stop_lon").alias("origin_lon"),
        _first("departure_time").alias("departure_time"),
        _last("stop_name").alias("destination_stop_name"),
        _last("stop_lat").alias("destination_lat"),
        _last("stop_lon").alias("destination_lon"),
        _last("arrival_time").alias("arrival_time"),
    )
    return (ends.where(F.col("origin_stop_name") != F.col("destination_stop_name"))
            .withColumn("arrival_hour", leading_hour(F.col("arrival_time")).try_cast("int"))
            .select("trip_id", "origin_stop_name", "origin_lat", "origin_lon", "departure_time",
                    "destination_stop_name", "destination_lat", "destination_lon", "arrival_time",
                    "arrival_hour"))


def service_frequency(calendar_dates: DataFrame) -> DataFrame:
    """Weekly frequency per service from its added dates:
    min(7, round_half_even(n / max(1, span_days / 7))), where span has no + 1."""
    added = (calendar_dates
             .where((F.col("exception_type") == ADDED_SERVICE) & F.col("date").rlike(r"^[0-9]{8}$"))
             .select("service_id", F.try_to_date(F.col("date"), "yyyyMMdd").alias("d"))
             .where(F.col("d").isNotNull()))
    agg = added.groupBy("service_id").agg(F.count("*").alias("n"), F.min("d").alias("first"),
                                          F.max("d").alias("last"))
    weeks = F.greatest(F.lit(1.0), F.datediff("last", "first") / 7.0)
    return agg.select("service_id",
                      F.least(F.lit(7), F.bround(F.col("n") / weeks, 0).cast("bigint")).alias("frequency_per_week"))


def trip_schedule(rail: DataFrame, endpoints: DataFrame, frequency: DataFrame) -> DataFrame:
    """Rail trips with endpoints (inner) and frequency (left, default 1)."""
    return (rail.join(endpoints, "trip_id", "inner")
            .join(frequency, "service_id", "left")
            .select("line_no", "trip_id", "service_id", "route_long_name", "origin_stop_name",
                    "origin_lat", "origin_lon", "departure_time", "destination_stop_name",
                    "destination_lat", "destination_lon", "arrival_time", "arrival_hour",
                    F.coalesce(F.col("frequency_per_week").cast("double"), F.lit(1.0)).alias("frequency_per_week")))


def with_train_type(df: DataFrame, brand_types: dict = BRAND_TRAIN_TYPES) -> DataFrame:
    brand = brand_code(F.col("trip_id"))
    return df.withColumn("brand", brand).withColumn("train_type", train_type_of(F.col("brand"), brand_types))


def day_night(arrival_hour) -> "F.Column":
    return F.when(arrival_hour >= 24, F.lit("Nuit")).when(arrival_hour < 24, F.lit("Jour"))


def country_of(name, termini: dict, default: str = DEFAULT_COUNTRY):
    """Country of a station by its exact name; those not in ``termini`` are in the default one."""
    return F.coalesce(lookup(termini, name), F.lit(default))


def distance_km(lat1, lon1, lat2, lon2):
    return F.bround(haversine_km(lat1, lon1, lat2, lon2), 1)


def duration_h(departure, arrival):
    return F.bround(F.try_subtract(service_minutes(arrival), service_minutes(departure)) / 60.0, 2)


def emissions(train_type, distance, factors: dict = EMISSION_FACTORS):
    factor = emission_factor(train_type, factors)
    return factor, F.bround(distance * factor, 2)


def flat_trips(schedule: DataFrame, termini: dict, brand_types: dict = BRAND_TRAIN_TYPES,
               default_country: str = DEFAULT_COUNTRY,
               factors: dict = EMISSION_FACTORS, operator: str = GTFS_OPERATOR,
               source_label: str = GTFS_SOURCE_LABEL, keep: tuple[str, ...] = ()) -> DataFrame:
    """The flat 18-column trip layout from scheduled rail trips, after the columns ``keep``.
    The default country and the operator may be columns, as for trips of several feeds."""
    df = with_train_type(schedule, brand_types)
    dist = distance_km(F.col("origin_lat"), F.col("origin_lon"), F.col("destination_lat"), F.col("destination_lon"))
    df = df.withColumn("distance_km", dist)
    factor, total = emissions(F.col("train_type"), F.col("distance_km"), factors)
    return df.select(
        *keep, "line_no", "trip_id",
        F.lit(operator).alias("agency_name"),
        F.col("route_long_name").alias("route_name"),
        "train_type",
        day_night(F.col("arrival_hour")).alias("service_type"),
        "origin_stop_name",
        country_of(F.col("origin_stop_name"), termini, default_country).alias("origin_country"),
        "destination_stop_name",
        country_of(F.col("destination_stop_name"), termini, default_country).alias("destination_country"),
        F.substring("departure_time", 1, 5).alias("departure_time"),
        F.substring("arrival_time", 1, 5).alias("arrival_time"),
        "distance_km",
        duration_h(F.col("departure_time"), F.col("arrival_time")).alias("duration_h"),
        factor.alias("emission_gco2e_pkm"),
        total.alias("total_emission_gco2e"),
        "frequency_per_week",
        F.lit(source_label).alias("source_dataset"),
        F.lit(None).cast("string").alias("traction"),
    )


def gtfs_trips(feed: dict, termini: dict, brand_types: dict = BRAND_TRAIN_TYPES,
               default_country: str = DEFAULT_COUNTRY, factors: dict = EMISSION_FACTORS,
               operator: str = GTFS_OPERATOR, source_label: str = GTFS_SOURCE_LABEL) -> DataFrame:
    """Whole timetable extract: rail trips, their calls, endpoints, frequency and
    enrichments, as flat trips carrying the feed's ``line_no``."""
    rail = rail_trips(feed["feed_trips"], feed["feed_routes"], feed["feed_agency"], operator)
    calls = stop_calls(feed["feed_stop_times"], rail, feed["feed_stops"])
    ends = trip_endpoints(calls)
    freq = service_frequency(feed["feed_calendar_dates"])
    return flat_trips(trip_schedule(rail, ends, freq), termini, brand_types, default_country,
                      factors, operator, source_label)


def distance_by_stops(trips: DataFrame, calls: DataFrame) -> DataFrame:
    """Length of each trip along the stations it calls at, beside the straight line between
    its ends, and the emission over that length.

    Calls without coordinates are skipped, and copies of a call count once.  A trip with
    fewer than two usable calls has no length."""
    place = calls.where(F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull()).groupBy("trip_id", "stop_sequence").agg(
        F.min(F.struct("stop_lat", "stop_lon")).alias("to"))
    before = F.lag("to").over(Window.partitionBy("trip_id").orderBy("stop_sequence"))
    leg = haversine_km(F.col("from.stop_lat"), F.col("from.stop_lon"), F.col("to.stop_lat"), F.col("to.stop_lon"))
    length = place.withColumn("from", before).groupBy("trip_id").agg(F.sum(F.when(F.col("from").isNotNull(), leg)).alias("parcours_km"))
    direct = trips.groupBy("trip_id").agg(F.max("distance_km").alias("direct_km"), F.max("emission_gco2e_pkm").alias("factor"))
    return direct.join(length, "trip_id", "left").select(
        "trip_id", "parcours_km", "direct_km", F.try_divide("parcours_km", "direct_km").alias("detour"),
        (F.col("parcours_km") * F.col("factor")).alias("emission_parcours_gco2e"))


def station_traffic(rail: DataFrame, calls: DataFrame, calendar_dates: DataFrame,
                    trips_per_task: int = TRIPS_PER_TASK) -> DataFrame:
    """Trains and calls at each station on each service day.

    Stops that share a trimmed name are one station.  Trips that run on the same days
    and call alike are counted once per service before days are attached, so the
    calendar never meets single calls.  Days stay lists until all rows of a station are
    in one task, so a task counts the days of its own stations only.
    """
    station = calls.select("trip_id", "stop_sequence", strip_blanks(F.col("stop_name")).alias("station"))
    tasks = -(-rail.count() // trips_per_task)
    if tasks > int(rail.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        station = station.repartition(tasks, "trip_id")
    days = (calendar_dates.where((F.col("exception_type") == ADDED_SERVICE) & F.col("date").rlike(r"^[0-9]{8}$"))
            .groupBy("service_id").agg(F.collect_set(F.try_to_date(F.col("date"), "yyyyMMdd")).alias("days")))
    per_trip = station.distinct().groupBy("trip_id", "station").agg(F.count(F.lit(1)).alias("calls"))
    services = rail.select("trip_id", "service_id").distinct()
    listed = services.groupBy("trip_id").agg(F.count(F.lit(1)).alias("n"), F.first("service_id").alias("service_id"))
    single = (per_trip.join(listed.where("n = 1"), "trip_id").groupBy("service_id", "station")
              .agg(F.count(F.lit(1)).alias("trains"), F.sum("calls").alias("calls")).join(days, "service_id"))
    # A trip listed under several services runs once on a day that several of them serve.
    several = (services.join(listed.where("n > 1").select("trip_id"), "trip_id", "left_semi").join(days, "service_id")
               .groupBy("trip_id").agg(F.array_distinct(F.flatten(F.collect_list("days"))).alias("days")).join(per_trip, "trip_id"))
    parts = single.select("days", "station", "trains", "calls").unionByName(
        several.select("days", "station", F.lit(1).cast("bigint").alias("trains"), "calls"))
    return (parts.repartition("station").select(F.explode("days").alias("service_date"), "station", "trains", "calls")
            .groupBy("service_date", "station").agg(F.sum("trains").alias("trains"), F.sum("calls").alias("calls")))
