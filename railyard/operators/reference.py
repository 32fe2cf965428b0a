"""Reference data the trips themselves lack: where stations lie and where operators
are at home."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.functions.lookups import DEFAULT_COUNTRY, GTFS_OPERATOR
from railyard.functions.text import strip_blanks
from railyard.operators.gtfs import country_of

# Plain decimal numbers: a sign, digits and a decimal point.
COORDINATE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _coordinate(text: F.Column, limit: int) -> F.Column:
    text = strip_blanks(text)
    number = F.when(text.rlike(COORDINATE), text.try_cast("double"))
    return F.when(F.abs(number) <= limit, number)


def station_coordinates(feed_stops: DataFrame, night_stops: DataFrame, termini: dict,
                        default_country: str = DEFAULT_COUNTRY) -> DataFrame:
    """One row per station name and country with its coordinates, or NULL in both.

    Both values come from the same stop: the first with usable coordinates, timetable
    stops before night stops, then by stop id.
    """
    number = lambda c, limit: F.when(F.abs(F.col(c)) <= limit, F.col(c))
    feed = feed_stops.select(F.lit(0).alias("source"), F.col("stop_id").alias("stop"), F.col("stop_name").alias("name"),
                             country_of(F.col("stop_name"), termini, default_country).alias("code_pays"),
                             number("stop_lat", 90).alias("lat"), number("stop_lon", 180).alias("lon"))
    night = night_stops.select(F.lit(1).alias("source"), F.col("stop_key").alias("stop"), F.col("stop_key").alias("name"),
                               F.upper(strip_blanks(F.col("stop_country"))).alias("code_pays"),
                               _coordinate(F.col("stop_lat"), 90).alias("lat"), _coordinate(F.col("stop_lon"), 180).alias("lon"))
    place = F.struct(F.bround("lat", 6).alias("lat"), F.bround("lon", 6).alias("lon"))
    usable = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    best = F.min_by(place, F.when(usable, F.struct("source", "stop")))
    return (feed.unionByName(night).where(F.col("code_pays").isNotNull())
            .groupBy(strip_blanks(F.col("name")).alias("nom_gare"), "code_pays").agg(best.alias("p"))
            .select("nom_gare", "code_pays", F.col("p.lat").alias("latitude"), F.col("p.lon").alias("longitude")))


def operator_country(operators: DataFrame, night_agencies: DataFrame, national: str = GTFS_OPERATOR,
                     national_country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Home country of each operator: that of the timetable's national operator, or the
    one state its agency records agree on.  It is never guessed from anything else."""
    state = F.upper(strip_blanks(F.col("agency_state")))
    states = (night_agencies.where(state.rlike("^[A-Z]{2}$")).groupBy(strip_blanks(F.col("agency_name")).alias("_name"))
              .agg(F.min(state).alias("_least"), F.max(state).alias("_most")))
    known = F.when(F.col("_least") == F.col("_most"), F.col("_least"))
    return operators.join(states, strip_blanks(F.col("nom_operateur")) == F.col("_name"), "left").select(
        "nom_operateur", F.when(F.col("nom_operateur") == national, national_country).otherwise(known).alias("code_pays"))
