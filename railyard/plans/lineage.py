"""What became of every source trip: loaded, or the first stage that dropped it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.operators import clean as cleaning
from railyard.operators import gtfs, night
from railyard.plans.warehouse import LoadResult, load_trips, stack_sources
from railyard.session import cut_lineage
from railyard.sources.tables import read_feed, read_night

TIMETABLE, NIGHT = 0, 1  # as source_rank of the stacked trips


def _source_trips(feed: dict[str, DataFrame], records: dict[str, DataFrame]) -> DataFrame:
    """(source_rank, pos, trip_id, dropped) of every source row; ``dropped`` names why
    the row is no trip to extract, as far as the row and its lookups tell."""
    seen = F.lit(True)
    rail = gtfs.rail_trips(feed["feed_trips"], feed["feed_routes"], feed["feed_agency"]).select("line_no", seen.alias("rail")).distinct()
    timetable = feed["feed_trips"].join(rail, "line_no", "left").select(
        F.lit(TIMETABLE).alias("source_rank"), F.col("line_no").alias("pos"), "trip_id", F.when(F.col("rail").isNull(), "not_rail").alias("dropped"))
    trips = records["night_trips"]
    known = night.active_trips(trips, records["night_stops"]).select("trip_key", seen.alias("known")).distinct()
    timed = night.schedule(trips).select("trip_key", seen.alias("timed")).distinct()
    why = (F.when(~F.col("is_active").eqNullSafe("Y"), "inactive").when(F.col("known").isNull(), "unknown_end")
           .when(F.col("timed").isNull(), "no_times"))
    return timetable.unionByName(trips.join(known, "trip_key", "left").join(timed, "trip_key", "left").select(
        F.lit(NIGHT).alias("source_rank"), F.col("record_pos").alias("pos"),
        F.concat(F.lit(night.TRIP_ID_PREFIX), F.col("trip_key")).alias("trip_id"), why.alias("dropped")))


def trip_fates(sources: DataFrame, extracted: DataFrame, load: LoadResult) -> DataFrame:
    """(source, pos, trip_id, fate), one row per source row.

    The position of a row in its source is carried through all stages, so rows that
    share a trip id keep fates of their own."""
    place = ["source_rank", "pos"]
    loaded = load.facts.select("trip_id", F.lit(True).alias("loaded"))
    kept = load.first_copies.select(*place, "trip_id", cleaning.is_complete().alias("complete")).join(loaded, "trip_id", "left").select(
        *place, F.when(~F.col("complete"), "incomplete").when(F.col("loaded").isNull(), "refused").otherwise("loaded").alias("kept"))
    fates = extracted.select(*place).distinct().join(kept, place, "left").select(*place, F.coalesce("kept", F.lit("duplicate")).alias("later"))
    return sources.join(fates, place, "left").select(
        F.when(F.col("source_rank") == TIMETABLE, "timetable").otherwise("night").alias("source"), "pos", "trip_id",
        F.coalesce("dropped", "later", F.lit("no_endpoints")).alias("fate"))


def trip_lineage(spark: SparkSession, data_dir: str, warehouse_root: str, run_time: datetime, **params) -> DataFrame:
    """Run the whole warehouse job and account for every source trip in it."""
    feed, records = read_feed(spark, data_dir), read_night(spark, data_dir)
    extracted = cut_lineage(stack_sources(gtfs.gtfs_trips(feed, **params), night.night_trips(records)))
    load = load_trips(spark, extracted, warehouse_root, run_time, cleaning.STACK_ORDER)
    return trip_fates(_source_trips(feed, records), extracted, load)
