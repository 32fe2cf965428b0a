"""Cleaning of stacked flat trips and the run's quality report.

Steps run in a fixed order, and the order changes the answers: trim, keep the first
row of each trip id, normalise categories, clock times and measures, then drop rows
missing a required field.  Row order comes from explicit order columns, never from
the physical order of the data, so results do not depend on files or partitions.

Keep-first is a ``row_number() == 1`` filter over ``trip_id``; Spark plans it with a
partial per-partition group limit before the shuffle, so even one very hot trip id
(NULL ids form one group) reaches the exchange as one row per input partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from railyard.functions.clock import normalize_clock
from railyard.functions.lookups import TRACTIONS
from railyard.functions.text import as_measure, strip_blanks
from railyard.sources.schemas import MEASURE_COLUMNS, TRIP_COLUMNS

EXPORT_ORDER = ("source_file", "line_no")
STACK_ORDER = ("source_rank", "pos")

# Cells counted as missing for the quality report.
TRACKED_FIELDS = ("origin_stop_name", "destination_stop_name", "departure_time", "arrival_time",
                  "distance_km", "total_emission_gco2e")

# Fields a kept row must have.
REQUIRED_FIELDS = ("trip_id", "origin_stop_name", "origin_country", "destination_stop_name",
                   "destination_country", "departure_time", "arrival_time", "service_type")


def trim_text(df: DataFrame, columns=TRIP_COLUMNS) -> DataFrame:
    """Strip leading and trailing white space from every text column listed."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.withColumns({c: strip_blanks(F.col(c)) for c in columns
                           if c in types and isinstance(types[c], StringType)})


def keep_first(df: DataFrame, key: str = "trip_id", order=EXPORT_ORDER) -> DataFrame:
    """The first row of each key in ``order``; NULL keys form one group."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def normalize_categories(df: DataFrame) -> DataFrame:
    """Service type to Jour/Nuit (else NULL), countries upper-cased, traction
    lower-cased and kept only when allowed."""
    st = F.lower(F.col("service_type"))
    tr = F.lower(F.col("traction"))
    return df.withColumns({
        "service_type": F.when(st == "jour", F.lit("Jour")).when(st == "nuit", F.lit("Nuit")),
        "origin_country": F.upper(F.col("origin_country")),
        "destination_country": F.upper(F.col("destination_country")),
        "traction": F.when(tr.isin(*TRACTIONS), tr),
    })


def normalize_clock_times(df: DataFrame) -> DataFrame:
    return df.withColumns({c: normalize_clock(F.col(c)) for c in ("departure_time", "arrival_time")})


def coerce_numerics(df: DataFrame) -> DataFrame:
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.withColumns({c: as_measure(F.col(c), types[c]) for c in MEASURE_COLUMNS})


def missing_cells() -> Column:
    """Number of NULL tracked cells in a row."""
    return sum((F.col(c).isNull().cast("int") for c in TRACKED_FIELDS), F.lit(0))


def is_complete() -> Column:
    cond = F.lit(True)
    for c in REQUIRED_FIELDS:
        cond = cond & F.col(c).isNotNull()
    return cond


def deduplicated(raw: DataFrame, order=EXPORT_ORDER) -> DataFrame:
    """Trimmed, first-copy, normalised rows, before incomplete ones are dropped."""
    first = keep_first(trim_text(raw), "trip_id", order)
    return coerce_numerics(normalize_clock_times(normalize_categories(first)))


def drop_incomplete(df: DataFrame) -> DataFrame:
    return df.where(is_complete())


@dataclass
class CleanResult:
    trips: DataFrame
    report: DataFrame
    normalized: DataFrame


def quality_report(raw: DataFrame | int, normalized: DataFrame) -> DataFrame:
    """Rows read, kept, duplicates removed, missing cells and the share kept.

    One aggregate over a union of the raw rows (counted) and the normalised first
    copies, so the whole report is one job with no join.  ``raw`` may be the number of
    rows read, where a job has counted them on the way."""
    if isinstance(raw, int):
        counted, one = raw, normalized.sparkSession.range(1)
    else:
        counted, one = 1, raw
    read = one.select(F.lit(counted).alias("r"), F.lit(0).alias("d"), F.lit(0).alias("m"), F.lit(0).alias("k"))
    dedup = normalized.select(F.lit(0).alias("r"), F.lit(1).alias("d"), missing_cells().alias("m"),
                              is_complete().cast("int").alias("k"))
    agg = read.unionByName(dedup).agg(
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("nb_lignes_lues"),
        F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("nb_lignes_chargees"),
        F.coalesce(F.sum("d"), F.lit(0)).cast("bigint").alias("_dedup"),
        F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("nb_valeurs_manquantes"),
    )
    return agg.select(
        "nb_lignes_lues", "nb_lignes_chargees",
        (F.col("nb_lignes_lues") - F.col("_dedup")).alias("nb_doublons_supprimes"),
        "nb_valeurs_manquantes",
        F.bround(F.try_divide(F.col("nb_lignes_chargees") * 100.0, F.col("nb_lignes_lues")), 2)
        .alias("taux_completude_pct"),
    )


def clean_trips(raw: DataFrame, order=EXPORT_ORDER) -> CleanResult:
    """Clean stacked flat trips.  ``order`` names the columns giving row order."""
    normalized = deduplicated(raw, order)
    trips = drop_incomplete(normalized).select(*order, *TRIP_COLUMNS)
    return CleanResult(trips=trips, report=quality_report(raw, normalized), normalized=normalized)


def per_file_quality_reports(raw: DataFrame) -> DataFrame:
    """The quality report of each ``source_file`` taken alone, in one job: first
    copies are found per (file, trip id) and all counts are grouped by file."""
    w = Window.partitionBy("source_file", "trip_id").orderBy("line_no")
    trimmed = trim_text(raw)
    first = trimmed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    norm = coerce_numerics(normalize_clock_times(normalize_categories(first)))
    read = raw.select("source_file", F.lit(1).alias("r"), F.lit(0).alias("d"), F.lit(0).alias("m"),
                      F.lit(0).alias("k"))
    dedup = norm.select("source_file", F.lit(0).alias("r"), F.lit(1).alias("d"), missing_cells().alias("m"),
                        is_complete().cast("int").alias("k"))
    agg = read.unionByName(dedup).groupBy("source_file").agg(
        F.sum("r").cast("bigint").alias("nb_lignes_lues"),
        F.sum("k").cast("bigint").alias("nb_lignes_chargees"),
        F.sum("d").cast("bigint").alias("_dedup"),
        F.sum("m").cast("bigint").alias("nb_valeurs_manquantes"),
    )
    return agg.select(
        "source_file", "nb_lignes_lues", "nb_lignes_chargees",
        (F.col("nb_lignes_lues") - F.col("_dedup")).alias("nb_doublons_supprimes"),
        "nb_valeurs_manquantes",
        F.bround(F.try_divide(F.col("nb_lignes_chargees") * 100.0, F.col("nb_lignes_lues")), 2)
        .alias("taux_completude_pct"),
    )
