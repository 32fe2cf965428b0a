"""A warehouse snapshot with the reference data that trips do not carry."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.functions.lookups import COUNTRY_NAMES
from railyard.operators.constraints import DECIMALS
from railyard.operators.reference import operator_country
from railyard.operators.star import named_countries
from railyard.sources.warehouse import read_warehouse, revise


def enriched_tables(wh: dict[str, DataFrame], coordinates: DataFrame, agencies: DataFrame, names: dict = COUNTRY_NAMES) -> dict[str, DataFrame]:
    """The tables of ``wh`` with the coordinates of its stations and the home countries of
    its operators.  Countries that only operators refer to are added; all other rows,
    and every id, stay."""
    place = {c: F.col(c).cast("decimal({},{})".format(*DECIMALS["gare"][c])).alias(c) for c in ("latitude", "longitude")}
    stations = wh["gare"].drop(*place).join(coordinates, ["nom_gare", "code_pays"], "left").select("id_gare", "nom_gare", "code_pays", *place.values())
    homes = operator_country(wh["operateur"], agencies).filter("code_pays is not null").dropDuplicates(["nom_operateur"])
    operators = wh["operateur"].drop("code_pays").join(homes, "nom_operateur", "left").select("id_operateur", "nom_operateur", "code_pays")
    missing = homes.select("code_pays").distinct().join(wh["pays"], "code_pays", "left_anti")
    return wh | {"gare": stations, "operateur": operators, "pays": wh["pays"].unionByName(named_countries(missing, names))}


def enrich_warehouse(spark: SparkSession, root: str, coordinates: DataFrame, agencies: DataFrame, run_time: datetime) -> dict[str, DataFrame]:
    """Write the current snapshot again with its reference data filled in, all six tables
    and the refused rows at once, and return the tables."""
    revise(spark, root, lambda wh, refused: (enriched_tables(wh, coordinates, agencies), refused, None), run_time)
    return read_warehouse(spark, root)


def reference_rows(wh: dict[str, DataFrame]) -> DataFrame:
    """Stations and operators with their reference data, in one table."""
    none = F.lit(None).cast("double")
    stations = wh["gare"].select(F.lit("gare").alias("table_name"), F.col("id_gare").alias("id"), F.col("nom_gare").alias("nom"), "code_pays",
                                 *[F.col(c).cast("double").alias(c) for c in ("latitude", "longitude")])
    return stations.unionByName(wh["operateur"].select(F.lit("operateur").alias("table_name"), F.col("id_operateur").alias("id"),
                                                       F.col("nom_operateur").alias("nom"), "code_pays", none.alias("latitude"), none.alias("longitude")))
