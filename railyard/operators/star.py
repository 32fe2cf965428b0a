"""Star schema from cleaned trips: five dimensions and the service fact.

Dimensions are small aggregates of the cleaned table: each distinct key keeps the
smallest row order in which it appears, and ids number keys by that first
appearance.  The fact resolves its keys with NULL-safe equality joins against the
dimensions; the planner broadcasts dimensions whose measured size allows it.
Lines are keyed by (route, operator), so no fact join is keyed by the operator
alone, whose share of rows can be most of the table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.functions.lookups import COUNTRY_NAMES, lookup
from railyard.operators.clean import EXPORT_ORDER
from railyard.operators.numbering import number_rows

STAR_TABLES = ("pays", "operateur", "gare", "ligne", "source_donnees", "desserte")


def _ord(order) -> F.Column:
    return F.struct(*[F.col(c) for c in order])


def dim_country(clean: DataFrame, names: dict = COUNTRY_NAMES) -> DataFrame:
    codes = clean.select(F.explode(F.array("origin_country", "destination_country")).alias("code_pays")).distinct()
    return named_countries(codes, names)


def named_countries(codes: DataFrame, names: dict = COUNTRY_NAMES) -> DataFrame:
    """Country codes with readable names; a code without one is its own name."""
    return codes.select("code_pays", F.coalesce(lookup(names, F.col("code_pays")), F.col("code_pays")).alias("nom_pays"))


def dim_operator(clean: DataFrame, order=EXPORT_ORDER) -> DataFrame:
    firsts = clean.groupBy("agency_name").agg(F.min(_ord(order)).alias("_first"))
    return number_rows(firsts, "_first", "id_operateur").select(
        "id_operateur", F.col("agency_name").alias("nom_operateur"))


def dim_station(clean: DataFrame, order=EXPORT_ORDER) -> DataFrame:
    ends = clean.select(F.inline(F.array(
        F.struct(F.lit(0).alias("side"), F.col("origin_stop_name").alias("nom_gare"),
                 F.col("origin_country").alias("code_pays"), _ord(order).alias("o")),
        F.struct(F.lit(1).alias("side"), F.col("destination_stop_name").alias("nom_gare"),
                 F.col("destination_country").alias("code_pays"), _ord(order).alias("o")),
    )))
    firsts = ends.groupBy("nom_gare", "code_pays").agg(F.min(F.struct("side", "o")).alias("_first"))
    return number_rows(firsts, "_first", "id_gare").select(
        "id_gare", "nom_gare", "code_pays",
        F.lit(None).cast("double").alias("latitude"), F.lit(None).cast("double").alias("longitude"))


def dim_line(clean: DataFrame, operators: DataFrame, order=EXPORT_ORDER) -> DataFrame:
    firsts = clean.groupBy("route_name", "agency_name").agg(
        F.min(_ord(order)).alias("_first"),
        F.min_by("train_type", _ord(order)).alias("type_train"))
    ops = operators.select(F.col("id_operateur"), F.col("nom_operateur"))
    joined = firsts.join(ops, firsts["agency_name"].eqNullSafe(ops["nom_operateur"]), "left")
    return number_rows(joined, "_first", "id_ligne").select(
        "id_ligne", F.col("route_name").alias("nom_ligne"), "type_train", "id_operateur")


def dim_source(clean: DataFrame, run_date: date, order=EXPORT_ORDER) -> DataFrame:
    firsts = clean.groupBy("source_dataset").agg(F.min(_ord(order)).alias("_first"))
    return number_rows(firsts, "_first", "id_source").select(
        "id_source", F.col("source_dataset").alias("nom_source"),
        F.lit(None).cast("string").alias("url_source"), F.lit(run_date).cast("date").alias("date_extraction"))


def fact_service(clean: DataFrame, operators: DataFrame, stations: DataFrame, lines: DataFrame,
                 sources: DataFrame) -> DataFrame:
    """Each cleaned trip with line, both stations and source as surrogate ids."""
    line_keys = lines.join(operators, "id_operateur", "left").select(
        F.col("id_ligne"), F.col("nom_ligne").alias("_ln"), F.col("nom_operateur").alias("_lo"))
    o = stations.select(F.col("id_gare").alias("id_gare_origine"), F.col("nom_gare").alias("_on"),
                        F.col("code_pays").alias("_oc"))
    d = stations.select(F.col("id_gare").alias("id_gare_destination"), F.col("nom_gare").alias("_dn"),
                        F.col("code_pays").alias("_dc"))
    s = sources.select("id_source", F.col("nom_source").alias("_sn"))
    f = clean
    f = f.join(line_keys, f["route_name"].eqNullSafe(line_keys["_ln"]) & f["agency_name"].eqNullSafe(line_keys["_lo"]),
               "inner")
    f = f.join(o, f["origin_stop_name"].eqNullSafe(o["_on"]) & f["origin_country"].eqNullSafe(o["_oc"]), "inner")
    f = f.join(d, f["destination_stop_name"].eqNullSafe(d["_dn"]) & f["destination_country"].eqNullSafe(d["_dc"]),
               "inner")
    f = f.join(s, f["source_dataset"].eqNullSafe(s["_sn"]), "inner")
    return f.select(
        "trip_id", "id_ligne", "id_gare_origine", "id_gare_destination", "service_type",
        F.col("departure_time").alias("heure_depart"), F.col("arrival_time").alias("heure_arrivee"),
        "distance_km", F.col("duration_h").alias("duree_h"), "emission_gco2e_pkm",
        F.col("total_emission_gco2e").alias("emission_totale_gco2e"),
        F.col("frequency_per_week").alias("frequence_semaine"), "traction", "id_source")


@dataclass
class Star:
    pays: DataFrame
    operateur: DataFrame
    gare: DataFrame
    ligne: DataFrame
    source_donnees: DataFrame
    desserte: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAR_TABLES}


def materialize(df: DataFrame) -> DataFrame:
    """Persist ``df`` and compute it once.  Later plans then know its real size, so
    the planner broadcasts it only when it is below the broadcast threshold and
    shuffles it otherwise."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df


def build_star(clean: DataFrame, run_date: date, order=EXPORT_ORDER, names: dict = COUNTRY_NAMES) -> Star:
    """All six tables from cleaned trips.  The cleaned table is read by every
    dimension and the fact, so callers should persist or checkpoint it first.
    Independent dimensions are computed side by side."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        f_ops = pool.submit(lambda: materialize(dim_operator(clean, order)))
        f_st = pool.submit(lambda: materialize(dim_station(clean, order)))
        f_src = pool.submit(lambda: materialize(dim_source(clean, run_date, order)))
        f_pays = pool.submit(lambda: materialize(dim_country(clean, names)))
        ops = f_ops.result()
        lines = materialize(dim_line(clean, ops, order))
        stations, sources, pays = f_st.result(), f_src.result(), f_pays.result()
    return Star(pays=pays, operateur=ops, gare=stations, ligne=lines,
                source_donnees=sources, desserte=fact_service(clean, ops, stations, lines, sources))
