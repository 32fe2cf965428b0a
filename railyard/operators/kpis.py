"""Indicators over the warehouse, the quality log and the extracted trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.operators.queries import services_by_country, services_by_operator

TRACKED_FIELD_COUNT = 6


def latest_run_kpis(log: DataFrame) -> DataFrame:
    """The latest run's counters with the field fill rate
    100 - 100 * missing / (rows read * 6), to three decimals."""
    latest = log.orderBy(F.col("date_execution").desc(), F.col("id_log").desc()).limit(1)
    fill = F.lit(100.0) - F.try_divide(F.col("nb_valeurs_manquantes") * 100.0,
                                       F.col("nb_lignes_lues") * TRACKED_FIELD_COUNT)
    return latest.select(
        "id_log", "date_execution", "nb_lignes_lues", "nb_lignes_chargees", "nb_doublons_supprimes",
        "taux_completude_pct",
        F.when(F.col("nb_lignes_lues") > 0, F.bround(fill, 3)).alias("taux_champs_renseignes"))


def retention_trend(log: DataFrame, runs: int = 20) -> DataFrame:
    newest = log.orderBy(F.col("date_execution").desc(), F.col("id_log").desc()).limit(runs)
    return newest.select("id_log", "date_execution", "taux_completude_pct").orderBy("date_execution", "id_log")


def day_night_split(wh: dict[str, DataFrame]) -> DataFrame:
    both = wh["desserte"].agg(F.count_if(F.col("service_type") == "Jour").alias("jour"),
                              F.count_if(F.col("service_type") == "Nuit").alias("nuit"))
    total = F.col("jour") + F.col("nuit")
    return both.select(
        "jour", "nuit", total.alias("total"),
        F.bround(F.try_divide(F.col("nuit") * 100.0, total), 1).alias("pct_nuit"),
        F.coalesce(F.round(F.try_divide(F.col("jour") * 100.0, total), 0), F.lit(0)).cast("int").alias("pct_jour_int"),
        F.coalesce(F.round(F.try_divide(F.col("nuit") * 100.0, total), 0), F.lit(0)).cast("int").alias("pct_nuit_int"))


def _top(ranked: DataFrame, n: int, order) -> DataFrame:
    if n < 1:
        raise ValueError("n must be at least 1")
    top = ranked.limit(n)
    w = Window.orderBy(*order)
    lead = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "*",
                      (F.col("nb_dessertes") * 100.0 / F.first("nb_dessertes").over(lead)).alias("share_of_leader"))


def top_operators(wh: dict[str, DataFrame], n: int = 15) -> DataFrame:
    order = [F.col("nb_dessertes").desc(), F.col("nom_operateur")]
    return _top(services_by_operator(wh), n, order).select("rank", "nom_operateur", "nb_dessertes", "share_of_leader")


def top_countries(wh: dict[str, DataFrame], n: int = 15) -> DataFrame:
    order = [F.col("nb_dessertes").desc(), F.col("code_pays")]
    return _top(services_by_country(wh), n, order).select("rank", "nom_pays", "code_pays", "nb_dessertes",
                                                          "share_of_leader")


def coverage_summary(wh: dict[str, DataFrame]) -> DataFrame:
    ops = services_by_operator(wh).agg(
        F.count(F.lit(1)).alias("nb_operateurs"),
        F.min_by("nom_operateur", F.struct(-F.col("nb_dessertes"), F.col("nom_operateur"))).alias("top_operateur"),
        F.max("nb_dessertes").alias("top_operateur_dessertes"))
    ctry = services_by_country(wh).agg(
        F.count(F.lit(1)).alias("nb_pays_origine"),
        (F.coalesce(F.sum("nb_dessertes"), F.lit(0)) - F.coalesce(F.max("nb_dessertes"), F.lit(0)))
        .alias("hors_premier_pays"))
    a = ops.select("nb_operateurs", "top_operateur", "top_operateur_dessertes", F.lit(1).alias("_k"))
    b = ctry.select("nb_pays_origine", "hors_premier_pays", F.lit(1).alias("_k"))
    return a.join(b, "_k", "inner").select(
        "nb_operateurs", "top_operateur", "top_operateur_dessertes",
        (F.col("nb_operateurs") - 1).alias("autres_operateurs"), "nb_pays_origine",
        F.col("hors_premier_pays").cast("bigint").alias("hors_premier_pays"))


def extract_value_counts(stacked: DataFrame) -> DataFrame:
    """Trip counts by train type, service type and origin country, NULLs left out."""
    long = stacked.select("train_type", "service_type", "origin_country").unpivot(
        [], ["train_type", "service_type", "origin_country"], "attribute", "value")
    return (long.where(F.col("value").isNotNull()).groupBy("attribute", "value")
            .agg(F.count(F.lit(1)).alias("n")).orderBy("attribute", F.col("n").desc(), "value"))


def cross_border_routes(gtfs: DataFrame, n: int = 20, home_country: str = "FR") -> DataFrame:
    """First ``n`` distinct (route, destination, country) ending abroad, by first line."""
    abroad = gtfs.where(F.col("destination_country") != home_country)
    firsts = abroad.groupBy("route_name", "destination_stop_name", "destination_country").agg(
        F.min("line_no").alias("first_line_no"))
    return firsts.orderBy("first_line_no").limit(n).select(
        "first_line_no", "route_name", "destination_stop_name", "destination_country")


def corridor_balance(wh: dict[str, DataFrame]) -> DataFrame:
    """What day and night services contribute to each link from one country to
    another, domestic links included: services, their share of the link, weekly
    departures, and mean distance, duration and emission."""
    country = lambda side: wh["gare"].select(F.col("id_gare").alias(f"id_gare_{side}"), F.col("code_pays").alias(f"pays_{side}"))
    # Stations are paired first, so the joins see each pair once and not each service.
    pairs = wh["desserte"].groupBy("id_gare_origine", "id_gare_destination", "service_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("frequence_semaine").cast("double")).alias("f"),
        *[x for c in ("distance_km", "duree_h", "emission_totale_gco2e")
          for x in (F.sum(F.col(c).cast("double")).alias(f"{c}_sum"), F.count(c).alias(f"{c}_n"))])
    link = (pairs.join(country("origine"), "id_gare_origine").join(country("destination"), "id_gare_destination")
            .groupBy("pays_origine", "pays_destination", "service_type").agg(
                F.sum("n").alias("nb_dessertes"), F.sum("f").alias("departs_semaine"),
                *[F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_n")).alias(name) for c, name in (
                    ("distance_km", "distance_moyenne_km"), ("duree_h", "duree_moyenne_h"),
                    ("emission_totale_gco2e", "emission_moyenne_gco2e"))]))
    whole = F.sum("nb_dessertes").over(Window.partitionBy("pays_origine", "pays_destination"))
    return link.select("pays_origine", "pays_destination", "service_type", "nb_dessertes", (F.col("nb_dessertes") / whole).alias("part"),
                       "departs_semaine", "distance_moyenne_km", "duree_moyenne_h", "emission_moyenne_gco2e")
