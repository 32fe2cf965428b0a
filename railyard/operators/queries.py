"""Warehouse queries: the denormalised service view, search, count and paging,
lookup lists and service counts.

Every query reads the six warehouse tables (a dict of DataFrames).  Dimensions are
small; the fact is joined to them by surrogate ids.  Rankings pre-aggregate the
fact by its foreign key before joining the dimensions, so fact rows never shuffle
by operator or country, whose shares of rows can be very uneven.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VIEW_COLUMNS = (
    "trip_id", "nom_ligne", "type_train", "nom_operateur", "gare_origine", "pays_origine",
    "nom_pays_origine", "gare_destination", "pays_destination", "nom_pays_destination", "service_type",
    "heure_depart", "heure_arrivee", "distance_km", "duree_h", "emission_gco2e_pkm",
    "emission_totale_gco2e", "frequence_semaine", "traction", "nom_source",
)

MAX_PAGE = 500
DEFAULT_PAGE = 50
MAX_LOG_ROWS = 100
DEFAULT_LOG_ROWS = 10


def _ends(wh: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    g, p = wh["gare"], wh["pays"]
    o = g.join(p, "code_pays", "inner").select(
        F.col("id_gare").alias("id_gare_origine"), F.col("nom_gare").alias("gare_origine"),
        F.col("code_pays").alias("pays_origine"), F.col("nom_pays").alias("nom_pays_origine"))
    d = g.join(p, "code_pays", "inner").select(
        F.col("id_gare").alias("id_gare_destination"), F.col("nom_gare").alias("gare_destination"),
        F.col("code_pays").alias("pays_destination"), F.col("nom_pays").alias("nom_pays_destination"))
    return o, d


def _fact(wh: dict[str, DataFrame]) -> DataFrame:
    f = wh["desserte"]
    return f.withColumns({c: F.col(c).cast("double") for c in
                          ("distance_km", "duree_h", "emission_gco2e_pkm", "emission_totale_gco2e",
                           "frequence_semaine")})


def service_view(wh: dict[str, DataFrame]) -> DataFrame:
    """One row per service with line, operator, both stations and countries and
    the source (all inner joins)."""
    o, d = _ends(wh)
    line = wh["ligne"].join(wh["operateur"], "id_operateur", "inner").select(
        "id_ligne", "nom_ligne", "type_train", "nom_operateur")
    src = wh["source_donnees"].select("id_source", "nom_source")
    return (_fact(wh).join(line, "id_ligne", "inner").join(o, "id_gare_origine", "inner")
            .join(d, "id_gare_destination", "inner").join(src, "id_source", "inner")
            .select(*VIEW_COLUMNS))


def like_pattern(text: str) -> str:
    """A user pattern in the engine's LIKE syntax: '%' and '_' stay wildcards, a
    backslash escapes the next character, and a lone trailing backslash is literal."""
    out, i = [], 0
    while i < len(text):
        ch = text[i]
        if ch == "\\":
            if i + 1 < len(text):
                nxt = text[i + 1]
                out.append("\\" + nxt if nxt in "%_\\" else nxt)
                i += 2
                continue
            out.append("\\\\")
        else:
            out.append(ch)
        i += 1
    return "".join(out)


def search_predicate(ville_depart: str | None = None, ville_arrivee: str | None = None,
                     type_train: str | None = None, service_type: str | None = None,
                     pays_origine: str | None = None, pays_destination: str | None = None) -> Column:
    """AND of the filters that are set; NULL or '' means no filter."""
    cond = F.lit(True)
    if ville_depart:
        cond = cond & F.col("gare_origine").ilike(f"%{like_pattern(ville_depart)}%")
    if ville_arrivee:
        cond = cond & F.col("gare_destination").ilike(f"%{like_pattern(ville_arrivee)}%")
    if type_train:
        cond = cond & F.col("type_train").ilike(like_pattern(type_train))
    if service_type:
        cond = cond & (F.col("service_type") == F.lit(service_type))
    if pays_origine:
        cond = cond & (F.col("pays_origine") == F.lit(pays_origine.upper()))
    if pays_destination:
        cond = cond & (F.col("pays_destination") == F.lit(pays_destination.upper()))
    return cond


def search_services(wh: dict[str, DataFrame], **filters) -> DataFrame:
    return service_view(wh).where(search_predicate(**filters))


def count_services(wh: dict[str, DataFrame], **filters) -> DataFrame:
    """Number of matches.  Joins only what the filters read; operator and source
    joins are left out, as foreign keys guarantee them."""
    o, d = _ends(wh)
    line = wh["ligne"].select("id_ligne", "type_train")
    rows = (wh["desserte"].select("id_ligne", "id_gare_origine", "id_gare_destination", "service_type")
            .join(line, "id_ligne", "inner").join(o, "id_gare_origine", "inner")
            .join(d, "id_gare_destination", "inner"))
    return rows.where(search_predicate(**filters)).agg(F.count(F.lit(1)).alias("total"))


def _check_range(name: str, value: int, low: int, high: int | None) -> None:
    if not isinstance(value, int) or value < low or (high is not None and value > high):
        raise ValueError(f"{name} must be an integer in [{low}, {high if high is not None else 'inf'}], got {value!r}")


def page_services(wh: dict[str, DataFrame], limit: int = DEFAULT_PAGE, offset: int = 0, **filters) -> DataFrame:
    """Rows offset+1 .. offset+limit of the matches ordered by departure time, then
    trip id.

    The first page is a top-k.  A later one counts the matches of each departure time
    first, at most one row a minute of the day, and then orders only the minutes that the
    page lies in, however many matches come before."""
    _check_range("limit", limit, 1, MAX_PAGE)
    _check_range("offset", offset, 0, None)
    matches, before = search_services(wh, **filters), 0
    if offset:
        minutes = matches.groupBy("heure_depart").agg(F.count(F.lit(1)).alias("n"))
        upto = F.sum("n").over(Window.orderBy("heure_depart"))
        held = (minutes.select("heure_depart", (upto - F.col("n")).alias("first"), upto.alias("last"))
                .where((F.col("last") > offset) & (F.col("first") < offset + limit))
                .agg(F.min("heure_depart").alias("begin"), F.max("heure_depart").alias("end"), F.min("first").alias("before")).first())
        matches, before = matches.where(F.col("heure_depart").between(held["begin"], held["end"])), held["before"] or 0
    page = matches.orderBy("heure_depart", "trip_id").offset(max(offset - before, 0)).limit(limit)
    w = Window.orderBy("heure_depart", "trip_id")
    return page.select((F.lit(offset) + F.row_number().over(w)).cast("bigint").alias("position"), *VIEW_COLUMNS)


def duplicate_services(wh: dict[str, DataFrame]) -> DataFrame:
    """Trains that several operators sell: services that share both stations and both times.

    Services of one operator are different trains, so a row stands for as many trains as
    its busiest operator has services."""
    train = ["gare_origine", "pays_origine", "gare_destination", "pays_destination", "heure_depart", "heure_arrivee"]
    sellers = service_view(wh).groupBy(*train, "nom_operateur").agg(F.count(F.lit(1)).alias("n"), F.collect_list("trip_id").alias("trips"))
    return (sellers.groupBy(*train).agg(
        F.array_sort(F.collect_list("nom_operateur")).alias("operateurs"), F.array_sort(F.flatten(F.collect_list("trips"))).alias("trip_ids"),
        F.sum("n").alias("nb_dessertes"), F.max("n").alias("nb_trains")).where(F.size("operateurs") > 1))


def service_by_id(wh: dict[str, DataFrame], trip_id: str) -> DataFrame:
    return service_view(wh).where(F.col("trip_id") == F.lit(trip_id))


def _display_order(*cols: str):
    """Unicode root-locale collation of the first column, then the keys as bytes."""
    return [F.collate(F.col(cols[0]), "UNICODE"), *[F.col(c) for c in cols]]


def list_countries(wh: dict[str, DataFrame]) -> DataFrame:
    return wh["pays"].select("code_pays", "nom_pays").orderBy(*_display_order("nom_pays", "code_pays"))


def list_operators(wh: dict[str, DataFrame]) -> DataFrame:
    return wh["operateur"].select("id_operateur", "nom_operateur").orderBy(
        F.collate(F.col("nom_operateur"), "UNICODE"), "id_operateur")


def list_stations(wh: dict[str, DataFrame]) -> DataFrame:
    return wh["gare"].select("nom_gare", "code_pays").orderBy(*_display_order("nom_gare", "code_pays"))


def list_train_types(wh: dict[str, DataFrame]) -> DataFrame:
    return wh["ligne"].select("type_train").distinct().orderBy("type_train")


def station_names(wh: dict[str, DataFrame]) -> DataFrame:
    return wh["gare"].select("nom_gare").distinct().orderBy(*_display_order("nom_gare"))


def latest_quality_runs(log: DataFrame, limit: int = DEFAULT_LOG_ROWS) -> DataFrame:
    _check_range("limit", limit, 1, MAX_LOG_ROWS)
    return log.orderBy(F.col("date_execution").desc(), F.col("id_log").desc()).limit(limit)


def services_by_operator(wh: dict[str, DataFrame]) -> DataFrame:
    """Services per operator, largest first; the fact is counted per line first."""
    per_line = wh["desserte"].groupBy("id_ligne").agg(F.count(F.lit(1)).alias("n"))
    ops = wh["ligne"].join(wh["operateur"], "id_operateur", "inner").select("id_ligne", "nom_operateur")
    return (per_line.join(ops, "id_ligne", "inner").groupBy("nom_operateur")
            .agg(F.sum("n").cast("bigint").alias("nb_dessertes"))
            .orderBy(F.col("nb_dessertes").desc(), F.col("nom_operateur")))


def services_by_country(wh: dict[str, DataFrame]) -> DataFrame:
    """Services per origin country, largest first; counted per origin station first."""
    per_station = wh["desserte"].groupBy("id_gare_origine").agg(F.count(F.lit(1)).alias("n"))
    st = wh["gare"].join(wh["pays"], "code_pays", "inner").select(
        F.col("id_gare").alias("id_gare_origine"), "code_pays", "nom_pays")
    return (per_station.join(st, "id_gare_origine", "inner").groupBy("nom_pays", "code_pays")
            .agg(F.sum("n").cast("bigint").alias("nb_dessertes"))
            .orderBy(F.col("nb_dessertes").desc(), F.col("code_pays")))
