"""Second chances for refused trips: repair them, load those that now pass, keep the rest.

Trips loaded before keep their rows, and dimension rows keep their ids: the repaired trips
are resolved against the warehouse's own dimensions, and only what those lack is added,
numbered on from their highest id.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.operators.clean import EXPORT_ORDER
from railyard.operators.constraints import PRIMARY_KEYS, conform_star
from railyard.operators.numbering import number_rows
from railyard.operators.star import (Star, dim_country, dim_line, dim_operator, dim_source, dim_station, fact_service,
                                     materialize)
from railyard.plans.warehouse import QUARANTINE, REFUSED_TRIPS, refused_trips, split_valid
from railyard.session import cut_lineage
from railyard.sources.warehouse import revise


def _extended(old: DataFrame, fresh: DataFrame, names: tuple[str, ...], id_col: str | None = None) -> DataFrame:
    """The rows of ``old`` and those of ``fresh`` whose ``names`` it lacks, numbered on in
    the order of their own ids."""
    known = old.select(*[F.col(c).alias(f"_{c}") for c in names])
    same = F.lit(True)
    for c in names:
        same = same & fresh[c].eqNullSafe(known[f"_{c}"])
    new = fresh.join(known, same, "left_anti")
    if id_col:
        last = old.agg(F.max(id_col)).first()[0] or 0
        new = number_rows(new, id_col, "_n").withColumn(id_col, F.col("_n") + last).drop("_n")
    types = dict(old.dtypes)
    return materialize(old.unionByName(new.select(*[F.col(c).cast(types[c]).alias(c) for c in new.columns]), allowMissingColumns=True))


def extended_star(wh: dict[str, DataFrame], trips: DataFrame, run_time: datetime, order=EXPORT_ORDER) -> Star:
    """The dimensions of ``wh`` with all that ``trips`` need, and the facts of ``trips``."""
    operators = _extended(wh["operateur"], dim_operator(trips, order), ("nom_operateur",), "id_operateur")
    stations = _extended(wh["gare"], dim_station(trips, order), ("nom_gare", "code_pays"), "id_gare")
    sources = _extended(wh["source_donnees"], dim_source(trips, run_time.date(), order), ("nom_source",), "id_source")
    lines = _extended(wh["ligne"], dim_line(trips, operators, order), ("nom_ligne", "id_operateur"), "id_ligne")
    countries = _extended(wh["pays"], dim_country(trips), ("code_pays",))
    return Star(pays=countries, operateur=operators, gare=stations, ligne=lines, source_donnees=sources,
                desserte=fact_service(trips, operators, stations, lines, sources))


def _merged(wh: dict[str, DataFrame], good: Star) -> dict[str, DataFrame]:
    """The tables of ``wh`` with the facts of ``good`` and the dimension rows that these
    refer to."""
    facts = good.desserte
    added = {"desserte": facts}

    def add(table: str, *used: DataFrame) -> None:
        key = PRIMARY_KEYS[table][0]
        ids = used[0].toDF(key)
        for more in used[1:]:
            ids = ids.union(more)
        rows = getattr(good, table)
        added[table] = rows.join(wh[table].select(key), key, "left_anti").join(ids.distinct(), key, "left_semi").select(*rows.columns)

    add("ligne", facts.select("id_ligne"))
    add("gare", facts.select("id_gare_origine"), facts.select("id_gare_destination"))
    add("source_donnees", facts.select("id_source"))
    add("operateur", added["ligne"].select("id_operateur"))
    add("pays", added["gare"].select("code_pays"))
    return {name: wh[name].unionByName(rows, allowMissingColumns=True) for name, rows in conform_star(Star(**added)).items()}


def reload_quarantine(spark: SparkSession, root: str, repairs: dict[str, str], run_time: datetime, order=EXPORT_ORDER) -> DataFrame:
    """Put the values of ``repairs`` in place of the NULLs of its columns, audit the refused
    trips again and load those that break no rule any more.

    Returns (trip_id, reloaded, rules) of every trip refused until now; ``rules`` are
    those it still breaks.  The warehouse gets one new snapshot with all tables; if no
    trip passes, it stays as it is."""
    def change(wh: dict[str, DataFrame], side: dict[str, DataFrame]):
        refused = side[f"_{REFUSED_TRIPS}"]
        trips = cut_lineage(refused.drop("rules").withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c, value in repairs.items()}))
        good, rows, audited = split_valid(extended_star(wh, trips, run_time, order))
        still = cut_lineage(refused_trips(trips, audited))
        result = trips.select("trip_id").join(still.select("trip_id", "rules"), "trip_id", "left").select(
            "trip_id", F.col("rules").isNull().alias("reloaded"), F.coalesce("rules", F.array().cast("array<string>")).alias("rules"))
        tables = None if good.desserte.isEmpty() else _merged(wh, good)
        return tables, {f"_{QUARANTINE}": rows, f"_{REFUSED_TRIPS}": still}, result

    return revise(spark, root, change, run_time)
