"""Warehouse rules re-aimed as audits, and the stored (conformed) types.

Row rules (NOT NULL, CHECK, text length, decimal precision) are evaluated per row
in one projection per table, producing one row per failed rule.  Key rules
(primary key, unique, foreign key) are grouped counts and anti joins.  Audits run
before any write so a bad batch can be refused or quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.functions.lookups import SERVICE_TYPES, TRACTIONS
from railyard.operators.star import STAR_TABLES, Star

PRIMARY_KEYS = {
    "pays": ("code_pays",), "operateur": ("id_operateur",), "gare": ("id_gare",),
    "ligne": ("id_ligne",), "source_donnees": ("id_source",), "desserte": ("trip_id",),
}

UNIQUE_KEYS = {
    "operateur": ("nom_operateur",), "gare": ("nom_gare", "code_pays"),
    "ligne": ("nom_ligne", "id_operateur"), "source_donnees": ("nom_source",),
}

# (child table, column, parent table, parent column)
FOREIGN_KEYS = (
    ("gare", "code_pays", "pays", "code_pays"),
    ("ligne", "id_operateur", "operateur", "id_operateur"),
    ("desserte", "id_ligne", "ligne", "id_ligne"),
    ("desserte", "id_gare_origine", "gare", "id_gare"),
    ("desserte", "id_gare_destination", "gare", "id_gare"),
    ("desserte", "id_source", "source_donnees", "id_source"),
)

NOT_NULL = {
    "pays": ("code_pays", "nom_pays"),
    "operateur": ("id_operateur", "nom_operateur"),
    "gare": ("id_gare", "nom_gare", "code_pays"),
    "ligne": ("id_ligne", "nom_ligne", "type_train", "id_operateur"),
    "source_donnees": ("id_source", "nom_source"),
    "desserte": ("trip_id", "id_ligne", "id_gare_origine", "id_gare_destination", "service_type",
                 "heure_depart", "heure_arrivee", "id_source"),
}

# Maximum text length per column; code_pays must be exactly two characters.
MAX_LENGTH = {
    "pays": {"nom_pays": 100},
    "operateur": {"nom_operateur": 100},
    "gare": {"nom_gare": 150},
    "ligne": {"nom_ligne": 150, "type_train": 60},
    "source_donnees": {"nom_source": 100},
    "desserte": {"trip_id": 150},
}
EXACT_LENGTH = {"pays": {"code_pays": 2}, "gare": {"code_pays": 2}}

# Stored decimal types (precision, scale) of measures.
DECIMALS = {
    "gare": {"latitude": (9, 6), "longitude": (9, 6)},
    "desserte": {"distance_km": (8, 2), "duree_h": (5, 2), "emission_gco2e_pkm": (6, 2),
                 "emission_totale_gco2e": (10, 2)},
}


def _overflows(c: Column, precision: int, scale: int) -> Column:
    return F.abs(F.round(c, scale)) >= F.lit(10.0 ** (precision - scale))


def row_rules(table: str) -> list[tuple[str, Column]]:
    rules: list[tuple[str, Column]] = []
    for c in NOT_NULL.get(table, ()):
        rules.append((f"{c}:not_null", F.col(c).isNull()))
    for c, n in MAX_LENGTH.get(table, {}).items():
        rules.append((f"{c}:length", F.length(c) > n))
    for c, n in EXACT_LENGTH.get(table, {}).items():
        rules.append((f"{c}:length", F.length(c) != n))
    if table == "desserte":
        rules += [
            ("service_type:check", ~F.col("service_type").isin(*SERVICE_TYPES)),
            ("distance_km:check", F.col("distance_km") < 0),
            ("duree_h:check", F.col("duree_h") < 0),
            ("frequence_semaine:check", ~F.bround(F.col("frequence_semaine"), 0).between(0, 7)),
            ("traction:check", ~F.col("traction").isin(*TRACTIONS)),
            ("origin_ne_destination", F.col("id_gare_origine") == F.col("id_gare_destination")),
        ]
    for c, (p, s) in DECIMALS.get(table, {}).items():
        rules.append((f"{c}:precision", _overflows(F.col(c), p, s)))
    return rules


def _row_key(table: str) -> Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in PRIMARY_KEYS[table]])


def row_violations(df: DataFrame, table: str) -> DataFrame:
    """(table_name, rule, row_key) for each failed row rule.  A NULL passes a check."""
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in row_rules(table)]))
    return (df.select(_row_key(table).alias("row_key"), failed.alias("_failed"))
            .where(F.size("_failed") > 0)
            .select(F.lit(table).alias("table_name"), F.explode("_failed").alias("rule"), "row_key"))


def row_constraint_violations(star: Star) -> DataFrame:
    out = None
    for table in STAR_TABLES:
        v = row_violations(getattr(star, table), table)
        out = v if out is None else out.unionByName(v)
    return out


def _dupes(df: DataFrame, table: str, rule: str, cols) -> DataFrame:
    key = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), key.alias("key_value"), "n"))


def key_constraint_violations(star: Star) -> DataFrame:
    """(table_name, rule, key_value, n) for each offending key value."""
    parts = []
    for table, cols in PRIMARY_KEYS.items():
        parts.append(_dupes(getattr(star, table), table, "primary_key", cols))
    for table, cols in UNIQUE_KEYS.items():
        parts.append(_dupes(getattr(star, table), table, "unique", cols))
    for child, col, parent, pcol in FOREIGN_KEYS:
        c = getattr(star, child).where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
        p = getattr(star, parent).select(F.col(pcol).alias("_p")).where(F.col("_p").isNotNull())
        orphans = c.join(p, c[col] == p["_p"], "left_anti")
        parts.append(orphans.select(F.lit(child).alias("table_name"), F.lit(f"foreign_key:{col}").alias("rule"),
                                    F.col(col).cast("string").alias("key_value"), "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conform_fact(fact: DataFrame) -> DataFrame:
    """Fact rows in stored types: fixed-point measures rounded half up (NULL when
    they overflow), frequency as a smallint rounded half to even."""
    def dec(c, p, s):
        r = F.round(F.col(c), s)
        return F.when(F.abs(r) < F.lit(10.0 ** (p - s)), r.cast(f"decimal({p},{s})")).cast(f"decimal({p},{s})")
    return fact.select(
        "trip_id", "id_ligne", "id_gare_origine", "id_gare_destination", "service_type",
        "heure_depart", "heure_arrivee",
        dec("distance_km", 8, 2).alias("distance_km"),
        dec("duree_h", 5, 2).alias("duree_h"),
        dec("emission_gco2e_pkm", 6, 2).alias("emission_gco2e_pkm"),
        dec("emission_totale_gco2e", 10, 2).alias("emission_totale_gco2e"),
        F.bround(F.col("frequence_semaine"), 0).try_cast("smallint").alias("frequence_semaine"),
        "traction", "id_source")


def conform_star(star: Star) -> dict[str, DataFrame]:
    """All six tables in their stored types."""
    tables = star.tables()
    tables["gare"] = tables["gare"].select(
        "id_gare", "nom_gare", "code_pays",
        F.col("latitude").cast("decimal(9,6)").alias("latitude"),
        F.col("longitude").cast("decimal(9,6)").alias("longitude"))
    tables["desserte"] = conform_fact(tables["desserte"])
    return tables
