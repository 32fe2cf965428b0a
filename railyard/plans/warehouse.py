"""Warehouse jobs: extract, stack, clean, model, audit, refresh and log.

``export_load`` loads flat trip exports; ``warehouse_etl`` extracts the timetable
feed and the night-train records first.  Both validate the new star before any
write.  With quarantine on, rows breaking a rule (or pointing at a dimension row
that breaks one) go to a quarantine table with their rule names and are not
loaded; with it off, any violation stops the job before it writes.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from railyard.operators import clean as cleaning
from railyard.operators import constraints as cons
from railyard.operators.gtfs import gtfs_trips
from railyard.operators.night import night_trips
from railyard.operators.star import STAR_TABLES, Star, build_star, materialize
from railyard.session import stored
from railyard.sources.schemas import TRIP_COLUMNS
from railyard.sources.tables import read_feed, read_night
from railyard.sources.warehouse import append_quality_runs, write_snapshot

QUARANTINE = "quarantine"
REFUSED_TRIPS = "refused_trips"


def stack_sources(gtfs: DataFrame, night: DataFrame) -> DataFrame:
    """Timetable trips then night trips, duplicates kept, with (source_rank, pos)."""
    a = gtfs.select(F.lit(0).alias("source_rank"), F.col("line_no").alias("pos"), *TRIP_COLUMNS)
    b = night.select(F.lit(1).alias("source_rank"), F.col("record_pos").alias("pos"), *TRIP_COLUMNS)
    return a.unionByName(b)


def extract_sources(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return stack_sources(gtfs_trips(read_feed(spark, data_dir), **params), night_trips(read_night(spark, data_dir)))


def _flag(df: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """Rows of ``table`` with ``_rules``: every rule the row breaks, including
    references to parent rows that are absent or refused."""
    out = df.withColumn("_rules", F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in cons.row_rules(table)])))
    keys = [("primary_key", cons.PRIMARY_KEYS[table])]
    if table in cons.UNIQUE_KEYS:
        keys.append(("unique", cons.UNIQUE_KEYS[table]))
    for rule, cols in keys:
        # A key held by more than one row: one windowed count per key, no join.
        n = F.count(F.lit(1)).over(Window.partitionBy(*cols))
        out = out.withColumn("_rules", F.when(n > 1, F.array_append("_rules", F.lit(rule))).otherwise(F.col("_rules")))
    for child_col, parent_table, parent_col in [(c, p, pc) for t, c, p, pc in cons.FOREIGN_KEYS if t == table]:
        pk = parents[parent_table].select(F.col(parent_col).alias("_p"), F.lit(True).alias("_found"))
        out = (out.join(pk, out[child_col] == pk["_p"], "left")
               .withColumn("_rules", F.when(F.col(child_col).isNotNull() & F.col("_found").isNull(),
                                            F.array_append("_rules", F.lit(f"foreign_key:{child_col}")))
                           .otherwise(F.col("_rules")))
               .drop("_p", "_found"))
    return out


# Tables whose parents are all earlier in the list; each level is audited side by side.
AUDIT_LEVELS = (("pays", "operateur", "source_donnees"), ("gare", "ligne"), ("desserte",))


def split_valid(star: Star) -> tuple[Star, DataFrame, dict[str, DataFrame]]:
    """Keep rows that break no rule and whose parents are kept.  Returns the kept
    star, the refused rows of every table as (table_name, row_key, rules), and every
    table with its rows' ``_rules``."""
    kept: dict[str, DataFrame] = {}
    audited: dict[str, DataFrame] = {}
    refused: dict[str, DataFrame] = {}

    def audit(table):
        flagged = _flag(getattr(star, table), table, kept)
        # Dimensions are small and stay in memory; the fact's flags are stored,
        # which also keeps the plans of everything that reads it short.
        flagged = stored(flagged, "audited_services") if table == "desserte" else materialize(flagged)
        good = flagged.where(F.size("_rules") == 0).drop("_rules")
        bad = flagged.where(F.size("_rules") > 0).select(
            F.lit(table).alias("table_name"), cons._row_key(table).alias("row_key"), F.col("_rules").alias("rules"))
        return table, good, bad, flagged

    for level in AUDIT_LEVELS:
        with ThreadPoolExecutor(max_workers=len(level)) as pool:
            for table, good, bad, flagged in pool.map(audit, level):
                kept[table], refused[table], audited[table] = good, bad, flagged
    q = None
    for table in STAR_TABLES:
        q = refused[table] if q is None else q.unionByName(refused[table])
    return Star(**kept), q, audited


def refused_trips(trips: DataFrame, audited: dict[str, DataFrame]) -> DataFrame:
    """The trips whose service row was refused, with all their columns and ``rules``:
    the rules that the row and the dimension rows it refers to break, as table.rule in
    sorted order."""
    def broken(table: str) -> Column:
        own = F.filter("_rules", lambda r: ~r.startswith("foreign_key:"))  # refused parents name their own rules
        return F.transform(own, lambda r: F.concat(F.lit(f"{table}."), r))

    def ruled(table: str, key: str, parent: DataFrame | None = None, parent_key: str = "") -> DataFrame:
        rows = audited[table].where(F.size("_rules") > 0).withColumn("_own", broken(table))
        if parent is not None:
            rows = rows.join(parent.withColumnRenamed("_key", parent_key), parent_key, "left")
            rows = rows.withColumn("_own", F.concat("_own", F.coalesce("_found", F.array().cast("array<string>")))).drop("_found")
        return rows.select(F.col(key).alias("_key"), F.col("_own").alias("_found")).dropDuplicates(["_key"])

    lines = ruled("ligne", "id_ligne", ruled("operateur", "id_operateur"), "id_operateur")
    stations = ruled("gare", "id_gare", ruled("pays", "code_pays"), "code_pays")
    facts = audited["desserte"].where(F.size("_rules") > 0).withColumn("rules", broken("desserte"))
    for key, parent in (("id_ligne", lines), ("id_gare_origine", stations), ("id_gare_destination", stations),
                        ("id_source", ruled("source_donnees", "id_source"))):
        facts = facts.join(parent, facts[key] == parent["_key"], "left").withColumn(
            "rules", F.concat("rules", F.coalesce("_found", F.array().cast("array<string>")))).drop("_key", "_found")
    return trips.join(facts.select("trip_id", F.array_sort(F.array_distinct("rules")).alias("rules")), "trip_id").select(*trips.columns, "rules")


@dataclass
class LoadResult:
    facts: DataFrame
    report: DataFrame
    quarantine: DataFrame
    snapshot: str
    first_copies: DataFrame  # normalised trips before incomplete ones are dropped
    log_rows: DataFrame | None = None


class ConstraintViolation(RuntimeError):
    pass


def refresh_warehouse(spark: SparkSession, trips_in: DataFrame, warehouse_root: str, run_time: datetime,
                      order=cleaning.EXPORT_ORDER, quarantine: bool = True) -> LoadResult:
    """Clean, model and audit trips and write them as a new snapshot.  The quality log
    is left alone."""
    rows_read = Observation()
    normalized = stored(cleaning.deduplicated(trips_in.observe(rows_read, F.count(F.lit(1)).alias("n")), order), "first_copies")
    trips = cleaning.drop_incomplete(normalized).select(*order, *TRIP_COLUMNS)
    star = build_star(trips, run_time.date(), order)
    good, refused, audited = split_valid(star)
    if not quarantine and refused.limit(1).count() > 0:
        raise ConstraintViolation("the new star breaks warehouse rules; nothing was written")
    snapshot = write_snapshot(spark, warehouse_root, cons.conform_star(good), committed_at=run_time,
                              side_tables={f"_{QUARANTINE}": refused, f"_{REFUSED_TRIPS}": refused_trips(trips, audited)})
    return LoadResult(facts=good.desserte, report=cleaning.quality_report(rows_read.get["n"], normalized), quarantine=refused,
                      snapshot=snapshot, first_copies=normalized)


def load_trips(spark: SparkSession, trips_in: DataFrame, warehouse_root: str, run_time: datetime,
               order=cleaning.EXPORT_ORDER, quarantine: bool = True) -> LoadResult:
    """Refresh the warehouse and append one quality log row."""
    result = refresh_warehouse(spark, trips_in, warehouse_root, run_time, order, quarantine)
    report = result.report.withColumn("date_execution", F.lit(run_time).cast("timestamp_ntz"))
    result.log_rows = append_quality_runs(spark, warehouse_root, report, "date_execution")
    return result


def export_load(spark: SparkSession, raw: DataFrame, warehouse_root: str, run_time: datetime,
                quarantine: bool = True) -> LoadResult:
    """Load flat trip exports (``source_file``, ``line_no`` and 18 text columns)."""
    return load_trips(spark, raw, warehouse_root, run_time, cleaning.EXPORT_ORDER, quarantine)


def warehouse_etl(spark: SparkSession, data_dir: str, warehouse_root: str, run_time: datetime,
                  quarantine: bool = True, **params) -> LoadResult:
    """Extract both sources, stack them (timetable first) and load the stack."""
    stacked = extract_sources(spark, data_dir, **params)
    return load_trips(spark, stacked, warehouse_root, run_time, cleaning.STACK_ORDER, quarantine)
