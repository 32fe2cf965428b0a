"""The warehouse as Parquet snapshots, and the append-only quality log.

A refresh writes all six tables into a new snapshot folder, parents first, and only
then appends a commit record naming it.  Readers open the snapshot of the latest
commit record, so they see the old snapshot or the new one complete, never a mix.
A run that stops midway leaves an uncommitted folder that no reader opens; running
again writes a new snapshot.  A snapshot is complete, but need not be written whole: its
commit record names the folders of each table, so a load that only adds rows refers to
those written before.  The quality log is a separate table that is only
ever appended to.

Commits and log rows are numbered.  A number belongs to whoever creates its file first, so
two loads at once get different ones; storage has to refuse to create a file twice.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, LongType, MapType, StringType, StructField, StructType,
                               TimestampNTZType)

from railyard.operators.star import STAR_TABLES
from railyard.session import cut_lineage

COMMITS = "_commits"
SNAPSHOTS = "snapshots"
QUALITY_LOG = "log_qualite"
LOG_NUMBERS = "_log_numbers"
SIDE_TABLES = ("_quarantine", "_refused_trips", "_known_trips")

COMMIT_SCHEMA = StructType([StructField("seq", LongType()), StructField("snapshot", StringType()),
                            StructField("committed_at", TimestampNTZType()),
                            StructField("folders", MapType(StringType(), ArrayType(StringType())))])

QUALITY_LOG_SCHEMA = StructType([
    StructField("id_log", LongType()), StructField("date_execution", TimestampNTZType()),
    StructField("nb_lignes_lues", LongType()), StructField("nb_lignes_chargees", LongType()),
    StructField("nb_doublons_supprimes", LongType()), StructField("nb_valeurs_manquantes", LongType()),
    StructField("taux_completude_pct", DoubleType()),
])


def _path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def _file(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), file


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists.  Storage that does not answer raises an error and is never
    taken for a missing table."""
    fs, file = _file(spark, path)
    return fs.exists(file)


def claim_number(spark: SparkSession, folder: str, number: int, record: dict | None = None) -> bool:
    """Take a number by creating its file; False if it is taken already."""
    fs, file = _file(spark, _path(folder, f"{number:012d}.json"))
    try:
        out = fs.create(file, False)
    except Py4JJavaError as error:
        if "AlreadyExists" in error.java_exception.getClass().getName() or fs.exists(file):
            return False
        raise
    out.write(bytearray(json.dumps(record or {}) + "\n", "utf-8"))
    out.close()
    return True


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    path = _path(root, COMMITS)
    return spark.read.schema(COMMIT_SCHEMA).json(path) if _exists(spark, path) else None


def _latest(spark: SparkSession, root: str) -> Row | None:
    """The latest commit record, or None before the first."""
    commits = _commits(spark, root)
    row = None if commits is None else commits.orderBy(F.col("seq").desc_nulls_last()).first()
    return None if row is None or row["seq"] is None else row


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """Folder of the latest committed snapshot, or None before the first refresh."""
    commit = _latest(spark, root)
    return commit and _path(root, SNAPSHOTS, commit["snapshot"])


class SnapshotChanged(RuntimeError):
    """Another load committed first."""


def write_snapshot(spark: SparkSession, root: str, tables: dict[str, DataFrame],
                   committed_at: datetime | None = None, side_tables: dict[str, DataFrame] | None = None,
                   after: int | None = None, earlier: dict[str, list[str]] | None = None) -> str:
    """Write every table of a new snapshot (parents first), then commit it.
    ``side_tables`` (such as refused rows) are written into the same snapshot
    alongside the dimensions, before the commit.  A snapshot made from commit ``after``
    is only committed right after it; otherwise SnapshotChanged is raised.  ``earlier``
    names snapshots whose rows of a table belong to this one too."""
    snapshot = f"{datetime.now():%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"

    all_tables = {**tables, **(side_tables or {})}

    def write(name: str) -> None:
        all_tables[name].write.mode("errorifexists").parquet(_path(root, SNAPSHOTS, snapshot, name))

    # Dimensions are independent of each other and are written concurrently; the
    # fact, which references all of them, is written once they are complete.
    *parents, child = STAR_TABLES
    first = [*parents, *(side_tables or {})]
    with ThreadPoolExecutor(max_workers=len(first)) as pool:
        list(pool.map(write, first))
    write(child)
    if after is None:
        last = _latest(spark, root)
        number = last["seq"] + 1 if last else 1
    else:
        number = after + 1
    folders = {name: list(before) for name, before in (earlier or {}).items()}
    for name in all_tables:
        folders.setdefault(name, []).append(snapshot)
    record = {"snapshot": snapshot, "committed_at": (committed_at or datetime.now()).isoformat(), "folders": folders}
    while not claim_number(spark, _path(root, COMMITS), number, {"seq": number, **record}):
        if after is not None:
            raise SnapshotChanged(f"commit {number} of {root} is taken")
        number += 1
    return _path(root, SNAPSHOTS, snapshot)


Tables = dict[str, DataFrame]


def revise(spark: SparkSession, root: str, change: Callable[[Tables, Tables], tuple[Tables | None, Tables, DataFrame | None]],
           committed_at: datetime, attempts: int = 5, grow: tuple[str, ...] = ()) -> DataFrame | None:
    """Make a new snapshot from the current one.

    ``change`` gets its tables and side tables (none before the first load) and returns the
    new ones and a result; no tables mean that the snapshot stays.  Of the tables in
    ``grow`` it returns only rows to add, and side tables that it leaves out stay.  If
    another load commits meanwhile, the change is made again from that one's snapshot, so
    neither is lost."""
    for _ in range(attempts):
        commit = _latest(spark, root)
        folders = _folders(spark, root, commit)
        old = _read(spark, root, folders)
        tables, side_tables, result = change({n: df for n, df in old.items() if n in STAR_TABLES},
                                             {n: df for n, df in old.items() if n in SIDE_TABLES})
        if tables is None:
            return result
        earlier = {n: before for n, before in folders.items() if n in grow or n not in {*tables, *side_tables}}
        try:
            write_snapshot(spark, root, tables, committed_at, side_tables, commit["seq"] if commit else 0, earlier)
            return result
        except SnapshotChanged:
            continue
    raise SnapshotChanged(f"{root} changed {attempts} times during a revision")


def compact(spark: SparkSession, root: str, committed_at: datetime) -> None:
    """Write the current snapshot again with every table in one folder, after many small loads."""
    revise(spark, root, lambda tables, side_tables: (tables, side_tables, None), committed_at)


def _folders(spark: SparkSession, root: str, commit: Row | None) -> dict[str, list[str]]:
    """The snapshots that hold each table's rows.  Commits made before they were recorded
    have all tables in their own."""
    if commit is None:
        return {}
    own = commit["snapshot"]
    return commit["folders"] or {name: [own] for name in (*STAR_TABLES, *SIDE_TABLES) if _exists(spark, _path(root, SNAPSHOTS, own, name))}


def _read(spark: SparkSession, root: str, folders: dict[str, list[str]]) -> Tables:
    if not folders:
        return {}
    # Each table's schema is read by a job of its own; these small jobs run side by side.
    with ThreadPoolExecutor(max_workers=len(folders)) as pool:
        tables = pool.map(lambda item: spark.read.parquet(*[_path(root, SNAPSHOTS, f, item[0]) for f in item[1]]), folders.items())
        return dict(zip(folders, tables))


def read_warehouse(spark: SparkSession, root: str) -> Tables:
    """The six tables of the current snapshot."""
    commit = _latest(spark, root)
    if commit is None:
        raise FileNotFoundError(f"no committed warehouse snapshot under {root}")
    folders = _folders(spark, root, commit)
    return _read(spark, root, {name: folders[name] for name in STAR_TABLES})


def read_side_tables(spark: SparkSession, root: str) -> Tables:
    """The tables of refused rows, and of what earlier loads saw, of the current snapshot."""
    folders = _folders(spark, root, _latest(spark, root))
    return _read(spark, root, {name: found for name, found in folders.items() if name in SIDE_TABLES})


def read_quality_log(spark: SparkSession, root: str) -> DataFrame:
    """The quality log; empty before the first run."""
    path = _path(root, QUALITY_LOG)
    if not _exists(spark, path):
        return spark.createDataFrame([], QUALITY_LOG_SCHEMA)
    return spark.read.schema(QUALITY_LOG_SCHEMA).parquet(path)


def append_quality_runs(spark: SparkSession, root: str, reports: DataFrame, run_time_col: str,
                        order_cols: list[str] | None = None) -> DataFrame:
    """Append one log row per report row.  ``id_log`` continues from the log's
    current maximum in ``order_cols`` order and skips numbers that other runs took; existing rows are never rewritten.
    Returns the appended rows."""
    reports = cut_lineage(reports)  # one row per run
    number, numbers = read_quality_log(spark, root).agg(F.max("id_log")).first()[0] or 0, []
    for _ in range(reports.count()):
        number += 1
        while not claim_number(spark, _path(root, LOG_NUMBERS), number):
            number += 1
        numbers.append(number)
    place = F.row_number().over(Window.orderBy(*(order_cols or [run_time_col])))
    rows = reports.select(
        F.element_at(F.lit(numbers).cast("array<bigint>"), place).alias("id_log"),
        F.col(run_time_col).cast("timestamp_ntz").alias("date_execution"),
        "nb_lignes_lues", "nb_lignes_chargees", "nb_doublons_supprimes", "nb_valeurs_manquantes",
        F.col("taux_completude_pct").cast("double").alias("taux_completude_pct"))
    rows.write.mode("append").parquet(_path(root, QUALITY_LOG))
    return read_quality_log(spark, root).where(F.col("id_log").isin(numbers))
