"""Reading the raw tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railyard.sources.schemas import FEED_SCHEMAS, NIGHT_SCHEMAS, RAW_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``, read with its declared schema."""
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The six tables of a timetable feed, keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in FEED_SCHEMAS}


def read_night(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three night-train record sets, keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in NIGHT_SCHEMAS}
