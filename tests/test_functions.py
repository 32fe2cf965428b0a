"""Edge cases of the column expressions, on small rows built here."""

import pytest
from pyspark.sql import functions as F

from railyard.functions import clock, text
from railyard.operators import gtfs


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("value,expected", [
    ("25:40", "01:40:00"), ("7:05", "07:05:00"), ("08:15:59", "08:15:00"), ("-1:30", "23:30:00"),
    ("24:00", "00:00:00"), ("12:60", None), ("12:", None), ("noon", None), ("", None), (None, None),
    ("+3:07", "03:07:00"), ("20:52", "20:52:00"), ("00:00", "00:00:00"), ("24:05", "00:05:00"), ("2a:05", None),
])
def test_normalize_clock(spark, value, expected):
    assert one(spark, clock.normalize_clock(F.col("v")), value) == expected


@pytest.mark.parametrize("value,expected", [
    ("1e3", 1000.0), ("-4.0", -4.0), ("12", 12.0), (".5", 0.5), ("5.", 5.0), ("", None), ("n/a", None),
    ("1d", None), ("12,5", None), ("NULL", None), ("nan", None), ("inf", None), (None, None),
])
def test_parse_decimal(spark, value, expected):
    assert one(spark, text.parse_decimal(F.col("v")), value) == expected


def test_strip_blanks(spark):
    # Made-up values with assorted white space at the edges.
    rows = [(" A ",), ("\t x y\n",), (" ",), ("",), (None,), ("\x1cz\x1f",)]
    got = [r["r"] for r in spark.createDataFrame(rows, "v string").select(text.strip_blanks(F.col("v")).alias("r")).collect()]
    assert got == ["A", "x y", "", "", None, "z"]


@pytest.mark.parametrize("a,b,expected", [
    ((0.0, 0.0), (0.0, 1.0), 111.2), ((48.8566, 2.3522), (43.2965, 5.3698), 660.5),
    ((0.0, 0.0), (0.0, 180.0), 20015.1), ((0.0, 0.0), (None, 1.0), None),
])
def test_distance(spark, a, b, expected):
    df = spark.createDataFrame([(a[0], a[1], b[0], b[1])], "a double, b double, c double, d double")
    r = df.select(gtfs.distance_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("r")).first()["r"]
    assert r == expected


@pytest.mark.parametrize("dep,arr,night,hours", [
    ("22:00:00", "23:59:00", "Jour", 1.98), ("23:40:00", "24:10:30", "Nuit", 0.5), ("20:50", "33:38", "Nuit", 12.8),
])
def test_day_night_duration(spark, dep, arr, night, hours):
    df = spark.createDataFrame([(dep, arr)], "d string, a string")
    r = df.select(gtfs.day_night(clock.leading_hour(F.col("a"))).alias("s"),
                  gtfs.duration_h(F.col("d"), F.col("a")).alias("h")).first()
    assert (r["s"], r["h"]) == (night, hours)
