"""The model dataset and its exploration: profile, histograms, means, the seeded
split and the two feature encodings.

All statistics are aggregates; the exact profile uses ``percentile`` (a per-value
count map, bounded by the number of distinct values) and the approximate one uses
``percentile_approx`` for data too large for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.operators.star import materialize

NUMERIC = ("distance_km", "duree_h", "frequence_semaine")
CATEGORICAL = ("service_type", "type_train", "nom_operateur", "pays_origine", "pays_destination",
               "trajet_domestique")
ML_COLUMNS = ("trip_id", "service_type", "distance_km", "duree_h", "traction", "type_train", "nom_operateur",
              "pays_origine", "pays_destination", "trajet_domestique", "frequence_semaine")
TARGET = "frequence_semaine"
SEED = 42
SPLITS = (("train", 0, 6), ("val", 7, 7), ("test", 8, 9))


def ml_dataset(wh: dict[str, DataFrame]) -> DataFrame:
    """Services with distance, duration and frequency, joined to line, operator
    and both stations; numbers are the stored values."""
    f = wh["desserte"].where(F.col("distance_km").isNotNull() & F.col("duree_h").isNotNull()
                             & F.col("frequence_semaine").isNotNull())
    line = wh["ligne"].join(wh["operateur"], "id_operateur", "inner").select("id_ligne", "type_train", "nom_operateur")
    o = wh["gare"].select(F.col("id_gare").alias("id_gare_origine"), F.col("code_pays").alias("pays_origine"))
    d = wh["gare"].select(F.col("id_gare").alias("id_gare_destination"), F.col("code_pays").alias("pays_destination"))
    j = f.join(line, "id_ligne", "inner").join(o, "id_gare_origine", "inner").join(d, "id_gare_destination", "inner")
    return j.select(
        "trip_id", "service_type", F.col("distance_km").cast("double").alias("distance_km"),
        F.col("duree_h").cast("double").alias("duree_h"), "traction", "type_train", "nom_operateur",
        "pays_origine", "pays_destination", (F.col("pays_origine") == F.col("pays_destination")).alias("trajet_domestique"),
        F.col("frequence_semaine").cast("smallint").alias("frequence_semaine"))


def hash_bucket(key: Column, salt: str, modulo: int) -> Column:
    """First 8 hex digits of md5(salt + key) as an integer, modulo ``modulo``."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(salt), key)), 1, 8), 16, 10).cast("bigint")
    return F.pmod(h, F.lit(modulo)).cast("int")


def split_column(bucket: Column) -> Column:
    out = None
    for name, lo, hi in SPLITS:
        cond = bucket.between(lo, hi)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def train_val_test_split(ds: DataFrame, seed: int = SEED) -> DataFrame:
    """70/10/20 by a hash of the trip id, stable under any partitioning."""
    b = hash_bucket(F.col("trip_id"), f"{seed}:", 10)
    return ds.withColumn("bucket", b).withColumn("split", split_column(F.col("bucket")))


def fold_column(seed: int = SEED, folds: int = 3) -> Column:
    return hash_bucket(F.col("trip_id"), f"{seed}:fold:", folds)


def _numeric_profile(ds: DataFrame, exact: bool) -> DataFrame:
    """One row per number column, from one aggregate over the dataset."""
    ps, measures = [0.25, 0.5, 0.75], []
    for c in NUMERIC:
        x = F.col(c).cast("double")
        q = F.percentile(x, F.lit(ps)) if exact else F.percentile_approx(x, ps, 10000)
        measures.append(F.struct(
            F.lit(c).alias("column_name"), F.count(x).alias("count"), F.mean(x).alias("mean"), F.stddev_samp(x).alias("std"),
            F.min(x).alias("min"), *[q[i].alias(f"q{int(p * 100)}") for i, p in enumerate(ps)], F.max(x).alias("max")))
    return ds.agg(F.array(*measures).alias("columns")).select(F.inline("columns"))


def dataset_profile(ds: DataFrame) -> DataFrame:
    """One row per column: count, distinct, mode and its count for text and
    booleans; mean, sample deviation, min, exact quartiles and max for numbers."""
    text_cols = [c for c in ML_COLUMNS if c not in NUMERIC]
    long = ds.select(*[F.col(c).cast("string").alias(c) for c in text_cols]).unpivot(
        [], text_cols, "column_name", "value")
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    cats = counts.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("count"), F.count(F.lit(1)).cast("bigint").alias("unique"),
        F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("top"),
        F.max("n").cast("bigint").alias("freq"))
    all_cols = ds.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, text_cols))).alias("column_name"))
    cats = all_cols.join(cats, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "unique", "top", "freq",
        *[F.lit(None).cast("double").alias(x) for x in ("mean", "std", "min", "q25", "q50", "q75", "max")])
    nums = _numeric_profile(ds, exact=True).select(
        "column_name", F.col("count").cast("bigint").alias("count"), F.lit(None).cast("bigint").alias("unique"),
        F.lit(None).cast("string").alias("top"), F.lit(None).cast("bigint").alias("freq"),
        "mean", "std", "min", "q25", "q50", "q75", "max")
    return cats.unionByName(nums)


def dataset_profile_approx(ds: DataFrame) -> DataFrame:
    return _numeric_profile(ds, exact=False).select(
        "column_name", F.col("count").cast("bigint").alias("count"), "mean", "std", "min", "q25", "q50", "q75", "max")


# Number of equal-width bins per histogram feature.
HISTOGRAM_BINS = {"frequence_semaine": 8, "distance_km": 40, "duree_h": 40}


def feature_histograms(ds: DataFrame, bins: dict = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins over [min, max], the maximum in the last bin, empty bins
    included; one bin 0 holding everything when min = max."""
    long = ds.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x"))
                                        for c in bins]))).where(F.col("x").isNotNull())
    nb = F.create_map(*[v for c, n in bins.items() for v in (F.lit(c), F.lit(n))])
    stats = long.groupBy("feature").agg(F.min("x").alias("lo"), F.max("x").alias("hi")).withColumn(
        "nbins", F.when(F.col("lo") == F.col("hi"), F.lit(1)).otherwise(nb[F.col("feature")]))
    stats = stats.withColumn("width", (F.col("hi") - F.col("lo")) / F.when(F.col("lo") == F.col("hi"), F.lit(1))
                             .otherwise(F.col("nbins")))
    # One row per feature: the statistics are tiny and broadcast to every value.
    j = long.join(F.broadcast(stats), "feature", "inner")
    b = F.when(F.col("width") == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("x") - F.col("lo")) / F.col("width")), F.col("nbins") - 1)).cast("int")
    counts = j.groupBy("feature", b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = stats.select("feature", "lo", "width", F.explode(F.sequence(F.lit(0), F.col("nbins") - 1)).alias("bin"))
    out = grid.join(counts, ["feature", "bin"], "left")
    lower = F.col("lo") + F.col("bin") * F.col("width")
    return out.select("feature", F.col("bin").cast("int").alias("bin"), lower.alias("lower"),
                      (lower + F.col("width")).alias("upper"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")).orderBy("feature", "bin")


def mean_frequency_by_type(ds: DataFrame) -> DataFrame:
    return (ds.groupBy("type_train").agg(F.avg(TARGET).alias("mean_frequence"), F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("mean_frequence").desc(), F.col("type_train")))


def standardize_features(split: DataFrame) -> DataFrame:
    """Z-scores of distance and duration with mean and population deviation of the
    training rows; a deviation of 0 scales by 1."""
    fit = split.where(F.col("split") == "train").agg(
        *[F.mean(c).alias(f"m_{c}") for c in ("distance_km", "duree_h")],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in ("distance_km", "duree_h")])
    # The fit is four numbers, brought to the driver like any estimator's state.
    row = fit.first()

    def z(c):
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        s = 1.0 if not s else s
        return (F.col(c) - F.lit(m)) / F.lit(s)
    return split.select("trip_id", "split", z("distance_km").alias("distance_z"), z("duree_h").alias("duree_z"))


def one_hot_features(split: DataFrame, features=CATEGORICAL) -> DataFrame:
    """Slot of each row's category among the training categories of its feature
    (sorted as bytes), or NULL for NULL and unseen values; width is the number of
    training categories."""
    long = split.select("trip_id", "split", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in features])))
    cats = long.where((F.col("split") == "train") & F.col("value").isNotNull()).select("feature", "value").distinct()
    # A window per feature over its distinct categories only.
    cats = cats.withColumn("slot", (F.row_number().over(Window.partitionBy("feature").orderBy("value")) - 1).cast("int"))
    # Known at their real size, few categories are broadcast, so a category that most
    # rows share is not shuffled into one task.  The widths are one row per feature.
    cats = materialize(cats)
    widths = F.broadcast(cats.groupBy("feature").agg(F.count(F.lit(1)).cast("int").alias("width")))
    j = long.join(cats, ["feature", "value"], "left").join(widths, "feature", "left")
    return j.select("trip_id", "feature", "slot", F.coalesce(F.col("width"), F.lit(0)).alias("width"))
