"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and the
folder of the raw tables.  All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from railyard.llm import mixing, near_duplicates, packing, personal_data, quality_rules
from railyard.llm.stored import stored
from railyard.session import new_work_dir


def _recount(docs: DataFrame) -> DataFrame:
    """n_chars again after a stage has changed texts."""
    return docs.select(*[F.length("text").cast(t).alias(c) if c == "n_chars" else F.col(c) for c, t in docs.dtypes])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, learned from the labelled raw ones."""
    raw, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    return quality_rules.quality_rules(docs, quality_rules.train(raw, labels), keep=tuple(docs.columns)).filter("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates, that with the least id, and one
    of each repeated row.  A document without an id stays, and so do all texts of an id
    that has several."""
    seen = F.xxhash64("text")
    again = stored(docs.filter("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n"), (F.min(seen) != F.max(seen)).alias("several"))
                   .filter("n > 1"), "repeated-ids")
    extra = near_duplicates.near_duplicates(docs.join(again.filter("several"), "doc_id", "left_anti")).filter(~F.col("representative"))
    once, more = (docs.join(again.select("doc_id"), "doc_id", how).join(extra.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
                  for how in ("left_anti", "left_semi"))
    return once.unionByName(more.dropDuplicates())


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind."""
    return _recount(personal_data.redact(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that sources reach their shares.  No text is cut."""
    return _recount(mixing.mix(docs, whole=True))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in sequences of 2,048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder.  Each result is written to the shared
    work folder and read again, so a lost executor costs one stage at most."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
