"""The corpus operators as jobs over a folder of tables.

Each function takes the session and a folder with documents, labels, embeddings or
conversations as Parquet, and covers the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from . import (byte_pairs, chat_format, hard_negatives, language_id, mixing, near_duplicates, neighbours, packing, personal_data, quality_rules,
               quality_trees, resampling, toxicity)
from .learning import fold


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes when they weigh 1, 2
    and 3 in turn and may be repeated three times.  Documents are taken whole."""
    return mixing.mix_sizes(table(spark, folder, "documents"), whole=True)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs, held_out = table(spark, folder, "documents"), fold("doc_id", 4) == 2
    model = toxicity.train(docs, table(spark, folder, "labels"), where=~held_out)
    return toxicity.toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "offending")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return neighbours.search(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of 2,048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formatted conversations, and digests of the turns and the learned text as read
    back from them, to compare with the source."""
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    formatted = (chat_format.format_conversations(turns).withColumn("_turns", chat_format.read_turns("formatted"))
                 .withColumn("_learned", chat_format.learned_text("formatted", "loss_mask")))
    said = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select("conv_id", F.size("_turns").cast("long").alias("n_turns"), digest(said).alias("turns_sha256"),
                            F.length("_learned").cast("long").alias("loss_chars"), digest(F.col("_learned")).alias("loss_sha256"),
                            F.length("formatted").cast("long").alias("formatted_chars"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs, held_out = table(spark, folder, "documents"), fold("doc_id", 4) == 2
    return language_id.identify(docs, language_id.train(docs, where=~held_out)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near-duplicates."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs, held_out = table(spark, folder, "documents"), fold("doc_id", 5) == 0
    model = quality_trees.train(docs, table(spark, folder, "labels"), where=~held_out)
    return quality_trees.quality_scores(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data.personal_data(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == personal_data.KINDS.index(kind))).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in ("email", "ip", "card", "phone")],
                        F.sha2(personal_data.span_list("base").cast("binary"), 256).alias("base_sha256"), personal_data.span_list("spans").alias("spans"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, score and verdict of the quality rules for every document."""
    docs = table(spark, folder, "documents")
    return quality_rules.quality_rules(docs, quality_rules.train(docs, table(spark, folder, "labels")))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text read back from them."""
    tokens = byte_pairs.encode(table(spark, folder, "documents"))
    back = byte_pairs.decode(tokens, keep=("doc_id", "n_tokens", "ids"))
    return back.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A weighted draw of one in twenty documents that resemble the benchmark texts."""
    return resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every vector whose id is divisible by 100."""
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)
