"""All stages of the corpus pipeline over a small made-up corpus."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_corpus(spark, folder):
    """Sentences of made-up words; every seventh text is junk, and some are copies."""
    rng = np.random.default_rng(12)
    words = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in ("ning", "let", "rous", "")]
    rows = []
    for i in range(300):
        text = " ".join(f"{w}&&&" if i % 7 == 0 else w for w in rng.choice(words, 80))
        rows.append((i, text, "en", "ab"[i % 2], len(text)))
    texts = {r[0]: r[1] for r in rows}
    rows += [(400, texts[1], "en", "a", 1), (401, texts[2] + " end", "en", "a", 1), (402, texts[3], "en", "a", 1), (402, texts[4][::-1], "en", "a", 1),
             (403, texts[5][::-1], "en", "b", 1), (403, texts[5][::-1], "en", "b", 1), (404, texts[6][::-1] + " mail ann@example.org", "en", None, 1), (405, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 7 != 0)) for i in range(300)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_near_duplicates_go_and_no_text_is_lost(spark, tmp_path):
    docs = made_up_corpus(spark, str(tmp_path))
    left = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()]
    want = {(r.doc_id, r.text) for r in docs.collect()}
    assert set(left) == {row for row in want if row[0] not in (400, 401)} and len(left) == len(set(left))


def test_all_stages(spark, tmp_path):
    docs = made_up_corpus(spark, str(tmp_path))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    junk = {i for i in range(0, 300, 7)}
    assert not ids & junk and len(ids) > 0.8 * (docs.count() - len(junk)) and 404 in ids
    fills = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert all(r.n == r.end <= 2048 for r in fills)


def test_personal_data_is_replaced(spark, tmp_path):
    docs = made_up_corpus(spark, str(tmp_path))
    texts = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.redact_personal_data(spark, docs, str(tmp_path)).collect()}
    assert "ann@example.org" not in texts[404][0] and texts[404][1] == len(texts[404][0])
