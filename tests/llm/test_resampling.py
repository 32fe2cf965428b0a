"""The weighted draw against plain Python over the same rows."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from railyard.llm.resampling import cutoff, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def runs(text):
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def brute_force(docs, target):
    found = {i: runs(text) for i, text in docs}
    s, t = Counter(b for _, f in found.values() for b in f), Counter(b for text in target for b in runs(text)[1])
    n, m = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    gain = [math.floor(1000 * math.log((t[b] + 1) * n / ((s[b] + 1) * m))) for b in range(10_000)]
    rows = {}
    for i, (_, f) in found.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        rows[i] = [i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
    able = sorted((r for r in rows.values() if found[r[0]][0] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:5 * len(able) // 100]):
        row[4] = rank + 1
    return {tuple(r) for r in rows.values()}


def test_draw_equals_plain_python(spark):
    rng = np.random.default_rng(6)
    vocabulary = ["Zug", "Élan", "ÉCOLE", "x" * 70, "y" * 400, "n8", "a", "東京", "don't", "B2B", "rail-way", "Über"]
    docs = [(i, " ".join(rng.choice(vocabulary, rng.integers(1, 60)))) for i in range(700)] + [(900, None), (901, ""), (902, "?! \n"), (903, "zug " * 50_000)]
    target = ["Zug nach Über", "a B2B rail-way", None, "x" * 70 + " Zug"]
    table = spark.createDataFrame([(i, t, "s", 2) for i, t in docs], "doc_id long, text string, score string, rank int").repartition(5)
    rows = resample(table, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert {tuple(r) for r in rows} == brute_force(docs, target) and len(rows) == len(docs)


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    target = spark.createDataFrame([("a b",)], "text string")
    assert resample(spark.createDataFrame([], schema), target).collect() == []
    rows = resample(spark.createDataFrame([(None, "a " * 30)] + [(1, "a " * 30)] * 40, schema), target.filter(F.lit(False))).collect()
    assert len(rows) == 41 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2]
    assert all(r["score"] is None and r["rank"] is None for r in rows if r.doc_id is None)


def test_cutoff_is_the_row_at_that_place(spark):
    rng = np.random.default_rng(8)
    keys = [(int(s), i) for i, s in enumerate(rng.integers(0, 40, 500))]  # many ties
    table = spark.createDataFrame(keys, "score long, id long").repartition(7).sortWithinPartitions(F.desc("score"), "id").cache()
    order = sorted(keys, key=lambda k: (-k[0], k[1]))
    assert [cutoff(table, n) for n in (0, 1, 250, 500, 501)] == [None, order[0], order[249], order[499], None]
