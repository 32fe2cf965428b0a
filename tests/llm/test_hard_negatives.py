"""Hard negatives against a plain search over all rows."""

import numpy as np
from pyspark.sql import functions as F

from railyard.llm.hard_negatives import encode, estimate, hard_negatives, rotations

SCHEMA = "vec_id long, label int, embedding array<float>, score double, id long, x string"


def vectors(spark, rows):
    """Vectors with extra columns whose names the operator also uses."""
    return spark.createDataFrame([(i, l, v, 0.5, 9, "y") for i, l, v in rows], SCHEMA)


def brute_force(rows, every, width):
    use = [(i, l, np.floor(256 * np.float32(v).astype(float)).astype(int)) for i, l, v in rows
           if i is not None and l is not None and v is not None and len(v) == width and None not in v and np.isfinite(v).all()]
    out = set()
    for a, label, x in [r for r in use if r[0] % every == 0]:
        scored = sorted((-int(x @ v), i, l) for i, l, v in use if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out |= {(a, positive, n + 1, i, -p, -s) for n, (s, i, _) in enumerate(fits)}
    return out


def test_equals_a_search_over_all_rows(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 70))
    rows = [(i, int(rng.integers(3)), (centres[i % 6] + rng.normal(size=70) * 0.8).tolist()) for i in range(600)]
    rows += [(1000 + i, 1, rows[0][2]) for i in range(60)]  # many equal vectors
    rows += [(2000, None, rows[1][2]), (2010, 1, None), (2020, 1, [None] * 70), (2030, 1, [float("nan")] * 70),
             (2040, 1, [1.0]), (2050, 2, [0.0] * 70), (2060, 2, [3e30] * 70), (None, 1, rows[2][2])]
    want = brute_force([r for r in rows if r[0] != 2060], 10, 70)
    for block in (70 * 64, 1 << 20):  # many blocks, and one
        found = hard_negatives(vectors(spark, rows), F.col("vec_id") % 10 == 0, block=block).collect()
        assert len(found) == len(want) > 500 and {tuple(r) for r in found} == want


def test_empty_table(spark):
    assert hard_negatives(vectors(spark, []), F.col("vec_id") % 10 == 0).collect() == []


def test_intervals_hold_the_true_product():
    rng = np.random.default_rng(1)
    x, turns = np.floor(256 * rng.normal(size=(300, 100))), rotations(100)
    product, error = estimate(x[:20], turns, *encode(x, turns))
    off = np.abs(product - x[:20] @ x.T)
    assert (off <= error).all() and np.median(error) < 0.25 * 256 ** 2 * 100
