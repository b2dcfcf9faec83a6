import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from oficina.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute(rows, scale=256):
    known = {}
    for i, v, label in rows:
        if i is None or v is None or label is None or any(x is None or not math.isfinite(x) for x in v):
            continue
        known[i] = min(known.get(i, (label, v)), (label, v))
    whole = {i: (label, [math.floor(scale * x) for x in v]) for i, (label, v) in known.items()}
    out = set()
    for a, (label, v) in whole.items():
        if a % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i) for i, (_, w) in whole.items())
        for p, i in [s for s in scores if whole[s[1]][0] == label and s[1] != a][:5]:
            hard = [(s, j) for s, j in scores if whole[j][0] != label and -80 * p <= -100 * s <= -100 * p]
            out |= {(a, i, r + 1, j, -p, -s) for r, (s, j) in enumerate(hard[:5])}
    return out


@pytest.mark.parametrize("low,high,width", [(-9, 9, 5), (0, 1, 64), (-200, 255, 64), (2**20, 2**20 + 3, 8),
                                             (-2**27, 2**27, 3), (5, 5, 1), (0, 0, 2)])
def test_packed_scores_are_exact(low, high, width):
    rng = np.random.default_rng(width)
    a, r = (rng.integers(low, high, (n, width), endpoint=True) for n in (7, 23))
    assert (hn.packed_scores(a, r) == a.astype(object) @ r.T.astype(object)).all()


def test_scores_beyond_64_bits_stop_at_the_end():
    a = np.array([[2**70, 1]], object)
    assert hn.packed_scores(a, np.array([[1, 0], [-1, 3], [0, 4]], object)).tolist() == [[2**63 - 1, 1 - 2**63, 4]]


def test_negatives_equal_brute_force(spark, tables, monkeypatch):
    monkeypatch.setattr(hn, "TILE", 50)
    monkeypatch.setattr(hn, "SMALL_TILE", 20)
    rng = random.Random(4)
    # 0.3 of the rows share one vector, so that many scores tie
    rows = [(i, [0.5, 0.25, 0.5] if rng.random() < 0.3 else [rng.randint(-2, 9) / 8 for _ in range(3)],
             0 if rng.random() < 0.4 else rng.randint(1, 4)) for i in range(300)]
    rows += [rows[20], (30, [9.0, 9.0, 9.0], 9), (None, [1.0], 1), (400, None, 1), (410, [1.0, None], 1), (420, [1.0, 2.0], None),
             (430, [float("nan")], 1), (440, [float("inf")], 2), (450, [], 1), (460, [1.0, 1.0], 1), (470, [1.0] * 3, 77)]
    vectors = spark.read.parquet(tables(rows, SCHEMA, "embeddings") + "/embeddings.parquet")
    clashing = vectors.selectExpr("*", "1 AS id", "2 AS part", "3 AS anchor", "4 AS above")
    got = [tuple(r) for r in hn.mine_hard_negatives(clashing, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == brute(rows)


def test_empty_table(spark, tables):
    vectors = spark.read.parquet(tables([], SCHEMA, "embeddings") + "/embeddings.parquet")
    assert hn.mine_hard_negatives(vectors, F.lit(True)).count() == 0
