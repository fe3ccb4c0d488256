"""Hard negatives against a plain search over all products, on made-up vectors."""

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from ridemart.llm import hard_negatives


def test_strassen_is_exact():
    rng = np.random.default_rng(3)
    for m, k, n, high in [(1, 1, 1, 9), (33, 65, 130, 300), (70, 67, 80, 1 << 27), (66, 40, 41, 1 << 28), (0, 5, 40, 5), (40, 0, 40, 5)]:
        a, b = rng.integers(-high, high, (m, k)), rng.integers(-high, high, (k, n))
        exact = a.astype(object) @ b.astype(object) if k else np.zeros((m, n), int)
        assert (hard_negatives.strassen(a, b) == exact).all()


def plain(vectors, n=5):
    """{(anchor, positive): [(negative, positive score, negative score)]} by comparing every pair."""
    found = {}
    for a, (label, v) in vectors.items():
        if a % 100:
            continue
        same, other = [], []
        for i, (of, w) in vectors.items():
            if i != a and len(v) == len(w):
                (same if of == label else other).append((-int(v @ w), i))
        for high, p in sorted(same)[:n]:
            window = [(s, i) for s, i in sorted(other) if 80 * -high <= 100 * -s <= 100 * -high]
            found[a, p] = [(i, -high, -s) for s, i in window[:n]]
    return found


def test_negatives_match_all_products(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CANDIDATES_PER_TILE", 90)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_TILE", 4)
    monkeypatch.setattr(hard_negatives, "SLICE", 3)
    rng, pick = np.random.default_rng(4), random.Random(4)
    rows = [(i, (rng.normal(0, 0.2, 40) + 0.3).round(2).tolist(), pick.randrange(4)) for i in range(0, 1600, 4)]
    rows += [(i, [0.25] * 40, i % 3) for i in range(1601, 1640)] + [(1700, [0.25] * 40, 2), (1800, [0.0] * 40, 1), (1900, [-9.0] * 40, 1), (2000, [1.0] * 3, 1), (2001, [1.0] * 3, 2)]
    odd = [(1, None, 1), (2, [None] * 40, 1), (300000, [float("nan")] * 40, 1), (3, [float("inf")] * 40, 1), (400000, [0.5] * 40, None), (None, [0.5] * 40, 1)]
    table = spark.createDataFrame([(*r, 0, 0) for r in rows + odd + rows[:50]], "vec_id long, embedding array<double>, label int, rank int, size int")
    vectors = hard_negatives.labelled_vectors(table)
    got = defaultdict(list)
    result = hard_negatives.hard_negatives(vectors.where("id % 100 = 0"), vectors)
    for r in result.orderBy("anchor_id", "positive_id", "rank").collect():
        assert r.rank == len(got[r.anchor_id, r.positive_id]) + 1
        got[r.anchor_id, r.positive_id].append((r.negative_id, r.positive_score, r.negative_score))
    expected = plain({i: (label, np.floor(np.array(v) * 256).astype(int)) for i, v, label in rows})
    assert got == {k: v for k, v in expected.items() if v} and len(got) > 60
    none = vectors.where(F.lit(False))
    assert hard_negatives.hard_negatives(none, vectors).count() == 0 == hard_negatives.hard_negatives(none, none).count()
