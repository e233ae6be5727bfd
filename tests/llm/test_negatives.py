import math

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, block int"


def brute(rows: list[tuple], every: int) -> list[tuple]:
    """All products of every anchor, sorted in full."""
    ok = {(i, tuple(math.floor(256 * float(np.float32(x))) for x in v), y) for i, v, y, *_ in rows
          if None not in (i, v, y) and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, va, ya in ok:
        if a % every == 0:
            scored = sorted((-sum(x * y for x, y in zip(va, v)), i, y) for i, v, y in ok if i != a)
            for ps, p, _ in [s for s in scored if s[2] == ya][:5]:
                near = [(i, s) for s, i, y in scored if y != ya and -30 * ps <= -100 * s <= -90 * ps][:10]
                out += [(a, p, rank, i, -ps, -s) for rank, (i, s) in enumerate(near, 1)]
    return sorted(out)


def test_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(negatives, "FIRST_STEP", 8)  # so that walks of small lists can end early
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(size=8) * 0.6).tolist(), int(rng.integers(0, 4)), "extra", 1) for i in range(700)]
    rows += [(700 + i, rows[i % 3][1], i % 4, None, 1) for i in range(60)] + rows[:4]  # ties and repeated rows
    rows += [(800, None, 1, "", 1), (810, [1.0, None], 1, "", 1), (820, [math.inf] * 8, 1, "", 1), (830, [1.0] * 8, None, "", 1), (None, [1.0] * 8, 1, "", 1),
             (840, [0.0] * 8, 1, "", 1), (850, [], 2, "", 1), (860, [0.5, 0.5], 3, "", 1)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for sizes in ({}, {"block": 200, "anchor_block": 30}):
        got = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, **sizes)
        assert sorted(map(tuple, got.collect())) == brute(rows, 10)
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_walks_end_early_in_tight_clusters():
    rng = np.random.default_rng(5)
    centres = np.eye(16) * 300
    vectors = np.floor(centres[np.arange(8000) % 16] + rng.normal(size=(8000, 16)) * 5)
    shared = negatives.SharedList(vectors[:160:16], vectors)
    at, scores = shared.walk(vectors[0], np.ones(8000, bool), [(-math.inf, math.inf)], 10)
    assert len(at) < 2000
    assert sorted(scores)[-10:] == sorted(vectors @ vectors[0])[-10:]
