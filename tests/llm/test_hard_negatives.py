"""Hard negatives against scoring all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from salesmith.llm.hard_negatives import mine_hard_negatives


def brute_force(rows, anchors):
    usable = [(i, v, label) for i, v, label in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    vectors = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in usable}
    out = []
    for a in anchors & set(vectors):
        own, label = vectors[a]
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i) for i, (v, _) in vectors.items() if i != a and len(v) == len(own))
        for positive, p in [(-s, i) for s, i in scored if vectors[i][1] == label][:5]:
            hard = [(i, -s) for s, i in scored if vectors[i][1] != label and 50 * positive <= -100 * s <= 95 * positive][:3]
            out += [(a, p, rank, i, positive, s) for rank, (i, s) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [8_000, 40])
def test_same_as_scoring_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr("salesmith.llm.hard_negatives.BLOCK", block)
    monkeypatch.setattr("salesmith.llm.hard_negatives.ANCHORS", 10)
    monkeypatch.setattr("salesmith.llm.hard_negatives.FIRST_READ", 2)
    rng = random.Random(3)
    rows = [(i, [rng.choice([-1.0, -0.25, 0.0, 0.5, rng.uniform(-1, 1)]) for _ in range(4)], rng.choice([0, 0, 0, 1, 2])) for i in range(300)]
    rows += [(i, [0.5, 0.5, 0.5, 0.5], i % 2) for i in range(300, 360)]  # many equal rows, hence ties
    rows += [(360, None, 1), (370, [1.0, None, 0.0, 0.0], 1), (380, [1.0, math.nan, 0.0, 0.0], 1), (390, [1.0, math.inf, 0.0, 0.0], 1),
             (400, [1.0, 1.0, 1.0, 1.0], None), (410, [1.0, 1.0], 1), (411, [1.0, 1.0], 1), (412, [0.5, 1.0], 2), (420, [0.0] * 4, 1), (430, [], 1)]
    vectors = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, embedding array<float>, label int, rank int")
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in vectors.collect()]
    got = sorted(map(tuple, mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()))
    assert got == brute_force(rows, set(range(0, 440, 10)))


def test_repeated_and_missing_ids(spark):
    rows = [(1, [1.0], 0), (1, [1.0], 0), (None, [0.75], 1), (2, [0.7], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = mine_hard_negatives(vectors, F.col("vec_id") == 1).orderBy("anchor_id", "rank").collect()
    assert [(r["anchor_id"], r["positive_id"], r["rank"], r["negative_id"]) for r in got] == [(1, 1, 1, None)] * 2 + [(1, 1, 2, 2)] * 2
    assert mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
