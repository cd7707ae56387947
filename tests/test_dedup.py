"""First-row-per-key against a brute-force sort, on generated rows with nulls and ties."""

import random

import pytest
from pyspark.sql import functions as F

from salesmith.functions.columns import nulls_last_key
from salesmith.operators.dedup import first_per_key, losers_of_dedup


def brute_force_first(rows):
    def order(r):
        seq, name = r[2], r[3]
        return (seq, name is None, name or "")

    firsts, counts = {}, {}
    for r in rows:
        key = (r[0], r[1])
        counts[key] = counts.get(key, 0) + 1
        if key not in firsts or order(r) < order(firsts[key]):
            firsts[key] = r
    return {k: (counts[k], v) for k, v in firsts.items()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_first_per_key_matches_sorting(spark, seed):
    rnd = random.Random(seed)
    keys_a = ["a", "b", None, "A", "a "]
    keys_b = ["x", None, "y"]
    names = ["n1", "n2", None]
    rows = [
        (rnd.choice(keys_a), rnd.choice(keys_b), rnd.randint(1, 30), rnd.choice(names), rnd.random())
        for _ in range(300)
    ]
    rows += rows[:40]  # exact copies, as repeated deliveries would be
    df = spark.createDataFrame(rows, "k1 string, k2 string, seq int, name string, v double").repartition(5)
    got = first_per_key(df, ["k1", "k2"], [F.col("seq"), *nulls_last_key("name")], count_as="n").collect()
    expected = brute_force_first(rows)
    assert len(got) == len(expected)
    for r in got:
        n, first = expected[(r["k1"], r["k2"])]
        assert r["n"] == n
        assert (r["seq"], r["name"]) == (first[2], first[3])


def test_losers_of_dedup_report_every_row_but_one(spark):
    # Made-up lines: key (o1, p1) has a copy of its first line and a later line.
    rows = [
        (1, "o1", "p1", 5.0),
        (1, "o1", "p1", 5.0),
        (2, "o1", "p1", 7.0),
        (3, None, "p1", 1.0),
        (4, None, "p1", 1.0),
        (5, "o2", None, 2.0),
    ]
    df = spark.createDataFrame(rows, "seq long, o string, p string, v double")
    losers = sorted((r["seq"], r["kept_seq"], r["exact_copy"]) for r in losers_of_dedup(df, ["o", "p"], "seq").collect())
    assert losers == [(1, 1, True), (2, 1, False), (4, 3, False)]


def test_counts_treat_null_keys_as_equal(spark):
    from salesmith.operators.quality import duplicate_count, is_empty, row_count

    rows = [(None, "p"), (None, "p"), ("o", "p"), ("o", None), ("o", None), ("o", None)]
    df = spark.createDataFrame(rows, "o string, p string")
    assert row_count(df).first()["rows"] == 6
    assert duplicate_count(df, ["o", "p"]).first()["duplicates"] == 3
    assert duplicate_count(df.limit(0), ["o", "p"]).first()["duplicates"] == 0
    assert is_empty(df.limit(0)) and not is_empty(df)
