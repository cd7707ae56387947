"""Laws and tolerances of jobs whose output is not fixed by one SQL statement."""

import math
import itertools

import pytest
from pyspark.sql import functions as F

from salesmith.functions.pseudonym import pseudonym
from salesmith.operators import approx, reports
from salesmith.plans import analytics
from salesmith.plans.clean import clean_sales_frame
from salesmith.sources import tables


def test_pseudonym_is_the_same_in_another_dataframe(spark):
    a = spark.createDataFrame([(12345.0,)], "n double").select(pseudonym("n", "k").alias("p")).first()["p"]
    b = spark.createDataFrame([(12345.0,), (1.0,)], "n double").where("n > 2").select(pseudonym("n", "k").alias("p")).first()["p"]
    assert a == b


def test_approx_distinct_customers_within_two_percent(spark, small_tables):
    clean = clean_sales_frame(spark, small_tables)
    exact = reports.kpi_headline(clean).first()["customers"]
    est = analytics.approx_distinct_customers(spark, small_tables).first()["customers_est"]
    assert abs(est - exact) <= 0.02 * exact
    assert analytics.approx_distinct_customers(spark, small_tables).first()["customers_est"] == est


def test_approx_daily_customers_within_bounds(spark, small_tables):
    clean = clean_sales_frame(spark, small_tables)
    exact = {r["date"]: r["n"] for r in clean.groupBy("date").agg(F.count_distinct("customer_id").alias("n")).collect()}
    est = {r["date"]: r["customers_est"] for r in analytics.approx_daily_customers(spark, small_tables).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= (1 if n < 20 else 0.05 * n), day


def test_order_value_quantiles_rank_error(spark, small_tables):
    totals = sorted(
        r["total_thb"]
        for r in reports.order_totals(clean_sales_frame(spark, small_tables)).collect()
        if r["total_thb"] is not None
    )
    n = len(totals)
    got = {r["q"]: r["value_thb"] for r in analytics.approx_order_value_quantiles(spark, small_tables).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        ranks = [i + 1 for i, t in enumerate(totals) if t == v]
        assert ranks and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_stratified_sample_sizes_and_determinism(spark, small_tables):
    clean = clean_sales_frame(spark, small_tables)
    sizes = {r[0]: r[1] for r in clean.groupBy("customer_country").count().collect()}
    sample = analytics.sample_lines_by_country(spark, small_tables, fraction=0.05, seed=7)
    rows = sample.collect()
    got = {}
    for r in rows:
        got[r["customer_country"]] = got.get(r["customer_country"], 0) + 1
    assert got == {c: math.ceil(0.05 * n) for c, n in sizes.items()}
    assert sample.subtract(clean).count() == 0
    keys = [(r["transaction_id"], r["product_id"]) for r in rows]
    assert len(keys) == len(set(keys))
    again = analytics.sample_lines_by_country(spark, small_tables, fraction=0.05, seed=7)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, rows))


def test_stratified_sample_handles_tiny_strata(spark):
    # Made-up rows: one large stratum and two with a single row.
    rows = [("a", f"t{i}", "p") for i in range(500)] + [("b", "x", "p"), (None, "y", "p")]
    df = spark.createDataFrame(rows, "customer_country string, transaction_id string, product_id string")
    out = approx.stratified_sample(df, "customer_country", 0.1, seed=3).collect()
    counts = {}
    for r in out:
        counts[r["customer_country"]] = counts.get(r["customer_country"], 0) + 1
    assert counts == {"a": 50, "b": 1, None: 1}


def _brute_force_itemsets(basket_sets, min_support):
    b = len(basket_sets)
    items = sorted(set().union(*basket_sets))
    out = {}
    for size in range(1, len(items) + 1):
        found = False
        for combo in itertools.combinations(items, size):
            n = sum(1 for s in basket_sets if set(combo) <= s)
            if n >= min_support * b:
                out[combo] = n
                found = True
        if not found:
            break
    return out


def test_itemset_subsets_are_returned_with_larger_counts(spark, small_tables):
    sets = {tuple(r["items"]): r["orders"] for r in analytics.frequent_itemsets(spark, small_tables, 0.05).collect()}
    for items, n in sets.items():
        for k in range(1, len(items)):
            for sub in itertools.combinations(items, k):
                assert sets[sub] >= n
