"""Hand-derived expectations on a 15-line fixture covering every cleaning rule.

All rows are made up for the test.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from salesmith.config import IGNORING_CASE
from salesmith.operators import reports
from salesmith.plans.clean import cleaning_from_frames
from salesmith.schemas import PRODUCTS, RATE_PAYLOADS, SHOPPERS, TXN_LINES


def ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


LINES = [
    (1, "T1", "2024-01-01 09:30:00", "P1", 1.0, 10.0, 2),
    (2, "T1", "2024-01-01 09:30:00", "P2", 1.0, 2.5, 4),
    (3, "T1", "2024-01-01 09:30:00", "P1", 1.0, 10.0, 9),
    (4, "T2", "2024-01-02 23:59:59", "P1", 2.0, 10.0, -1),
    (5, "T3", "2024-01-02 10:00:00", "P2", 2.0, -1.0, 1),
    (6, "T3", "2024-01-02 10:00:00", "P2", 2.0, 2.5, 1),
    (7, "T4", "2024-01-03 08:00:00", "P9", 9.0, 4.0, 5),
    (8, "T5", "2024-01-04 08:00:00", "P2", None, 0.0, 3),
    (9, None, "2024-01-01 12:00:00", "P1", 1.0, 10.0, 1),
    (10, None, "2024-01-02 12:00:00", "P1", 2.0, 10.0, 1),
    (11, "T6", None, "P1", 1.0, 10.0, 1),
    (12, "T7", "2024-01-01 13:00:00", "P1", 1.0, None, 1),
    (13, "T8", "2024-01-01 14:00:00", "P2", 2.0, 2.5, None),
    (14, "T9", "2024-01-05 00:00:00", "P1", 3.0, 10.0, 1),
    (15, "T10", "2024-01-04 09:00:00", None, 3.0, 1.0, 2),
]

CUSTOMERS = [
    (1.0, "Customer A", "United Kingdom"),
    (2.0, "Customer B", "France"),
    (3.0, "Customer C", "United Kingdom"),
    (4.0, "Customer D", "Spain"),
]

PRODUCT_ROWS = [("P1", "Mug"), ("P2", "Candle"), ("P3", "Lantern")]

RATE_RECORDS = [
    {"id": "a", "date": "2024-01-01", "gbp_thb": 44.0},
    {"id": "b", "date": "2024-01-02", "gbp_thb": 45.0},
    {"id": "c", "date": "2024-01-03", "gbp_thb": None},
    {"id": "d", "date": "2024-01-05", "gbp_thb": 46.0},
    {"id": "e", "date": "2024-01-05", "gbp_thb": 43.0},
]

EXPECTED_CLEAN = {
    ("T1", "2024-01-01", "P1", 10.0, 2, 1.0, "Mug", "United Kingdom", "Customer A", 20.0, 880.0),
    ("T1", "2024-01-01", "P2", 2.5, 4, 1.0, "Candle", "United Kingdom", "Customer A", 10.0, 440.0),
    ("T2", "2024-01-02", "P1", 10.0, -1, 2.0, "Mug", "France", "Customer B", -10.0, -450.0),
    ("T4", "2024-01-03", "P9", 4.0, 5, 9.0, None, None, None, 20.0, 840.0),
    ("T5", "2024-01-04", "P2", 0.0, 3, None, "Candle", None, None, 0.0, 0.0),
    ("T8", "2024-01-01", "P2", 2.5, None, 2.0, "Candle", "France", "Customer B", None, None),
    ("T9", "2024-01-05", "P1", 10.0, 1, 3.0, "Mug", "United Kingdom", "Customer C", 10.0, 460.0),
    ("T10", "2024-01-04", None, 1.0, 2, 3.0, None, "United Kingdom", "Customer C", 2.0, 84.0),
}


def frames(spark, lines=LINES, rates=RATE_RECORDS, body=None):
    line_rows = [(s, t, ts(d), p, c, pr, q, ts(d) or dt.datetime(2024, 1, 6)) for s, t, d, p, c, pr, q in lines]
    payload = body if body is not None else json.dumps(rates)
    payload_rows = [(1, dt.datetime(2024, 1, 6, 6, 0), 200, payload)]
    return (
        spark.createDataFrame(line_rows, TXN_LINES),
        spark.createDataFrame(PRODUCT_ROWS, PRODUCTS),
        spark.createDataFrame(CUSTOMERS, SHOPPERS),
        spark.createDataFrame(payload_rows, RATE_PAYLOADS),
    )


def test_clean_rows_and_counts(spark):
    run = cleaning_from_frames(*frames(spark))
    assert {tuple(r) for r in run.clean.collect()} == EXPECTED_CLEAN
    q = run.quality.first().asDict()
    assert q == {"initial_rows": 16, "duplicates_dropped": 4, "bad_rows_removed": 4, "final_rows": 8}


def test_reports_on_fixture(spark):
    clean = cleaning_from_frames(*frames(spark)).clean
    kpi = reports.kpi_headline(clean).first()
    assert kpi["revenue_thb"] == pytest.approx(2254.0)
    assert (kpi["orders"], kpi["items"], kpi["customers"]) == (7, 16, 4)
    daily = {r["date"]: r["revenue_thb"] for r in reports.daily_revenue(clean).collect()}
    assert daily == pytest.approx(
        {"2024-01-01": 1320.0, "2024-01-02": -450.0, "2024-01-03": 840.0, "2024-01-04": 84.0, "2024-01-05": 460.0}
    )
    country = {r[0]: r[1] for r in reports.revenue_by_country(clean).collect()}
    assert country == pytest.approx({"United Kingdom": 1864.0, None: 840.0, "France": -450.0})
    units = {r["product_id"]: r["units"] for r in reports.product_totals(clean).collect()}
    assert units == {"P2": 7, "P9": 5, "P1": 2, None: 2}
    spend = {r["customer_id"]: r["spend"] for r in reports.customer_spend(clean).collect()}
    assert spend == pytest.approx({1.0: 1320.0, 9.0: 840.0, 3.0: 544.0, 2.0: -450.0})


@pytest.mark.parametrize(
    "body",
    [
        "not json",
        "[]",
        '[{"date": "2024-01-01", "gbp_thb": 44.0}]',
        '[{"id": "a", "date": "2024-01-01", "gbp_thb": 44.0}, {"id": "b", "date": "2024-02-30", "gbp_thb": 1.0}]',
        '{"id": "a", "date": "2024-01-01", "gbp_thb": 44.0}',
        '[{"id": "a", "date": "2024-01-01"}]',
    ],
)
def test_unusable_feed_falls_back_everywhere(spark, body):
    run = cleaning_from_frames(*frames(spark, body=body))
    q = run.quality.first().asDict()
    assert q == {"initial_rows": 15, "duplicates_dropped": 3, "bad_rows_removed": 4, "final_rows": 8}
    total = reports.kpi_headline(run.clean).first()["revenue_thb"]
    assert total == pytest.approx(52 * 42.0)


def test_rate_day_is_the_day_as_written(spark):
    rates = [{"id": "z", "date": "2024-01-01T23:30:00-05:00", "gbp_thb": 50.0}]
    clean = cleaning_from_frames(*frames(spark, rates=rates)).clean
    t1 = clean.where((F.col("transaction_id") == "T1") & (F.col("product_id") == "P1")).first()
    assert t1["thb_amount"] == pytest.approx(1000.0)


def test_empty_source_gives_typed_empty_result_and_zero_counts(spark):
    run = cleaning_from_frames(*frames(spark, lines=[]))
    assert run.clean.count() == 0
    assert run.clean.columns[:3] == ["transaction_id", "date", "product_id"]
    assert run.quality.first().asDict() == {
        "initial_rows": 0,
        "duplicates_dropped": 0,
        "bad_rows_removed": 0,
        "final_rows": 0,
    }


def test_result_does_not_depend_on_partitioning(spark):
    lines, products, shoppers, payloads = frames(spark)
    shuffled = cleaning_from_frames(lines.repartition(7), products.repartition(3), shoppers, payloads).clean
    assert {tuple(r) for r in shuffled.collect()} == EXPECTED_CLEAN


def test_product_codes_match_without_case_only_on_request(spark):
    lines, _, customers, payloads = frames(spark, [(1, "T1", "2024-01-01 09:30:00", "p1", 1.0, 10.0, 2), (2, "T1", "2024-01-01 09:30:00", "P1 ", 1.0, 10.0, 2)])
    products = spark.createDataFrame([("P1", "Mug"), ("p1", "Cup"), ("P1", None)], PRODUCTS)
    exact = cleaning_from_frames(lines, products, customers, payloads)
    assert sorted((r["product_id"], r["product_name"]) for r in exact.clean.collect()) == [("P1 ", None), ("p1", "Cup")]
    assert exact.quality.first()["initial_rows"] == 2
    loose = cleaning_from_frames(lines, products.where("ProductNo = 'P1'"), customers, payloads, collation=IGNORING_CASE)
    assert sorted((r["product_id"], r["product_name"]) for r in loose.clean.collect()) == [("P1 ", None), ("p1", "Mug")]
    assert loose.quality.first()["initial_rows"] == 3


def test_rate_trend_is_the_rate_applied_each_day(spark):
    kept = cleaning_from_frames(*frames(spark)).kept
    assert {r["date"]: r["gbp_thb"] for r in reports.rate_trend(kept).collect()} == {
        "2024-01-01": 44.0, "2024-01-02": 45.0, "2024-01-03": 42.0, "2024-01-04": 42.0, "2024-01-05": 46.0}
