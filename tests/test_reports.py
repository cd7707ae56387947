"""Reports and checks against results worked out by hand; all rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmith.operators import quality, reports
from salesmith.operators.dedup import most_frequent
from salesmith.plans import upsert
from salesmith.schemas import CLEAN_SALES, PRODUCTS, SHOPPERS, TXN_LINES, TXN_RESTATEMENTS
from salesmith.sources import rate_feed


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


@pytest.fixture(scope="module")
def clean(spark):
    sales = [
        # order, day, product, units, customer, country, THB
        ("1", "2024-01-30", "A", 5, 1.0, "France", 100.0),
        ("2", "2024-02-01", "B", 5, 2.0, "Spain", 100.0),
        ("3", "2024-02-03", "A", 1, 1.0, "France", 50.0),
        ("4", "2024-02-09", "C", 6, 3.0, None, 150.0),
        ("5", "2024-03-01", "D", 1, 1.0, "France", 10.0),
        ("6", "2024-03-01", "D", 1, None, None, 500.0),
    ]
    full = [(o, d, p, 1.0, q, c, f"Name {p}", country, f"Customer {c}", 1.0, thb) for o, d, p, q, c, country, thb in sales]
    return spark.createDataFrame(full, CLEAN_SALES)


def test_filters_include_both_ends_and_drop_missing_countries(clean):
    assert rows(reports.filter_sales(clean, "2024-02-01", "2024-02-09"), "transaction_id") == [("2",), ("3",), ("4",)]
    assert rows(reports.filter_sales(clean, countries=["Spain"]), "transaction_id") == [("2",)]


def test_top_products_break_ties_by_code(clean):
    assert rows(reports.top_products(clean, 3), "rank", "product_id", "units") == [(1, "A", 6), (2, "C", 6), (3, "B", 5)]


def test_top_customers_share_a_rank(clean):
    more = clean.where("customer_id = 2").withColumn("thb_amount", F.lit(50.0))
    sales = clean.where("transaction_id != '5'").unionByName(more)
    got = rows(reports.top_customers(sales, 1), "rank", "customer_id", "spend")
    assert got == [(1, 1.0, 150.0), (1, 2.0, 150.0), (1, 3.0, 150.0)]
    assert rows(reports.top_customers(clean, 2), "rank", "customer_id") == [(1, 1.0), (2, 3.0)]


def test_moving_average_counts_days_without_sales(clean):
    got = dict(rows(reports.moving_average_revenue(reports.daily_revenue(clean)), "date", "avg7_thb"))
    assert got["2024-02-03"] == pytest.approx(250 / 7)
    assert got["2024-02-09"] == pytest.approx(200 / 7)


@pytest.fixture(scope="module")
def lines(spark):
    day = dt.datetime(2024, 1, 1, 23, 0)
    return spark.createDataFrame(
        [
            (1, "1", day, "A1", 1.0, 1.0, 1, day),
            (2, "1", day, "a1 ", 9.0, 1.0, 1, day + dt.timedelta(hours=2)),
            (3, "2", day, "Z", None, 1.0, 1, day + dt.timedelta(days=3)),
            (4, "2", None, None, 9.0, 1.0, 1, day),
        ],
        TXN_LINES,
    )


def test_checks_on_lines(spark, lines):
    products = spark.createDataFrame([("A1", "Mug")], PRODUCTS)
    shoppers = spark.createDataFrame([(1.0, "Customer", "France")], SHOPPERS)
    assert rows(quality.orphan_products(lines, products), "product_no", "lines") == [("Z", 1), ("a1 ", 1)]
    assert rows(quality.orphan_customers(lines, shoppers), "customer_no", "lines") == [(9.0, 2)]
    assert rows(quality.near_miss_product_codes(lines, products), "product_no", "matched_code", "lines") == [("a1 ", "A1", 1)]
    assert rows(quality.late_line_report(lines), "lines", "late_lines", "max_delay_days") == [(3, 2, 3)]


def test_most_frequent_value_and_smallest_among_ties(spark):
    names = spark.createDataFrame([("A", "x"), ("A", "y"), ("A", "y"), ("B", "q"), ("B", "p")], "code string, name string")
    assert rows(most_frequent(names, "code", "name", "name"), "code", "name") == [("A", "y"), ("B", "p")]


def test_restated_orders_are_replaced_as_a_whole(spark, clean):
    at = dt.datetime(2024, 3, 5)
    day = dt.datetime(2024, 2, 1)
    batches = spark.createDataFrame(
        [
            (1, at, "2", day, "B", 2.0, 1.0, 99),
            (2, at, "2", day, "E", 2.0, 2.0, 3),
            (2, at, "4", day, "C", 3.0, -1.0, 1),
            (2, at, None, day, "C", 3.0, 1.0, 1),
        ],
        TXN_RESTATEMENTS,
    )
    products, shoppers = spark.createDataFrame([], PRODUCTS), spark.createDataFrame([], SHOPPERS)
    new = upsert.priced_batch_rows(upsert.latest_batches(batches), products, shoppers, rate_feed.empty_rates(spark))
    merged = upsert.merge_restatements(clean, new, upsert.restated_orders(batches))
    # Order 2 has only its newest line, order 4 only an invalid one.
    assert rows(merged.where("transaction_id IN ('2', '4')"), "transaction_id", "product_id", "thb_amount") == [("2", "E", 252.0)]
    assert merged.count() == 5


def test_ties_between_restated_lines_go_to_known_customers_and_dates(spark):
    """Copies of a line that differ only in customer or date: the smaller value is kept, a missing one last."""
    at, day = dt.datetime(2024, 2, 1), dt.datetime(2024, 1, 9, 8)
    batch = [(1, at, "A", day, "P", c, 2.0, 1) for c in (None, 8.0, 7.0)] + [(1, at, "B", d, "P", None, 2.0, 1) for d in (None, day, dt.datetime(2024, 1, 9, 7))]
    restated = spark.createDataFrame(batch, TXN_RESTATEMENTS)
    rates = rate_feed.empty_rates(spark)
    new = upsert.priced_batch_rows(upsert.latest_batches(restated), spark.createDataFrame([], PRODUCTS), spark.createDataFrame([], SHOPPERS), rates)
    assert rows(new, "transaction_id", "date", "customer_id") == [("A", "2024-01-09", 7.0), ("B", "2024-01-09", None)]
