"""Price periods, purchase sequences and merged customer sketches against brute force; all sales are made up for the tests."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from salesmith.operators import approx, prices
from salesmith.schemas import CLEAN_SALES


@pytest.fixture(scope="module")
def sales():
    """(day, product, price, units, customer) of four months; some lines are refunds, some buyers guests."""
    rng = random.Random(5)
    day = lambda: str(dt.date(2024, 1, 20) + dt.timedelta(rng.randrange(120)))
    rows = [(day(), rng.choice("ABCDE"), rng.choice([1.0, 1.5]), rng.choice([-1, 1, 2, 3]), float(rng.randrange(30))) for _ in range(600)]
    return rows + [("2024-02-01", None, 1.0, 1, 3.0), ("2024-02-01", "A", 1.0, 1, None), ("2024-02-02", "Z", 9.0, -1, 3.0)]


@pytest.fixture(scope="module")
def clean(spark, sales):
    full = [(str(i), d, p, price, q, c, None, None, None, price * q, 40 * price * q) for i, (d, p, price, q, c) in enumerate(sales)]
    return spark.createDataFrame(full, CLEAN_SALES)


def test_every_sale_finds_one_price_period(clean, sales):
    got = prices.product_price_history(clean).collect()
    sold = [s for s in sales if s[1] and s[3] > 0]
    inside = lambda r, s: r["product_id"] == s[1] and r["valid_from"] <= s[0] and (r["valid_to"] is None or s[0] < r["valid_to"])
    assert all(sum(inside(r, s) for r in got) == 1 for s in sold)
    for r in got:
        own = [s for s in sold if inside(r, s)]
        assert (r["lines"], r["units"]) == (len(own), sum(s[3] for s in own))
        assert r["units_at_other_prices"] == sum(s[3] for s in own if s[2] != r["price"])
        for day in {s[0] for s in own}:  # the price is that of most units on each of its days
            units = Counter()
            for s in own:
                units[s[2]] += s[3] * (s[0] == day)
            assert min(units, key=lambda p: (-units[p], p)) == r["price"]


def test_merged_sketches_count_each_customer_once(spark):
    start = dt.date(2024, 1, 1)
    rows = [(None, str(start + dt.timedelta(d)), None, 1.0, 1, float(c * 7 % 20_000), None, None, None, 1.0, 1.0)
            for d in range(35) for c in range(d * 300, d * 300 + 1500)]
    exact = defaultdict(set)
    for r in rows:
        day = dt.date.fromisoformat(r[1])
        exact["week", day - dt.timedelta(day.weekday())].add(r[5])
        exact["month", day.replace(day=1)].add(r[5])
    got = approx.customers_by_period(approx.daily_customer_sketches(spark.createDataFrame(rows, CLEAN_SALES))).collect()
    assert {(r["period"], r["starts"]): r["customers_est"] for r in got} == {k: pytest.approx(len(v), rel=0.02) for k, v in exact.items()}
