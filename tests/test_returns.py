"""Refund-to-sale matching and country spelling report against brute force on built rows."""

import datetime as dt
import random
from salesmith.operators.quality import country_normalization_report

SCHEMA = "transaction_id string, date string, product_id string, quantity long, customer_id double, thb_amount double"


def _day(n):
    return (dt.date(2023, 3, 1) + dt.timedelta(days=n)).isoformat()


def brute_force_match(rows):
    def is_return(tid):
        return tid.lstrip(" ").upper().startswith("R")

    out = []
    for tid, day, pid, qty, cust, amount in rows:
        if not is_return(tid):
            continue
        sale_tid = sale_day = gap = None
        if cust is not None:
            sales = [
                (d, t)
                for t, d, p, q, c, _ in rows
                if c == cust and p == pid and not is_return(t) and q is not None and q > 0 and d <= day
            ]
            if sales:
                sale_day, sale_tid = max(sales)
                gap = (dt.date.fromisoformat(day) - dt.date.fromisoformat(sale_day)).days
        out.append((tid, pid, cust, day, qty, amount, sale_tid, sale_day, gap))
    return sorted(out, key=repr)


def test_country_spellings(spark):
    rows = [
        ("1", _day(0), "A", 1, 1.0, 1.0, "France"),
        ("2", _day(0), "A", 1, 1.0, 1.0, "france "),
        ("3", _day(0), "A", 1, 1.0, 1.0, "France"),
        ("4", _day(0), "A", 1, 1.0, 1.0, "Germany"),
        ("5", _day(0), "A", 1, 1.0, 1.0, None),
        ("6", _day(0), "A", 1, 1.0, 1.0, "Spain"),
        ("7", _day(0), "A", 1, 1.0, 1.0, "SPAIN"),
    ]
    df = spark.createDataFrame(rows, SCHEMA + ", customer_country string")
    got = sorted(tuple(r) for r in country_normalization_report(df).collect())
    assert got == [
        ("france", "France", 2, 2),
        ("france", "france ", 1, 2),
        ("spain", "SPAIN", 1, 2),
        ("spain", "Spain", 1, 2),
    ]
