"""Snapshots of several days: revisions of monthly revenue, change feeds, and CSV files read as written."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F
from salesmith.plans.clean import cleaning_from_frames
from salesmith.plans.revisions import changes_between, revenue_revisions, run_history, snapshot_changes
from salesmith.schemas import CLEAN_SALES
from salesmith.sources import tables


def monthly(clean):
    return clean.groupBy(F.substring("date", 1, 7).alias("month")).agg(F.count("*").alias("lines"), F.sum("thb_amount").alias("revenue_thb"))


def test_changes_between_two_tables(spark):
    def table(*rows):
        return spark.createDataFrame([(*r, 2.0, None, None, "shop", None, None, None, None) for r in rows], CLEAN_SALES)

    old, new = table(("1", "2024-01-01", None), ("2", "2024-01-01", "a"), ("3", "2024-01-01", "a")), table(("1", "2024-01-02", None), ("3", "2024-01-01", "a"), ("4", "2024-01-01", "a"))
    found = {r["transaction_id"]: (r["change"], r["changed_columns"], r["date"]) for r in changes_between(old, new).collect()}
    assert found == {"1": ("changed", ["date"], "2024-01-02"), "2": ("removed", [], "2024-01-01"), "4": ("added", [], "2024-01-01")}
    assert changes_between(old, old).count() == 0


def test_run_history_equals_cleaning_again_on_each_day(spark, odd_tables):
    history = {r["run_day"]: tuple(r)[1:] for r in run_history(spark, odd_tables).collect()}
    days = sorted(history)
    assert len(days) == (days[-1] - days[0]).days + 1
    source = [tables.read_table(spark, odd_tables, n) for n in ("txn_lines", "products", "shoppers", "rate_payloads")]
    for day in (days[0], days[40], days[211], days[-1]):
        end = F.lit(str(day + dt.timedelta(days=1))).cast("timestamp_ntz")
        seen = [source[0].where(F.col("LoadedAt") < end), *source[1:3], source[3].where(F.col("FetchedAt") < end)]
        assert history[day] == tuple(cleaning_from_frames(*seen).quality.first()), day
