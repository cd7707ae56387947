"""Publishing, refresh, upsert, incremental and streaming laws; plan shape."""

import datetime as dt
import posixpath

import pytest
from pyspark.sql import functions as F
from salesmith.plans import  upsert
from salesmith.plans.clean import clean_sales_frame, cleaning
from salesmith.sinks.publish import publish_snapshot
from salesmith.sources import tables
from salesmith.streaming import jobs as streams


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_publish_refuses_empty_and_keeps_previous(spark, small_tables, tmp_path):
    clean = clean_sales_frame(spark, small_tables)
    lake = str(tmp_path / "lake")
    table = "pub_test.clean_sales"
    assert publish_snapshot(clean, lake, table, version="v1")[0]
    before = spark.table(table).count()
    published, _ = publish_snapshot(clean.limit(0), lake, table, version="v2")
    assert not published
    assert spark.table(table).count() == before
    assert publish_snapshot(clean, lake, table, version="v1")[0]
    assert same_rows(spark.table(table), clean)


def test_upsert_is_idempotent(spark, small_tables):
    _, merged, orders = upsert.upsert_frames(spark, small_tables)
    restatements = tables.txn_restatements(spark, small_tables)
    new_rows = upsert.priced_batch_rows(
        upsert.latest_batches(restatements),
        tables.products(spark, small_tables),
        tables.shoppers(spark, small_tables),
        cleaning(spark, small_tables).rates,
    )
    again = upsert.merge_restatements(merged, new_rows, orders)
    assert same_rows(again, merged)
    twice = upsert.merge_restatements(merged, new_rows.unionByName(new_rows).distinct(), orders)
    assert same_rows(twice, merged)


def land_by_month(spark, tables_dir, table, time_col, folder):
    """Split a table into one landing file per month of ``time_col``, in time order."""
    df = tables.read_table(spark, tables_dir, table)
    months = sorted(r[0] for r in df.select(F.date_format(time_col, "yyyy-MM")).distinct().collect() if r[0])
    for i, month in enumerate(months):
        part = df.where(F.date_format(time_col, "yyyy-MM") == month).coalesce(1)
        part.write.mode("overwrite").parquet(posixpath.join(folder, "_staging", f"{i:03d}"))
    return months


def land_files(files, landing, start_index=0):
    """Copy files into a landing folder with increasing modification times (arrival order)."""
    import os
    import shutil
    import time

    now = time.time()
    for i, f in enumerate(files, start=start_index):
        target = f"{landing}/{i:03d}.parquet"
        shutil.copy(f, target)
        os.utime(target, (now - 100_000 + i, now - 100_000 + i))


def test_stream_rate_latest_ignores_arrival_order_and_copies(spark, small_tables, tmp_path):
    import glob
    import os

    staging = str(tmp_path / "payload_months")
    land_by_month(spark, small_tables, "rate_payloads", "FetchedAt", staging)
    files = sorted(glob.glob(f"{staging}/_staging/*/part-*.parquet"))
    landing = str(tmp_path / "payload_landing")
    os.makedirs(landing)
    land_files(list(reversed(files + files[:3])), landing)
    got = streams.stream_rate_latest(spark, small_tables, landing_dir=landing, max_files_per_trigger=2)
    whole = streams.stream_rate_latest(spark, small_tables)
    assert same_rows(got, whole)


def test_stream_upsert_tolerates_replays_and_out_of_order_batches(spark, small_tables, tmp_path):
    import glob
    import os

    staging = str(tmp_path / "batch_months")
    land_by_month(spark, small_tables, "txn_restatements", "BatchAt", staging)
    files = sorted(glob.glob(f"{staging}/_staging/*/part-*.parquet"))
    landing = str(tmp_path / "batch_landing")
    os.makedirs(landing)
    # Newest months land first, and two month files land a second time.
    land_files(list(reversed(files)) + files[:2], landing)
    got = streams.stream_upsert_restatements(spark, small_tables, landing_dir=landing, max_files_per_trigger=2)
    _, merged, _ = upsert.upsert_frames(spark, small_tables)
    assert same_rows(got, merged)


def test_stream_upsert_keeps_batches_that_span_micro_batches(spark, small_tables, tmp_path):
    batches = tables.txn_restatements(spark, small_tables)
    landing = str(tmp_path / "split_batches")
    batches.repartition(4, "ProductNo").write.parquet(landing)
    got = streams.stream_upsert_restatements(spark, small_tables, landing_dir=landing, max_files_per_trigger=1)
    assert same_rows(got, upsert.upsert_frames(spark, small_tables)[1])


def test_streams_accept_empty_tables(spark, small_tables, tmp_path):
    landing = str(tmp_path / "no_lines")
    tables.txn_lines(spark, small_tables).limit(0).write.parquet(landing)
    assert streams.stream_clean_sales(spark, small_tables, landing_dir=landing).count() == 0
    assert streams.stream_daily_revenue(spark, small_tables, landing_dir=landing).count() == 0
    assert streams.stream_quality_counts(spark, small_tables, landing_dir=landing).first()["initial_rows"] == 0


def test_stream_daily_revenue_with_large_allowance_equals_daily_revenue(spark, small_tables):
    from salesmith.operators import reports

    got = streams.stream_daily_revenue(spark, small_tables, allowed_days=10_000).select("date", "revenue_thb")
    expected = reports.daily_revenue(clean_sales_frame(spark, small_tables))
    got_d = {r[0]: r[1] for r in got.collect()}
    exp_d = {r[0]: r[1] for r in expected.collect()}
    assert got_d.keys() == exp_d.keys()
    assert all(got_d[k] == pytest.approx(exp_d[k]) for k in exp_d)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_plan_shape(spark, small_tables):
    run = cleaning(spark, small_tables)
    plan = _plan(run.clean)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_backfill_filters_reach_the_scan(spark, small_tables):
    cutoff = F.lit("2024-02-01").cast("timestamp_ntz")
    lines = tables.txn_lines(spark, small_tables).where(F.col("LoadedAt") < cutoff)
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "LoadedAt" in plan.split("PushedFilters")[1][:200]


def test_landed_response_files_feed_the_same_checks(spark, tmp_path):
    from salesmith.sources import rate_feed

    folder = tmp_path / "responses"
    folder.mkdir()
    # Made-up feed responses: one good, one with an impossible date.
    (folder / "a.json").write_text('[{"id": "x", "date": "2024-01-01", "gbp_thb": 44.5}]')
    (folder / "b.json").write_text('[{"id": "y", "date": "2024-02-30", "gbp_thb": 44.0}]')
    payloads = rate_feed.landed_response_files(spark, str(folder))
    audit = {r["reason"] for r in rate_feed.rate_payload_audit(payloads).collect()}
    assert audit == {None, "bad_date"}
    rows = rate_feed.ingest_rates(payloads).collect()
    assert [(str(r["rate_date"]), r["gbp_thb"]) for r in rows] == [("2024-01-01", 44.5)]


def test_format_output_date_only_touches_dates(spark):
    from salesmith.functions.columns import format_output_date

    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 23, 59), "x")], "date timestamp_ntz, other string")
    assert format_output_date(df).first()["date"] == "2024-03-01"
    text = spark.createDataFrame([("2024-03-01",)], "date string")
    assert format_output_date(text).first()["date"] == "2024-03-01"


def test_stream_daily_revenue_publishes_each_closed_day_once(spark, small_tables, tmp_path, monkeypatch):
    import glob
    import os

    from salesmith.streaming.jobs import _dirs

    monkeypatch.setattr("salesmith.streaming.clean_stream.COMPACT_EVERY", 2)
    staging = str(tmp_path / "lines_by_month")
    land_by_month(spark, small_tables, "txn_lines", "LoadedAt", staging)
    landing = str(tmp_path / "lines_landing")
    os.makedirs(landing)
    land_files(sorted(glob.glob(f"{staging}/_staging/*/part-*.parquet")), landing)
    final = streams.stream_daily_revenue(spark, small_tables, allowed_days=7, landing_dir=landing, max_files_per_trigger=2)
    sink, _ = _dirs(spark, "daily_revenue_7", small_tables, landing)
    days = spark.read.parquet(f"{sink}/days")
    assert days.count() == days.select("date").distinct().count()
    published = {r["date"]: (r["revenue_thb"], r["late_lines"]) for r in days.collect()}
    everything = {r["date"]: (r["revenue_thb"], r["late_lines"]) for r in final.collect()}
    assert published and set(published) <= set(everything)
    for day, (revenue, late) in published.items():
        # Revenue of a closed day is final; lines arriving later can only be late.
        assert revenue == pytest.approx(everything[day][0])
        assert late <= everything[day][1]


def test_rate_feed_fallback_respects_as_of(spark, small_tables):
    from salesmith.sources import rate_feed

    payloads = tables.rate_payloads(spark, small_tables)
    audit = rate_feed.rate_payload_audit(payloads)
    usable = audit.where("usable").orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc()).first()
    got = rate_feed.latest_fetch_rates(payloads, usable["fetched_at"])
    latest = audit.where(F.col("fetched_at") <= F.lit(usable["fetched_at"])).orderBy(
        F.col("fetched_at").desc(), F.col("fetch_id").desc()
    ).first()
    assert latest["fetch_id"] == usable["fetch_id"]
    assert got.count() == usable["records"]
    assert {r["fetch_id"] for r in got.collect()} == {usable["fetch_id"]}


def test_kept_rows_are_not_taken_for_a_later_table(spark, small_tables, tmp_path):
    """A job that keeps intermediate rows must not answer for a table that has changed since."""
    from salesmith.plans import dashboard

    folder = str(tmp_path / "tables")
    for name in ("txn_lines", "products", "shoppers", "rate_payloads"):
        spark.read.parquet(f"{small_tables}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    dashboard.country_share(spark, folder).collect()
    before = dashboard.kpi_headline(spark, folder).first()["orders"]
    half = spark.read.parquet(f"{small_tables}/txn_lines.parquet").where("LineSeq % 2 = 0")
    half.write.mode("overwrite").parquet(f"{folder}/txn_lines.parquet")
    assert dashboard.kpi_headline(spark, folder).first()["orders"] < before
