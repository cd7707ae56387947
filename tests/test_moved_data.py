"""Jobs over large tables move, keep and write only what they need."""

import pytest

from salesmith.operators import approx, dedup, reports
from salesmith.plans.clean import clean_extract, clean_sales_frame
from salesmith.schemas import RATES
from salesmith.sinks.files import kept, subfolders
from salesmith.sources import tables
from salesmith.streaming import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(("job", "name", "log"), [
    (jobs.stream_quality_counts, "quality_counts", "keys"),
    (jobs.stream_daily_revenue, "daily_revenue_7", "firsts"),
])
def test_streams_keep_only_the_log_they_read_and_do_not_move_it_again(spark, small_tables, job, name, log):
    result = job(spark, small_tables)
    sink, checkpoint = jobs._dirs(spark, name, small_tables, None)
    assert "state" not in subfolders(spark, checkpoint)  # the log is all that is stored of earlier lines
    assert {"keys", "firsts"} & set(subfolders(spark, sink)) == {log}
    assert "hashpartitioning(_k0" not in plan(result) and "hashpartitioning(transaction_id" not in plan(result)


def test_only_lines_of_repeated_keys_are_compared(spark, monkeypatch):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4), (None, 5)], "key string, seq int")
    written = []
    monkeypatch.setattr(dedup, "kept", lambda df: written.append(df.count()) or df)
    assert sorted(r["seq"] for r in dedup.losers_of_dedup(rows, ["key"], "seq").collect()) == [2, 5]
    assert written == [4]


def test_sampling_sends_strata_to_the_rows(spark, small_tables):
    sample = approx.stratified_sample(clean_sales_frame(spark, small_tables), "customer_country", 0.1)
    assert "SortMergeJoin" not in plan(sample)


def test_cube_counts_orders_without_copying_lines_for_each_level(spark, small_tables):
    assert "Expand" not in plan(reports.sales_cube(clean_sales_frame(spark, small_tables)))


def test_each_column_of_the_extract_is_moved_once(spark):
    extract = spark.createDataFrame([], """line_seq bigint, transaction_id string, date timestamp_ntz, product_id string, price double,
        quantity bigint, customer_id double, product_name string, customer_country string, customer_name string, total_amount double, join_date string""")
    keyed = clean_extract(extract, spark.createDataFrame([], RATES)).keyed
    smallest = keyed._jdf.queryExecution().analyzed().toString().split("min(struct(")[1].split("AS first")[0]
    assert smallest.count("product_name,") == 1 and "row" not in smallest


def test_streamed_revenue_stores_results_and_counts_only_first_lines(spark, small_tables, tmp_path):
    # Made-up lines: the second file repeats a key of the first one in another month, beside a new order.
    landing, row = str(tmp_path / "landing"), "{}L LineSeq, '{}' TransactionNo, timestamp_ntz'{} 10:00' Date, 'p' ProductNo, 1D CustomerNo, 2D Price, 3L Quantity, timestamp_ntz'{} 11:00' LoadedAt"
    files = [[(1, "a", "2024-01-10", "2024-01-10")], [(2, "a", "2024-03-05", "2024-03-05"), (3, "b", "2024-03-06", "2024-03-06")], [(4, "c", "2024-05-01", "2024-05-01")]]
    for lines in files:
        spark.sql(" UNION ALL ".join(f"SELECT {row.format(*line)}" for line in lines)).coalesce(1).write.mode("append").parquet(landing)
        result = jobs.stream_daily_revenue(spark, small_tables, landing_dir=landing)
    assert sorted(r["date"] for r in result.collect()) == ["2024-01-10", "2024-03-06", "2024-05-01"]
    sink, _ = jobs._dirs(spark, "daily_revenue_7", small_tables, landing)
    assert sorted(r["date"] for r in spark.read.parquet(f"{sink}/days").collect()) == ["2024-01-10", "2024-03-06"]
    stored = spark.read.parquet(f"{sink}/firsts").columns
    assert {"price", "quantity", "customer_name"}.isdisjoint(stored) and "thb_amount" in stored
