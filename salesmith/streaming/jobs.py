"""Streaming jobs, runnable against a tables folder or a landing folder.

Each job starts a Structured Streaming query with a checkpoint below the
shared folder, drains the available input (``availableNow``) and returns the
result table it maintains. Calling a job again resumes from its checkpoint;
with no new input it returns the same table. Pass ``landing_dir`` to stream
files landing there instead of the table file of ``tables_dir``.
"""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmith.operators.enrich import first_products, first_rates, first_shoppers
from salesmith.plans.clean import CLEAN_SALES_SQL, QUALITY_SUMMARY_SQL, cleaning, with_clean_sales
from salesmith.plans.upsert import UPSERT_TRANSACTIONS_SQL, latest_batches, merge_restatements, priced_batch_rows, restated_orders
from salesmith.schemas import CLEAN_SALES, RATE_PAYLOADS, TXN_LINES, TXN_RESTATEMENTS
from salesmith.session import work_path
from salesmith.sinks.files import is_folder, kept, path_exists
from salesmith.sources import rate_feed, tables
from salesmith.streaming import clean_stream
from salesmith.streaming.sources import file_stream


def _dirs(spark: SparkSession, name: str, tables_dir: str, landing_dir: str | None) -> tuple[str, str]:
    tag = hashlib.sha1(f"{tables_dir}|{landing_dir}".encode()).hexdigest()[:12]
    root = work_path(spark, "streams_v3", name, tag)  # progress saved below "streams" and "streams_v2" has a state
    return f"{root}/sink", f"{root}/checkpoint"


def _source(spark, tables_dir, landing_dir, table, schema, max_files_per_trigger):
    if landing_dir:
        return file_stream(spark, landing_dir, schema, None, max_files_per_trigger)
    path = tables.table_path(tables_dir, table)
    if is_folder(spark, path):
        return file_stream(spark, path, schema, None, max_files_per_trigger)
    return file_stream(spark, tables_dir, schema, f"{table}.parquet", max_files_per_trigger)


def _run_keyed_stream(spark, tables_dir, name, write_batch, landing_dir, max_files_per_trigger, on_epoch=None) -> str:
    """Drain the stream of lines into the log that ``write_batch`` keeps for the job; returns the sink folder."""
    sink, checkpoint = _dirs(spark, name, tables_dir, landing_dir)
    lines = _source(spark, tables_dir, landing_dir, "txn_lines", TXN_LINES, max_files_per_trigger)
    dimensions = clean_stream.Dimensions(
        kept(first_products(tables.products(spark, tables_dir))),
        kept(first_shoppers(tables.shoppers(spark, tables_dir))),
        kept(first_rates(rate_feed.ingest_rates(tables.rate_payloads(spark, tables_dir)))),
    )

    def write(batch: DataFrame, epoch_id: int) -> None:
        write_batch(batch, epoch_id, sink, dimensions)

    clean_stream.run_stream(lines, write, sink, checkpoint, on_epoch)
    return sink


def stream_clean_sales(
    spark: SparkSession, tables_dir: str, landing_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Clean sales kept current from a stream of source lines."""
    sink = _run_keyed_stream(spark, tables_dir, "clean_sales", clean_stream.write_clean_lines, landing_dir, max_files_per_trigger)
    return clean_stream.clean_table(spark, sink, spark.createDataFrame([], CLEAN_SALES))


def stream_quality_counts(
    spark: SparkSession, tables_dir: str, landing_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running quality counts of the streamed cleaning."""
    sink = _run_keyed_stream(spark, tables_dir, "quality_counts", clean_stream.write_keys, landing_dir, max_files_per_trigger)
    return clean_stream.quality_table(spark, sink)


def stream_daily_revenue(
    spark: SparkSession,
    tables_dir: str,
    allowed_days: int = 7,
    landing_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily revenue counting only lines loaded within ``allowed_days`` of their sale day.

    Closed days are published after each micro-batch; the returned table
    covers every day seen so far.
    """

    name = f"daily_revenue_{allowed_days}"
    sink, _ = _dirs(spark, name, tables_dir, landing_dir)

    def close_days(session, epoch_id):
        clean_stream.emit_closed_days(session, epoch_id, sink, allowed_days)

    write_batch = partial(clean_stream.write_revenue_lines, allowed_days=allowed_days)
    _run_keyed_stream(spark, tables_dir, name, write_batch, landing_dir, max_files_per_trigger, close_days)
    firsts = clean_stream.latest_firsts(spark, sink)
    if firsts is None:
        return spark.createDataFrame([], "date string, revenue_thb double, late_lines bigint")
    return clean_stream.daily_revenue_with_lateness(firsts)


def stream_rate_latest(
    spark: SparkSession, tables_dir: str, landing_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Most recent usable rate per day, from payloads streaming in any order.

    The state holds one record per day: the maximum of (FetchedAt, FetchId,
    position), which landed copies and late arrivals cannot disturb.
    """
    sink, checkpoint = _dirs(spark, "rate_latest", tables_dir, landing_dir)
    payloads = _source(spark, tables_dir, landing_dir, "rate_payloads", RATE_PAYLOADS, max_files_per_trigger)
    latest = rate_feed.best_rate_per_day(payloads)

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/epoch={epoch_id}")

    query = (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not path_exists(spark, sink):
        return spark.createDataFrame([], "rate_date date, gbp_thb double, fetch_id bigint")
    best = spark.read.parquet(sink).groupBy("rate_date").agg(F.max("best").alias("best"))
    return best.select("rate_date", F.col("best.gbp_thb").alias("gbp_thb"), F.col("best.fetch_id").alias("fetch_id"))


def stream_upsert_restatements(
    spark: SparkSession, tables_dir: str, landing_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Apply restatement batches as they arrive, in any order, each at most once.

    Every micro-batch appends its rows to a log, in its own epoch folder that a
    replay overwrites. An order's newest batch is chosen when the log is read,
    so a batch may arrive late, twice or spread over several micro-batches.
    """
    sink, checkpoint = _dirs(spark, "restatement_merge", tables_dir, landing_dir)
    batches = _source(spark, tables_dir, landing_dir, "txn_restatements", TXN_RESTATEMENTS, max_files_per_trigger)

    def append(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/epoch={epoch_id}")

    query = (
        batches.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    run = cleaning(spark, tables_dir)
    if not path_exists(spark, sink):
        return run.clean
    landed = spark.read.schema(TXN_RESTATEMENTS).parquet(sink).select(*TXN_RESTATEMENTS.fieldNames())
    products, shoppers = tables.products(spark, tables_dir), tables.shoppers(spark, tables_dir)
    new_rows = priced_batch_rows(latest_batches(landed), products, shoppers, run.rates)
    return merge_restatements(run.clean, new_rows, restated_orders(landed))


# Reference SQL (DuckDB): the final state of each stream, stated over the source tables.
STREAM_RATE_LATEST_SQL = f"""WITH {rate_feed.RATE_CHECK_CTES},
rr AS (SELECT r.*, p.FetchedAt FROM rate_records r JOIN rp_distinct p ON p.FetchId = r.fetch_id
       WHERE r.rate_date IS NOT NULL AND r.gbp_thb IS NOT NULL),
x AS (SELECT *, row_number() OVER (PARTITION BY rate_date ORDER BY FetchedAt DESC, fetch_id DESC, position DESC) AS rn FROM rr)
SELECT rate_date, gbp_thb, fetch_id FROM x WHERE rn = 1"""

STREAM_DAILY_REVENUE_SQL = with_clean_sales(
    """, k AS (SELECT join_date AS date, thb_amount,
       loaded_at < CAST(CAST(join_date AS DATE) AS TIMESTAMP) + INTERVAL 8 DAY AS on_time
FROM sales_ranked WHERE rn = 1 AND price >= 0 AND transaction_id IS NOT NULL AND date IS NOT NULL)
SELECT date, sum(thb_amount) FILTER (WHERE on_time) AS revenue_thb,
       CAST(count(*) FILTER (WHERE NOT on_time) AS BIGINT) AS late_lines
FROM k GROUP BY date HAVING count(*) FILTER (WHERE on_time) > 0"""
)

STREAM_CLEAN_SALES_SQL = CLEAN_SALES_SQL
STREAM_QUALITY_COUNTS_SQL = QUALITY_SUMMARY_SQL
STREAM_UPSERT_RESTATEMENTS_SQL = UPSERT_TRANSACTIONS_SQL
