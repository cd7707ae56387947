"""Merge restatement batches into the clean table, replacing whole orders.

An order's restatement is the complete set of its lines after correction,
so a restated order is replaced as a unit: its old rows go, the rows of its
latest batch come in (priced and validated like any line). The merge is an
anti-join plus a union, which any Parquet table supports; the result is
written as a new version, never over the version being read.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmith.config import CLEAN_COLUMNS, FALLBACK_RATE
from salesmith.functions.columns import nulls_last_key
from salesmith.operators.enrich import join_daily_rate, join_dimensions, price_in_thb, project_source
from salesmith.plans.clean import clean_rows, cleaning, keyed_lines, with_clean_sales
from salesmith.session import fresh_work_path
from salesmith.sinks.files import kept, stage
from salesmith.sources import rate_feed, tables

log = logging.getLogger(__name__)

# Order of the kept batch row within (TransactionNo, ProductNo).
BATCH_ORDER_COLUMNS = (
    "batch_at", "quantity", "price", "fetch_id", "position", "product_name", "customer_name", "customer_country", "customer_id", "date",
)


def latest_batches(restatements: DataFrame) -> DataFrame:
    """Rows of each order's latest batch (largest BatchNo); null order ids ignored."""
    rows = restatements.where(F.col("TransactionNo").isNotNull())
    latest = rows.groupBy("TransactionNo").agg(F.max("BatchNo").alias("_latest"))
    return rows.join(latest, (rows["TransactionNo"] == latest["TransactionNo"]) & (rows["BatchNo"] == latest["_latest"]), "left_semi")


def restated_orders(restatements: DataFrame) -> DataFrame:
    """``transaction_id`` and ``latest_batch`` of every restated order."""
    return (
        restatements.where(F.col("TransactionNo").isNotNull())
        .groupBy(F.col("TransactionNo").alias("transaction_id"))
        .agg(F.max("BatchNo").alias("latest_batch"))
    )


def priced_batch_rows(batch: DataFrame, products: DataFrame, shoppers: DataFrame, rates: DataFrame, fallback_rate: float = FALLBACK_RATE) -> DataFrame:
    """Batch lines joined, priced and deduplicated like source lines: valid first rows only."""
    lines = batch.withColumn("LineSeq", F.lit(None).cast("bigint"))
    joined = join_dimensions(lines, products, shoppers)
    projected = project_source(joined, [F.col("BatchAt").alias("batch_at")])
    priced = price_in_thb(join_daily_rate(projected, rates), fallback_rate)
    return clean_rows(keyed_lines(priced, nulls_last_key(*BATCH_ORDER_COLUMNS)))


def merge_restatements(clean: DataFrame, new_rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Rows of orders never restated, plus the new rows of restated ones."""
    kept = clean.join(orders.select("transaction_id"), "transaction_id", "left_anti")
    return kept.select(*CLEAN_COLUMNS).unionByName(new_rows.select(*CLEAN_COLUMNS))


def upsert_frames(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(old clean rows, merged rows, restated orders) of ``tables_dir``, lazily.

    The old clean rows feed both the merge and the before/after figures, so
    they are written once.
    """
    run = cleaning(spark, tables_dir)
    old = run.clean.transform(kept)
    restatements = tables.txn_restatements(spark, tables_dir)
    new_rows = priced_batch_rows(
        latest_batches(restatements),
        tables.products(spark, tables_dir),
        tables.shoppers(spark, tables_dir),
        run.rates,
    )
    orders = restated_orders(restatements)
    return old, merge_restatements(old, new_rows, orders), orders


def upsert_transactions(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The clean table with restated orders replaced, written as a new version.

    Replaced, added and removed orders are counted from the written version.
    """
    old, merged, orders = upsert_frames(spark, tables_dir)
    written = stage(merged, output_path or fresh_work_path(spark, "upserts"))
    old_ids = old.join(orders, "transaction_id", "left_semi").select("transaction_id").distinct().withColumn("_old", F.lit(True))
    new_ids = written.join(orders, "transaction_id", "left_semi").select("transaction_id").distinct().withColumn("_new", F.lit(True))
    status = orders.join(old_ids, "transaction_id", "left").join(new_ids, "transaction_id", "left")
    counts = status.agg(
        F.count_if(F.col("_old") & F.col("_new")).alias("replaced"),
        F.count_if(F.col("_old").isNull() & F.col("_new")).alias("added"),
        F.count_if(F.col("_old") & F.col("_new").isNull()).alias("removed"),
    ).first()
    log.info("upsert: %s", counts.asDict())
    return written


def restatement_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per restated order: latest batch, and lines and THB total before and after the merge."""
    old, merged, orders = upsert_frames(spark, tables_dir)

    def totals(rows: DataFrame, lines: str, thb: str) -> DataFrame:
        return rows.join(orders.select("transaction_id"), "transaction_id", "left_semi").groupBy("transaction_id").agg(
            F.count(F.lit(1)).cast("bigint").alias(lines), F.sum("thb_amount").alias(thb)
        )

    out = orders.join(totals(old, "old_lines", "old_thb"), "transaction_id", "left").join(
        totals(merged, "new_lines", "new_thb"), "transaction_id", "left"
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        "transaction_id",
        "latest_batch",
        F.coalesce("old_lines", zero).alias("old_lines"),
        F.coalesce("new_lines", zero).alias("new_lines"),
        "old_thb",
        "new_thb",
        F.coalesce("old_lines", zero).eqNullSafe(zero).alias("is_new"),
    )


def restatement_replay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches delivered more than once: rows of each delivery, whether all are identical, and rows merged from the batch.

    Deliveries are identical if every distinct row occurs equally often in each,
    in any order. The merged rows are those of orders whose latest batch it is.
    """
    landings = tables.restatement_landings(spark, tables_dir)
    fields = [c for c in landings.columns if c not in ("DeliveryNo", "DeliveredAt", "BatchNo")]
    per_row = landings.groupBy("BatchNo", "DeliveryNo", *fields).agg(F.count(F.lit(1)).alias("n")).transform(kept)
    deliveries = (
        per_row.groupBy("BatchNo", "DeliveryNo").agg(F.sum("n").alias("n"))
        .groupBy("BatchNo").agg(F.array_sort(F.collect_list(F.struct("DeliveryNo", "n"))).alias("sizes"))
        .where(F.size("sizes") > 1)
    )
    same = per_row.groupBy("BatchNo", *fields).agg(F.count(F.lit(1)).alias("found_in"), F.min("n").alias("least"), F.max("n").alias("most"))
    same = same.groupBy("BatchNo").agg(F.min("found_in").alias("found_in"), F.bool_and(F.col("least") == F.col("most")).alias("equally_often"))

    restatements = tables.txn_restatements(spark, tables_dir)
    new_rows = priced_batch_rows(
        latest_batches(restatements),
        tables.products(spark, tables_dir),
        tables.shoppers(spark, tables_dir),
        rate_feed.ingest_rates(tables.rate_payloads(spark, tables_dir)),
    )
    merged = new_rows.join(restated_orders(restatements), "transaction_id").groupBy(F.col("latest_batch").alias("BatchNo")).agg(F.count(F.lit(1)).alias("merged"))
    return deliveries.join(same, "BatchNo").join(merged, "BatchNo", "left").select(
        F.col("BatchNo").alias("batch_no"),
        F.col("sizes.n").alias("row_counts"),
        ((F.col("found_in") == F.size("sizes")) & F.col("equally_often")).alias("identical"),
        F.coalesce("merged", F.lit(0)).cast("bigint").alias("merged_rows"),
    )


# Reference SQL (DuckDB) of the jobs above, over views of the source tables.
_MERGE_CTES = r""",
rs AS (SELECT * FROM txn_restatements WHERE TransactionNo IS NOT NULL),
latest AS (SELECT TransactionNo, max(BatchNo) AS latest_batch FROM rs GROUP BY TransactionNo),
lb AS (SELECT rs.* FROM rs JOIN latest l ON rs.TransactionNo = l.TransactionNo AND rs.BatchNo = l.latest_batch),
bx AS (
  SELECT lb.TransactionNo AS transaction_id, lb.Date AS date, lb.ProductNo AS product_id, lb.Price AS price,
         lb.Quantity AS quantity, lb.CustomerNo AS customer_id, p.ProductName AS product_name,
         s.Country AS customer_country, s.Name AS customer_name, lb.Price * lb.Quantity AS total_amount,
         strftime(lb.Date, '%Y-%m-%d') AS join_date, lb.BatchAt AS batch_at
  FROM lb LEFT JOIN products p ON lb.ProductNo = p.ProductNo LEFT JOIN shoppers s ON lb.CustomerNo = s.CustomerNo
), bp AS (
  SELECT bx.*, r.fetch_id, r.position, bx.total_amount * coalesce(r.gbp_thb, 42.0) AS thb_amount
  FROM bx LEFT JOIN rate_records r ON CAST(bx.date AS DATE) IS NOT DISTINCT FROM r.rate_date
), br AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id, product_id
    ORDER BY batch_at NULLS LAST, quantity NULLS LAST, price NULLS LAST, fetch_id NULLS LAST, position NULLS LAST,
             product_name NULLS LAST, customer_name NULLS LAST, customer_country NULLS LAST,
             customer_id NULLS LAST, date NULLS LAST) AS rn
  FROM bp
), new_rows AS (
  SELECT transaction_id, join_date AS date, product_id, price, quantity, customer_id, product_name,
         customer_country, customer_name, total_amount, thb_amount
  FROM br WHERE rn = 1 AND price >= 0 AND transaction_id IS NOT NULL AND date IS NOT NULL
), merged AS (
  SELECT * FROM clean_sales c WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.TransactionNo = c.transaction_id)
  UNION ALL SELECT * FROM new_rows
)"""

UPSERT_TRANSACTIONS_SQL = with_clean_sales(_MERGE_CTES + "\nSELECT * FROM merged")

RESTATEMENT_DIFF_SQL = with_clean_sales(
    _MERGE_CTES
    + """
SELECT l.TransactionNo AS transaction_id, l.latest_batch,
       CAST((SELECT count(*) FROM clean_sales c WHERE c.transaction_id = l.TransactionNo) AS BIGINT) AS old_lines,
       CAST((SELECT count(*) FROM merged m WHERE m.transaction_id = l.TransactionNo) AS BIGINT) AS new_lines,
       (SELECT sum(thb_amount) FROM clean_sales c WHERE c.transaction_id = l.TransactionNo) AS old_thb,
       (SELECT sum(thb_amount) FROM merged m WHERE m.transaction_id = l.TransactionNo) AS new_thb,
       (SELECT count(*) FROM clean_sales c WHERE c.transaction_id = l.TransactionNo) = 0 AS is_new
FROM latest l"""
)

RESTATEMENT_REPLAY_REPORT_SQL = with_clean_sales(
    _MERGE_CTES
    + """, d AS (
  SELECT BatchNo, DeliveryNo, count(*) AS n,
         list_sort(list(hash(BatchAt, TransactionNo, Date, ProductNo, CustomerNo, Price, Quantity))) AS content
  FROM restatement_landings GROUP BY BatchNo, DeliveryNo
), m AS (
  SELECT l.latest_batch, count(*) AS merged_rows FROM merged JOIN latest l ON merged.transaction_id = l.TransactionNo GROUP BY 1
)
SELECT d.BatchNo AS batch_no, CAST(list(d.n ORDER BY d.DeliveryNo) AS BIGINT[]) AS row_counts,
       count(DISTINCT d.content) = 1 AS identical, CAST(coalesce(any_value(m.merged_rows), 0) AS BIGINT) AS merged_rows
FROM d LEFT JOIN m ON d.BatchNo = m.latest_batch GROUP BY d.BatchNo HAVING count(*) >= 2"""
)
