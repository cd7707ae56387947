"""The whole project from nothing: seed the sources, run the daily job on them, fill the dashboard."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmith.config import CLEAN_COLUMNS
from salesmith.operators.enrich import extract_sales
from salesmith.plans.clean import Cleaning, clean_extract, with_clean_sales
from salesmith.plans.dashboard import publish_panels
from salesmith.plans.seeding import DEFAULT_SEED_SHIFT_DAYS, write_seeded_tables
from salesmith.session import work_path
from salesmith.sinks.files import kept
from salesmith.sinks.publish import publish_snapshot
from salesmith.sources import rate_feed, tables

log = logging.getLogger(__name__)

# Exported lines have no row id, so their own values say which one of a key comes first.
LINE_ORDER = ("date", "customer_id", "price", "quantity")


def seeded_project_run(
    spark: SparkSession, tables_dir: str, shift_days: int = DEFAULT_SEED_SHIFT_DAYS, salt: str | None = None, root: str | None = None, table: str = "sales.seeded_sales"
) -> DataFrame:
    """Seed the source tables from the flat export, clean and publish them; the published table's rows.

    Every customer gets an invented name. The quality counts go to the log, and
    the dashboard panels to ``<table>_dashboard``, from the rows that were published.
    """
    root = root or work_path(spark, "seeded_project")
    lines, products, customers = write_seeded_tables(spark, tables_dir, f"{root}/sources", shift_days, salt)
    extract = extract_sales(lines.withColumn("LineSeq", F.lit(None).cast("bigint")), products, customers)
    rates = rate_feed.ingest_rates(tables.rate_payloads(spark, tables_dir))
    run = clean_extract(extract, rates, line_order=LINE_ORDER)
    run = Cleaning(rates, run.keyed.transform(kept))
    log.info("quality: %s", run.quality.first().asDict())
    published, _ = publish_snapshot(run.clean, f"{root}/lake", table)
    if not published:
        log.warning("the export holds no valid sales; %s is not published", table)
        return run.clean
    publish_panels(run.kept, f"{root}/dashboard", f"{table}_dashboard")
    return spark.table(table).select(*CLEAN_COLUMNS)


# Reference SQL (DuckDB) of the published rows without their invented customer names.
SEEDED_PROJECT_RUN_SQL = with_clean_sales(
    rf""", f AS (
  SELECT TransactionNo, try_strptime(Date, '%m/%d/%Y') + INTERVAL {DEFAULT_SEED_SHIFT_DAYS} DAY AS Date, ProductNo, ProductName, CAST(Price AS DOUBLE) AS Price,
         CAST(Quantity AS BIGINT) AS Quantity, TRY_CAST(nullif(CustomerNo, 'NaN') AS DOUBLE) AS CustomerNo, Country
  FROM flat_export
  WHERE regexp_full_match(Date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND try_strptime(Date, '%m/%d/%Y') IS NOT NULL
    AND regexp_full_match(Price, '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(Quantity, '-?[0-9]+')
    AND (CustomerNo IN ('', 'NaN') OR regexp_full_match(CustomerNo, '-?[0-9]+(\.[0-9]+)?'))
), p AS (
  SELECT ProductNo, ProductName FROM f GROUP BY ProductNo, ProductName QUALIFY row_number() OVER (PARTITION BY ProductNo ORDER BY count(*) DESC, ProductName) = 1
), c AS (
  SELECT CustomerNo, Country FROM f GROUP BY CustomerNo, Country QUALIFY row_number() OVER (PARTITION BY CustomerNo ORDER BY count(*) DESC, Country) = 1
), j AS (
  SELECT f.* EXCLUDE (ProductName, Country), p.ProductName, c.Country, r.gbp_thb,
         row_number() OVER (PARTITION BY TransactionNo, f.ProductNo ORDER BY f.Date, f.CustomerNo NULLS LAST, Price, Quantity, r.fetch_id NULLS LAST, r.position NULLS LAST) AS n
  FROM f JOIN p ON f.ProductNo = p.ProductNo LEFT JOIN c ON f.CustomerNo = c.CustomerNo LEFT JOIN rate_records r ON CAST(f.Date AS DATE) = r.rate_date
)
SELECT TransactionNo AS transaction_id, strftime(Date, '%Y-%m-%d') AS date, ProductNo AS product_id, Price AS price, Quantity AS quantity,
       CustomerNo AS customer_id, ProductName AS product_name, Country AS customer_country, Price * Quantity AS total_amount,
       Price * Quantity * coalesce(gbp_thb, 42.0) AS thb_amount
FROM j WHERE n = 1 AND Price >= 0"""
)
