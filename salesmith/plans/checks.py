"""Data-quality jobs over the raw source tables and the rate feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmith.operators import quality, reports
from salesmith.plans.clean import clean_sales_frame, with_clean_sales
from salesmith.session import work_path
from salesmith.sinks.files import stage
from salesmith.sources import rate_feed, tables


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_line_report(tables.txn_lines(spark, tables_dir))


def orphan_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_products(tables.txn_lines(spark, tables_dir), tables.products(spark, tables_dir))


def orphan_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_customers(tables.txn_lines(spark, tables_dir), tables.shoppers(spark, tables_dir))


def product_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.product_key_conflicts(tables.products(spark, tables_dir))


def customer_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.customer_key_conflicts(tables.shoppers(spark, tables_dir))


def near_miss_product_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.near_miss_product_codes(tables.txn_lines(spark, tables_dir), tables.products(spark, tables_dir))


def product_master(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The product master table, written as Parquet: one name for every spelling of a code."""
    master = quality.product_master(tables.products(spark, tables_dir), tables.txn_lines(spark, tables_dir))
    return stage(master, output_path or work_path(spark, "product_master"))


def late_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_line_report(tables.txn_lines(spark, tables_dir))


def rate_day_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rate_day_conflicts(rate_feed.ingest_rates(tables.rate_payloads(spark, tables_dir)))


def country_normalization_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country spellings of the clean sales that split one country on the dashboard map."""
    return quality.country_normalization_report(clean_sales_frame(spark, tables_dir))


def rate_feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly coverage of days by a usable rate and the count of rejected fetches, for alerting."""
    payloads = tables.rate_payloads(spark, tables_dir)
    return quality.rate_feed_health(rate_feed.checked_payloads(payloads), rate_feed.ingest_rates(payloads))


# Reference SQL (DuckDB) of the jobs above, over views of the source tables.
DUPLICATE_LINE_REPORT_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY TransactionNo, ProductNo ORDER BY LineSeq) AS rn,
         first_value(LineSeq) OVER (PARTITION BY TransactionNo, ProductNo ORDER BY LineSeq) AS kept
  FROM txn_lines
), f AS (SELECT * FROM r WHERE rn = 1)
SELECT r.LineSeq AS line_seq, r.TransactionNo AS transaction_id, r.ProductNo AS product_id,
       r.kept AS kept_line_seq,
       (r.LineSeq IS NOT DISTINCT FROM f.LineSeq AND r.TransactionNo IS NOT DISTINCT FROM f.TransactionNo
        AND r.Date IS NOT DISTINCT FROM f.Date AND r.ProductNo IS NOT DISTINCT FROM f.ProductNo
        AND r.CustomerNo IS NOT DISTINCT FROM f.CustomerNo AND r.Price IS NOT DISTINCT FROM f.Price
        AND r.Quantity IS NOT DISTINCT FROM f.Quantity AND r.LoadedAt IS NOT DISTINCT FROM f.LoadedAt) AS exact_copy
FROM r JOIN f ON r.TransactionNo IS NOT DISTINCT FROM f.TransactionNo AND r.ProductNo IS NOT DISTINCT FROM f.ProductNo
WHERE r.rn > 1"""

ORPHAN_PRODUCTS_SQL = """
SELECT ProductNo AS product_no, CAST(count(*) AS BIGINT) AS lines, min(Date) AS first_sale
FROM txn_lines t WHERE ProductNo IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.ProductNo = t.ProductNo)
GROUP BY ProductNo"""

ORPHAN_CUSTOMERS_SQL = """
SELECT CustomerNo AS customer_no, CAST(count(*) AS BIGINT) AS lines, min(Date) AS first_sale
FROM txn_lines t WHERE CustomerNo IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.CustomerNo = t.CustomerNo)
GROUP BY CustomerNo"""

PRODUCT_KEY_CONFLICTS_SQL = """
SELECT ProductNo AS product_no, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT ProductName) AS BIGINT) AS distinct_names,
       list_sort(list_distinct(list(ProductName))) AS names
FROM products GROUP BY ProductNo HAVING count(*) >= 2"""

CUSTOMER_KEY_CONFLICTS_SQL = """
SELECT CustomerNo AS customer_no, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT Country) AS BIGINT) AS distinct_countries,
       CAST(count(DISTINCT Name) AS BIGINT) AS distinct_names,
       list_sort(list_distinct(list(Country))) AS countries
FROM shoppers GROUP BY CustomerNo HAVING count(*) >= 2"""

NEAR_MISS_PRODUCT_CODES_SQL = """
WITH o AS (
  SELECT ProductNo AS product_no, count(*) AS lines FROM txn_lines t
  WHERE ProductNo IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.ProductNo = t.ProductNo)
  GROUP BY ProductNo
), c AS (SELECT DISTINCT ProductNo AS matched_code FROM products)
SELECT o.product_no, c.matched_code, CAST(o.lines AS BIGINT) AS lines FROM o JOIN c
  ON upper(regexp_replace(o.product_no, '^\\s+|\\s+$', '', 'g')) = upper(regexp_replace(c.matched_code, '^\\s+|\\s+$', '', 'g'))"""

PRODUCT_MASTER_SQL = r"""
WITH a AS (
  SELECT ProductNo, NULL AS name, 1 AS line FROM txn_lines WHERE ProductNo IS NOT NULL
  UNION ALL SELECT ProductNo, nullif(regexp_replace(ProductName, '^\s+|\s+$', '', 'g'), ''), 0 FROM products WHERE ProductNo IS NOT NULL
), c AS (SELECT *, upper(regexp_replace(ProductNo, '^\s+|\s+$', '', 'g')) AS product_code FROM a),
n AS (SELECT product_code, name, row_number() OVER (PARTITION BY product_code ORDER BY count(*) DESC, name) AS place
      FROM c WHERE name IS NOT NULL GROUP BY product_code, name)
SELECT c.product_code, any_value(n.name) AS product_name, list_sort(list(DISTINCT ProductNo)) AS spellings, CAST(sum(line) AS BIGINT) AS lines
FROM c LEFT JOIN n ON c.product_code = n.product_code AND n.place = 1 GROUP BY c.product_code"""

LATE_LINE_REPORT_SQL = """
SELECT CAST(Date AS DATE) AS sale_day, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE CAST(LoadedAt AS DATE) > CAST(Date AS DATE)) AS BIGINT) AS late_lines,
       CAST(max(date_diff('day', CAST(Date AS DATE), CAST(LoadedAt AS DATE))) AS INTEGER) AS max_delay_days
FROM txn_lines WHERE Date IS NOT NULL GROUP BY 1"""

RATE_DAY_CONFLICTS_SQL = f"""WITH {rate_feed.RATE_CHECK_CTES}
SELECT rate_date, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT gbp_thb) AS BIGINT) AS distinct_rates,
       min(gbp_thb) AS min_rate, max(gbp_thb) AS max_rate
FROM rate_records WHERE rate_date IS NOT NULL GROUP BY rate_date HAVING count(*) >= 2"""

COUNTRY_NORMALIZATION_REPORT_SQL = with_clean_sales(
    """, c AS (
  SELECT customer_country, count(*) AS lines FROM clean_sales
  WHERE customer_country IS NOT NULL GROUP BY customer_country
), k AS (
  SELECT lower(trim(customer_country)) AS country_key, customer_country, lines,
         count(*) OVER (PARTITION BY lower(trim(customer_country))) AS spellings
  FROM c
)
SELECT country_key, customer_country, CAST(lines AS BIGINT) AS lines, CAST(spellings AS BIGINT) AS spellings
FROM k WHERE spellings >= 2"""
)

RATE_FEED_HEALTH_SQL = f"""WITH {rate_feed.RATE_CHECK_CTES},
f AS (
  SELECT strftime(FetchedAt, '%Y-%m') AS month, count(*) AS fetches,
         count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_fetches
  FROM rp_checked GROUP BY 1
), c AS (
  SELECT strftime(rate_date, '%Y-%m') AS month, count(DISTINCT rate_date) AS covered_days
  FROM rate_records WHERE rate_date IS NOT NULL AND gbp_thb IS NOT NULL GROUP BY 1
), m AS (
  SELECT coalesce(f.month, c.month) AS month, coalesce(c.covered_days, 0) AS covered_days,
         coalesce(f.fetches, 0) AS fetches, coalesce(f.rejected_fetches, 0) AS rejected_fetches
  FROM f FULL JOIN c ON f.month = c.month
)
SELECT month, CAST(day(last_day(CAST(month || '-01' AS DATE))) AS INTEGER) AS days_in_month,
       CAST(covered_days AS BIGINT) AS covered_days, CAST(fetches AS BIGINT) AS fetches,
       CAST(rejected_fetches AS BIGINT) AS rejected_fetches,
       covered_days / day(last_day(CAST(month || '-01' AS DATE))) AS coverage
FROM m"""
