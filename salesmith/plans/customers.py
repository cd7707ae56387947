"""Customer jobs: first purchase, cohorts, RFM and purchase intervals."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from salesmith.operators import customers
from salesmith.plans.clean import clean_sales_frame, with_clean_sales


def customer_first_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_first_purchase(clean_sales_frame(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.cohort_retention(clean_sales_frame(spark, tables_dir))


def customer_rfm(spark: SparkSession, tables_dir: str, as_of: _dt.date | str = customers.DEFAULT_RFM_AS_OF) -> DataFrame:
    return customers.customer_rfm(clean_sales_frame(spark, tables_dir), as_of)


def purchase_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.purchase_intervals(clean_sales_frame(spark, tables_dir))


def order_returns_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each return-order line with the latest earlier sale of that product to that customer."""
    return customers.order_returns_match(clean_sales_frame(spark, tables_dir))


def new_vs_returning_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue split between first-time, returning and guest buyers."""
    return customers.new_vs_returning_revenue(clean_sales_frame(spark, tables_dir))


def repurchase_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of customers who have bought again within each number of days."""
    return customers.repurchase_curve(clean_sales_frame(spark, tables_dir))


# Reference SQL (DuckDB) of the jobs above, over views of the source tables.
CUSTOMER_FIRST_PURCHASE_SQL = with_clean_sales(
    """SELECT customer_id, min(date) AS first_date, max(date) AS last_date,
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS orders, sum(thb_amount) AS spend
FROM clean_sales WHERE customer_id IS NOT NULL GROUP BY customer_id"""
)

COHORT_RETENTION_SQL = with_clean_sales(
    """, a AS (SELECT DISTINCT customer_id, substr(date, 1, 7) AS month FROM clean_sales WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month),
o AS (SELECT c.cohort_month,
        CAST((CAST(substr(a.month, 1, 4) AS INT) * 12 + CAST(substr(a.month, 6, 2) AS INT))
           - (CAST(substr(c.cohort_month, 1, 4) AS INT) * 12 + CAST(substr(c.cohort_month, 6, 2) AS INT)) AS INTEGER) AS month_offset,
        count(*) AS active_customers
      FROM a JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT o.cohort_month, o.month_offset, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(o.active_customers AS BIGINT) AS active_customers, o.active_customers / s.cohort_size AS retention
FROM o JOIN s USING (cohort_month)"""
)

CUSTOMER_RFM_SQL = with_clean_sales(
    """SELECT customer_id, CAST(date_diff('day', max(CAST(date AS DATE)), DATE '2024-06-01') AS INTEGER) AS recency_days,
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS frequency, sum(thb_amount) AS monetary
FROM clean_sales WHERE customer_id IS NOT NULL AND CAST(date AS DATE) < DATE '2024-06-01' GROUP BY customer_id"""
)

PURCHASE_INTERVALS_SQL = with_clean_sales(
    """, d AS (SELECT DISTINCT customer_id, CAST(date AS DATE) AS day FROM clean_sales WHERE customer_id IS NOT NULL),
g AS (SELECT customer_id, day, date_diff('day', lag(day) OVER (PARTITION BY customer_id ORDER BY day), day) AS gap FROM d)
SELECT customer_id, CAST(count(*) AS BIGINT) AS purchase_days,
       date_diff('day', min(day), max(day)) / (count(*) - 1) AS avg_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2"""
)

ORDER_RETURNS_MATCH_SQL = with_clean_sales(
    """, r AS (
  SELECT transaction_id AS refund_transaction_id, product_id, customer_id, date,
         quantity AS refund_quantity, thb_amount AS refund_thb
  FROM clean_sales WHERE upper(ltrim(transaction_id)) LIKE 'R%'
), s AS (
  SELECT customer_id, product_id, CAST(date AS DATE) AS d, max(transaction_id) AS sale_transaction_id
  FROM clean_sales
  WHERE customer_id IS NOT NULL AND NOT (upper(ltrim(transaction_id)) LIKE 'R%') AND quantity > 0
  GROUP BY customer_id, product_id, CAST(date AS DATE)
)
SELECT r.refund_transaction_id, r.product_id, r.customer_id, r.date AS refund_date, r.refund_quantity,
       r.refund_thb, s.sale_transaction_id, strftime(s.d, '%Y-%m-%d') AS sale_date,
       CAST(date_diff('day', s.d, CAST(r.date AS DATE)) AS INTEGER) AS days_to_return
FROM r ASOF LEFT JOIN s
  ON r.customer_id = s.customer_id AND r.product_id = s.product_id AND CAST(r.date AS DATE) >= s.d"""
)

NEW_VS_RETURNING_REVENUE_SQL = with_clean_sales(
    """, cm AS (
  SELECT customer_id, substr(date, 1, 7) AS month, sum(thb_amount) AS revenue
  FROM clean_sales GROUP BY customer_id, substr(date, 1, 7)
), f AS (SELECT customer_id, min(substr(date, 1, 7)) AS first_month FROM clean_sales
         WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT cm.month,
       CAST(count(*) FILTER (WHERE cm.month = f.first_month) AS BIGINT) AS new_customers,
       CAST(count(*) FILTER (WHERE cm.month > f.first_month) AS BIGINT) AS returning_customers,
       coalesce(sum(revenue) FILTER (WHERE cm.month = f.first_month), 0.0) AS new_revenue_thb,
       coalesce(sum(revenue) FILTER (WHERE cm.month > f.first_month), 0.0) AS returning_revenue_thb,
       coalesce(sum(revenue) FILTER (WHERE cm.customer_id IS NULL), 0.0) AS guest_revenue_thb
FROM cm LEFT JOIN f ON cm.customer_id = f.customer_id
GROUP BY cm.month"""
)

REPURCHASE_CURVE_SQL = with_clean_sales(
    """, d AS (SELECT DISTINCT customer_id, CAST(date AS DATE) AS day FROM clean_sales WHERE customer_id IS NOT NULL AND quantity > 0),
f AS (SELECT customer_id, min(day) AS first_day FROM d GROUP BY customer_id),
w AS (
  SELECT f.customer_id, coalesce(min(d.day), (SELECT max(day) FROM d)) - any_value(first_day) AS wait, count(d.day) > 0 AS returned
  FROM f LEFT JOIN d ON d.customer_id = f.customer_id AND d.day > f.first_day GROUP BY f.customer_id
), k AS (
  SELECT r.wait, r.returned, (SELECT count(*) FROM w WHERE w.wait >= r.wait) AS at_risk
  FROM (SELECT wait, count(*) AS returned FROM w WHERE returned GROUP BY wait) r
)
SELECT CAST(wait AS INT) AS days, at_risk, returned,
       1 - (SELECT product(1 - p.returned / p.at_risk) FROM k p WHERE p.wait <= k.wait) AS bought_again FROM k"""
)
