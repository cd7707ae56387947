"""Analytics jobs: sketches, samples and market baskets over clean sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmith.operators import approx, baskets, prices, reports
from salesmith.plans.clean import clean_sales_frame, with_clean_sales
from salesmith.sinks.files import kept


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_customers(clean_sales_frame(spark, tables_dir))


def approx_daily_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_customers(clean_sales_frame(spark, tables_dir))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = reports.order_totals(clean_sales_frame(spark, tables_dir))
    return approx.approx_quantiles(orders.where("total_thb IS NOT NULL"), "total_thb")


def approx_top_products(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    return approx.heavy_hitter_products(clean_sales_frame(spark, tables_dir), share)


def sample_lines_by_country(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return approx.stratified_sample(clean_sales_frame(spark, tables_dir), "customer_country", fraction, seed)


def frequent_product_pairs(spark: SparkSession, tables_dir: str, min_support: float = 0.005) -> DataFrame:
    return baskets.frequent_product_pairs(clean_sales_frame(spark, tables_dir), min_support)


def frequent_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    return baskets.frequent_itemsets(clean_sales_frame(spark, tables_dir), min_support)


def customers_by_week_and_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers of every week and month, merged from stored daily sketches."""
    return approx.customers_by_period(kept(approx.daily_customer_sketches(clean_sales_frame(spark, tables_dir))))


def product_sequences(spark: SparkSession, tables_dir: str, min_support: float = 0.3) -> DataFrame:
    """Products that many customers buy after another one, for follow-up offers."""
    return baskets.product_sequences(clean_sales_frame(spark, tables_dir), min_support)


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when to when each product had which price, and what was sold in that time."""
    return prices.product_price_history(clean_sales_frame(spark, tables_dir))


# Reference SQL (DuckDB) of the exact jobs above.
APPROX_TOP_PRODUCTS_SQL = with_clean_sales(
    """SELECT product_id, CAST(count(*) AS BIGINT) AS lines_est FROM clean_sales WHERE product_id IS NOT NULL
GROUP BY product_id HAVING count(*) >= 0.01 * (SELECT count(*) FROM clean_sales)"""
)

FREQUENT_PRODUCT_PAIRS_SQL = with_clean_sales(
    """, b AS (SELECT DISTINCT transaction_id, product_id FROM clean_sales WHERE quantity > 0 AND product_id IS NOT NULL),
n AS (SELECT count(DISTINCT transaction_id) AS baskets FROM b),
i AS (SELECT product_id, count(*) AS c FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
      FROM b x JOIN b y ON x.transaction_id = y.transaction_id AND x.product_id < y.product_id
      GROUP BY 1, 2 HAVING count(*) >= 0.005 * (SELECT baskets FROM n))
SELECT p.product_a, p.product_b, CAST(p.orders AS BIGINT) AS orders, p.orders / n.baskets AS support,
       p.orders / ia.c AS confidence, (p.orders / n.baskets) / ((ia.c / n.baskets) * (ib.c / n.baskets)) AS lift
FROM p, n, i ia, i ib WHERE ia.product_id = p.product_a AND ib.product_id = p.product_b"""
)

PRODUCT_SEQUENCES_SQL = with_clean_sales(
    """, b AS (SELECT customer_id, product_id, min(date) AS first_day, max(date) AS last_day FROM clean_sales
      WHERE customer_id IS NOT NULL AND quantity > 0 AND product_id IS NOT NULL GROUP BY customer_id, product_id),
n AS (SELECT count(DISTINCT customer_id) AS customers FROM b),
i AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS first_product, y.product_id AS next_product, count(*) AS customers
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.first_day < y.last_day
      GROUP BY 1, 2 HAVING count(*) >= 0.3 * (SELECT customers FROM n))
SELECT first_product, next_product, p.customers, p.customers / n.customers AS support, p.customers / i.buyers AS confidence
FROM p, n, i WHERE i.product_id = p.first_product"""
)

PRODUCT_PRICE_HISTORY_SQL = with_clean_sales(
    """, s AS (SELECT * FROM clean_sales WHERE quantity > 0 AND product_id IS NOT NULL),
d AS (SELECT product_id, date, price FROM s GROUP BY product_id, date, price
      QUALIFY row_number() OVER (PARTITION BY product_id, date ORDER BY sum(quantity) DESC, price) = 1),
c AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY date) AS before FROM d),
p AS (SELECT product_id, price, date AS valid_from, lead(date) OVER (PARTITION BY product_id ORDER BY date) AS valid_to
      FROM c WHERE price IS DISTINCT FROM before)
SELECT p.product_id, valid_from, valid_to, p.price, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(coalesce(sum(quantity) FILTER (WHERE s.price <> p.price), 0) AS BIGINT) AS units_at_other_prices, sum(thb_amount) AS revenue_thb
FROM p JOIN s ON s.product_id = p.product_id AND s.date >= valid_from AND (valid_to IS NULL OR s.date < valid_to)
GROUP BY p.product_id, valid_from, valid_to, p.price"""
)
