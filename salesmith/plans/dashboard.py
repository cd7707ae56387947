"""Dashboard jobs: headline figures, trends, geography and rankings.

Each job reads the source tables of ``tables_dir``, builds the clean sales
plan lazily and aggregates it; nothing is written. The ``*_SQL`` constants
state the same results in DuckDB SQL for the tests.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmith.functions.columns import plain_number_text
from salesmith.operators import reports
from salesmith.plans.clean import clean_sales_frame, cleaning, with_clean_sales
from salesmith.session import work_path
from salesmith.sinks.files import kept as written_once
from salesmith.sinks.publish import publish_snapshot

_ALL = object()
PANELS = ("kpi_headline", "daily_revenue", "rate_trend", "revenue_by_country", "top_products", "top_customers")


def _filters(start, end, countries):
    start = reports.DEFAULT_START if start is _ALL else start
    end = reports.DEFAULT_END if end is _ALL else end
    countries = reports.DEFAULT_COUNTRIES if countries is _ALL else countries
    return start, end, countries


def kpi_headline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.kpi_headline(clean_sales_frame(spark, tables_dir))


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_revenue(clean_sales_frame(spark, tables_dir))


def revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_by_country(clean_sales_frame(spark, tables_dir))


def kpi_headline_filtered(
    spark: SparkSession,
    tables_dir: str,
    start: _dt.date | str | None = _ALL,
    end: _dt.date | str | None = _ALL,
    countries: Sequence[str] | None = _ALL,
) -> DataFrame:
    """Headline figures within a day range and country list (None: no filter)."""
    start, end, countries = _filters(start, end, countries)
    return reports.kpi_headline(reports.filter_sales(clean_sales_frame(spark, tables_dir), start, end, countries))


def daily_revenue_filtered(
    spark: SparkSession,
    tables_dir: str,
    start: _dt.date | str | None = _ALL,
    end: _dt.date | str | None = _ALL,
    countries: Sequence[str] | None = _ALL,
) -> DataFrame:
    start, end, countries = _filters(start, end, countries)
    return reports.daily_revenue(reports.filter_sales(clean_sales_frame(spark, tables_dir), start, end, countries))


def revenue_by_country_filtered(
    spark: SparkSession,
    tables_dir: str,
    start: _dt.date | str | None = reports.DEFAULT_START,
    end: _dt.date | str | None = reports.DEFAULT_END,
) -> DataFrame:
    clean = reports.filter_sales(clean_sales_frame(spark, tables_dir), start, end, None)
    return reports.revenue_by_country(clean, with_orders=True)


def country_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.country_share(clean_sales_frame(spark, tables_dir))


def monthly_revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_revenue_by_country(clean_sales_frame(spark, tables_dir))


def running_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.running_revenue(reports.daily_revenue(clean_sales_frame(spark, tables_dir)))


def moving_avg_revenue_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.moving_average_revenue(reports.daily_revenue(clean_sales_frame(spark, tables_dir)), 7)


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.order_totals(clean_sales_frame(spark, tables_dir))


def basket_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.basket_size_histogram(reports.order_totals(clean_sales_frame(spark, tables_dir)))


def average_order_value_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.average_order_value_daily(clean_sales_frame(spark, tables_dir))


def returns_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.returns_by_product(clean_sales_frame(spark, tables_dir))


def refund_share_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.refund_share_by_country(clean_sales_frame(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return reports.top_products(clean_sales_frame(spark, tables_dir), k, by="units")


def top_products_by_revenue(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return reports.top_products(clean_sales_frame(spark, tables_dir), k, by="revenue_thb")


def top_products_per_country(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return reports.top_products_per_country(clean_sales_frame(spark, tables_dir), k)


def top_customers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return reports.top_customers(clean_sales_frame(spark, tables_dir), k)


def top_customers_per_country(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return reports.top_customers_per_country(clean_sales_frame(spark, tables_dir), k)


def rate_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rate_trend(cleaning(spark, tables_dir).kept)


def fallback_rate_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fallback_rate_usage(cleaning(spark, tables_dir).kept)


def rate_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = cleaning(spark, tables_dir)
    return reports.rate_gaps(run.clean, run.rates)


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by month, country and product with all subtotals, for drill-downs."""
    return reports.sales_cube(clean_sales_frame(spark, tables_dir))


def unusual_revenue_days(spark: SparkSession, tables_dir: str, limit: float = 3.5) -> DataFrame:
    """Days whose revenue is far from what their weekday usually brings."""
    return reports.unusual_revenue_days(clean_sales_frame(spark, tables_dir), limit)


def dashboard_panels(kept: DataFrame) -> DataFrame:
    """Every figure of the dashboard as (panel, item, value), from kept rows with their applied rate."""
    headline = reports.kpi_headline(kept)
    headline = headline.unpivot([], [F.col(c).cast("double").alias(c) for c in headline.columns], "item", "value")
    figures = (
        headline,
        reports.daily_revenue(kept).select("date", "revenue_thb"),
        reports.rate_trend(kept).select("date", "gbp_thb"),
        reports.revenue_by_country(kept).select("customer_country", "revenue_thb"),
        reports.top_products(kept).select("product_id", "units"),
        reports.top_customers(kept).select(plain_number_text(F.col("customer_id")), "spend"),
    )
    rows = [
        df.toDF("item", "value").select(F.lit(panel).alias("panel"), "item", F.col("value").cast("double"))
        for panel, df in zip(PANELS, figures, strict=True)
    ]
    return reduce(DataFrame.union, rows)


def dashboard_refresh(
    spark: SparkSession,
    tables_dir: str,
    start: _dt.date | str | None = None,
    end: _dt.date | str | None = None,
    countries: Sequence[str] | None = None,
    root: str | None = None,
    table: str = "sales.dashboard",
) -> DataFrame:
    """Refresh all dashboard panels from one snapshot of the clean sales, within a day range and country list.

    All figures are one version of ``table``, which switches to it in one
    metadata update. Each panel is a view of that table, named after it
    (``sales.dashboard_top_products``), so all panels change together or none.
    """
    snapshot = reports.filter_sales(cleaning(spark, tables_dir).kept, start, end, countries).transform(written_once)
    return publish_panels(snapshot, root or work_path(spark, "dashboard"), table)


def publish_panels(snapshot: DataFrame, root: str, table: str) -> DataFrame:
    """Publish all panels of one snapshot's kept rows as a version of table, with a view for each panel."""
    spark = snapshot.sparkSession
    _, path = publish_snapshot(dashboard_panels(snapshot), root, table, allow_empty=True)
    for panel in PANELS:
        spark.sql(f"CREATE VIEW IF NOT EXISTS {table}_{panel} AS SELECT item, value FROM {table} WHERE panel = '{panel}'")
    return spark.read.parquet(path)


# Reference SQL (DuckDB) of the jobs above, over views of the source tables.
KPI_HEADLINE_SQL = with_clean_sales(
    """SELECT sum(thb_amount) AS revenue_thb, CAST(count(DISTINCT transaction_id) AS BIGINT) AS orders,
       CAST(sum(quantity) AS BIGINT) AS items, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM clean_sales"""
)

DAILY_REVENUE_SQL = with_clean_sales("SELECT date, sum(thb_amount) AS revenue_thb FROM clean_sales GROUP BY date")

REVENUE_BY_COUNTRY_SQL = with_clean_sales(
    "SELECT customer_country, sum(thb_amount) AS revenue_thb FROM clean_sales GROUP BY customer_country"
)

_FILTER = "date BETWEEN '2023-10-01' AND '2023-12-31'"
_COUNTRIES = "customer_country IN ('United Kingdom', 'Germany', 'France')"

KPI_HEADLINE_FILTERED_SQL = with_clean_sales(
    f"""SELECT sum(thb_amount) AS revenue_thb, CAST(count(DISTINCT transaction_id) AS BIGINT) AS orders,
       CAST(sum(quantity) AS BIGINT) AS items, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM clean_sales WHERE {_FILTER} AND {_COUNTRIES}"""
)

DAILY_REVENUE_FILTERED_SQL = with_clean_sales(
    f"SELECT date, sum(thb_amount) AS revenue_thb FROM clean_sales WHERE {_FILTER} AND {_COUNTRIES} GROUP BY date"
)

REVENUE_BY_COUNTRY_FILTERED_SQL = with_clean_sales(
    f"""SELECT customer_country, sum(thb_amount) AS revenue_thb,
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS orders
FROM clean_sales WHERE {_FILTER} GROUP BY customer_country"""
)

COUNTRY_SHARE_SQL = with_clean_sales(
    """, t AS (SELECT sum(thb_amount) AS r, count(DISTINCT transaction_id) AS o FROM clean_sales)
SELECT customer_country, sum(thb_amount) AS revenue_thb, sum(thb_amount) / any_value(t.r) AS revenue_share,
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS orders,
       count(DISTINCT transaction_id) / any_value(t.o) AS order_share
FROM clean_sales, t GROUP BY customer_country"""
)

MONTHLY_REVENUE_BY_COUNTRY_SQL = with_clean_sales(
    """SELECT substr(date, 1, 7) AS month, customer_country, sum(thb_amount) AS revenue_thb,
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS orders, CAST(sum(quantity) AS BIGINT) AS items
FROM clean_sales GROUP BY 1, 2"""
)

RUNNING_REVENUE_SQL = with_clean_sales(
    """, d AS (SELECT date, sum(thb_amount) AS revenue_thb FROM clean_sales GROUP BY date)
SELECT date, revenue_thb, sum(coalesce(revenue_thb, 0)) OVER (ORDER BY date) AS cumulative_thb FROM d"""
)

MOVING_AVG_REVENUE_7D_SQL = with_clean_sales(
    """, d AS (SELECT date, sum(thb_amount) AS revenue_thb FROM clean_sales GROUP BY date)
SELECT a.date, (SELECT coalesce(sum(coalesce(b.revenue_thb, 0)), 0) FROM d b
                WHERE CAST(b.date AS DATE) BETWEEN CAST(a.date AS DATE) - 6 AND CAST(a.date AS DATE)) / 7.0 AS avg7_thb
FROM d a"""
)

ORDER_TOTALS_SQL = with_clean_sales(
    """SELECT transaction_id, min(date) AS date, min(customer_id) AS customer_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(quantity) AS BIGINT) AS items, sum(total_amount) AS total_gbp, sum(thb_amount) AS total_thb
FROM clean_sales GROUP BY transaction_id"""
)

BASKET_SIZE_HISTOGRAM_SQL = with_clean_sales(
    """, o AS (SELECT transaction_id, count(*) AS lines FROM clean_sales GROUP BY transaction_id)
SELECT CAST(lines AS BIGINT) AS lines, CAST(count(*) AS BIGINT) AS orders FROM o GROUP BY lines"""
)

AVERAGE_ORDER_VALUE_DAILY_SQL = with_clean_sales(
    """SELECT date, CAST(count(DISTINCT transaction_id) AS BIGINT) AS orders, sum(thb_amount) AS revenue_thb,
       sum(thb_amount) / count(DISTINCT transaction_id) AS avg_order_thb
FROM clean_sales GROUP BY date"""
)

RETURNS_BY_PRODUCT_SQL = with_clean_sales(
    """SELECT product_id,
       CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS sold_units,
       CAST(coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS returned_units,
       CASE WHEN coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) <> 0
            THEN coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0)
                 / sum(quantity) FILTER (WHERE quantity > 0) END AS return_rate,
       coalesce(-sum(thb_amount) FILTER (WHERE quantity < 0), 0) AS refund_thb
FROM clean_sales GROUP BY product_id"""
)

REFUND_SHARE_BY_COUNTRY_SQL = with_clean_sales(
    """, g AS (SELECT customer_country,
       coalesce(sum(thb_amount) FILTER (WHERE quantity > 0), 0) AS gross_thb,
       coalesce(-sum(thb_amount) FILTER (WHERE quantity < 0), 0) AS refund_thb
FROM clean_sales GROUP BY customer_country)
SELECT customer_country, gross_thb, refund_thb,
       CASE WHEN gross_thb <> 0 THEN refund_thb / gross_thb END AS refund_share FROM g"""
)

_PRODUCT_TOTALS = """, p AS (SELECT product_id, min(product_name) AS product_name,
       CAST(sum(quantity) AS BIGINT) AS units, sum(thb_amount) AS revenue_thb
FROM clean_sales GROUP BY product_id)"""

TOP_PRODUCTS_SQL = with_clean_sales(
    _PRODUCT_TOTALS
    + """
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY units DESC NULLS LAST, product_id ASC NULLS LAST) AS BIGINT) AS rank,
       product_id, product_name, units, revenue_thb FROM p) WHERE rank <= 10"""
)

TOP_PRODUCTS_BY_REVENUE_SQL = with_clean_sales(
    _PRODUCT_TOTALS
    + """
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY revenue_thb DESC NULLS LAST, product_id ASC NULLS LAST) AS BIGINT) AS rank,
       product_id, product_name, units, revenue_thb FROM p) WHERE rank <= 10"""
)

TOP_PRODUCTS_PER_COUNTRY_SQL = with_clean_sales(
    """, p AS (SELECT customer_country, product_id, min(product_name) AS product_name,
       CAST(sum(quantity) AS BIGINT) AS units, sum(thb_amount) AS revenue_thb
FROM clean_sales GROUP BY customer_country, product_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY customer_country
       ORDER BY units DESC NULLS LAST, product_id ASC NULLS LAST) AS BIGINT) AS rank FROM p)
SELECT customer_country, rank, product_id, product_name, units, revenue_thb FROM r WHERE rank <= 5"""
)

TOP_CUSTOMERS_SQL = with_clean_sales(
    """, c AS (SELECT customer_id, min(customer_name) AS customer_name, min(customer_country) AS customer_country,
       sum(thb_amount) AS spend, CAST(count(DISTINCT transaction_id) AS BIGINT) AS orders
FROM clean_sales WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING sum(thb_amount) IS NOT NULL),
r AS (SELECT CAST(rank() OVER (ORDER BY spend DESC) AS BIGINT) AS rank, * FROM c)
SELECT rank, customer_id, customer_name, customer_country, spend, orders FROM r WHERE rank <= 10"""
)

TOP_CUSTOMERS_PER_COUNTRY_SQL = with_clean_sales(
    """, c AS (SELECT customer_country, customer_id, sum(thb_amount) AS spend
FROM clean_sales WHERE customer_id IS NOT NULL GROUP BY customer_country, customer_id
HAVING sum(thb_amount) IS NOT NULL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY customer_country ORDER BY spend DESC) AS BIGINT) AS rank FROM c)
SELECT customer_country, customer_id, rank, spend FROM r WHERE rank <= 3"""
)

_KEPT = """, kept AS (SELECT join_date AS date, gbp_thb, coalesce(gbp_thb, 42.0) AS rate FROM sales_ranked
WHERE rn = 1 AND price >= 0 AND transaction_id IS NOT NULL AND date IS NOT NULL)"""

RATE_TREND_SQL = with_clean_sales(_KEPT + "\nSELECT date, max(rate) AS gbp_thb FROM kept GROUP BY date")

FALLBACK_RATE_USAGE_SQL = with_clean_sales(
    _KEPT
    + """
SELECT date, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE gbp_thb IS NULL) AS BIGINT) AS fallback_lines,
       count(*) FILTER (WHERE gbp_thb IS NULL) / count(*) AS fallback_share
FROM kept GROUP BY date"""
)

RATE_GAPS_SQL = with_clean_sales(
    """, span AS (SELECT min(CAST(date AS DATE)) AS lo, max(CAST(date AS DATE)) AS hi FROM clean_sales),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span WHERE lo IS NOT NULL)
SELECT cal.date, CAST((SELECT count(*) FROM clean_sales s WHERE CAST(s.date AS DATE) = cal.date) AS BIGINT) AS sale_lines
FROM cal WHERE NOT EXISTS (SELECT 1 FROM rate_records r WHERE r.rate_date = cal.date AND r.gbp_thb IS NOT NULL)"""
)

_PANEL_SQL = {
    "daily_revenue": ("date", "revenue_thb", DAILY_REVENUE_SQL),
    "rate_trend": ("date", "gbp_thb", RATE_TREND_SQL),
    "revenue_by_country": ("customer_country", "revenue_thb", REVENUE_BY_COUNTRY_SQL),
    "top_products": ("product_id", "units", TOP_PRODUCTS_SQL),
    "top_customers": ("CAST(customer_id AS DECIMAL(20, 1))", "spend", TOP_CUSTOMERS_SQL),
    **{f"kpi_headline {c}": (f"'{c}'", c, KPI_HEADLINE_SQL) for c in ("revenue_thb", "orders", "items", "customers")},
}
DASHBOARD_REFRESH_SQL = "\nUNION ALL ".join(
    f"SELECT '{panel.split()[0]}' AS panel, CAST({item} AS VARCHAR) AS item, CAST({value} AS DOUBLE) AS value FROM ({sql})"
    for panel, (item, value, sql) in _PANEL_SQL.items()
)

SALES_CUBE_SQL = with_clean_sales(
    """SELECT CASE WHEN GROUPING(month, customer_country, product_id) = 7 THEN 'total'
            ELSE concat_ws('+', CASE WHEN GROUPING(month) = 0 THEN 'month' END, CASE WHEN GROUPING(customer_country) = 0 THEN 'customer_country' END,
                           CASE WHEN GROUPING(product_id) = 0 THEN 'product_id' END) END AS level,
       month, customer_country, product_id, sum(thb_amount) AS revenue_thb, CAST(sum(quantity) AS BIGINT) AS units,
       count(DISTINCT transaction_id) AS orders, count(DISTINCT customer_id) AS customers
FROM (SELECT *, date[1:7] AS month FROM clean_sales) GROUP BY CUBE (month, customer_country, product_id)"""
)

UNUSUAL_REVENUE_DAYS_SQL = with_clean_sales(
    """, r AS (SELECT CAST(date AS DATE) AS date, sum(thb_amount) AS revenue_thb FROM clean_sales GROUP BY date),
d AS (
  SELECT CAST(c.day AS DATE) AS date, coalesce(revenue_thb, 0) AS revenue_thb
  FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS day FROM r) c LEFT JOIN r ON r.date = c.day
), e AS (SELECT *, median(revenue_thb) OVER (PARTITION BY dayofweek(date)) AS expected_thb FROM d),
s AS (SELECT *, median(abs(revenue_thb - expected_thb)) OVER (PARTITION BY dayofweek(date)) AS spread FROM e)
SELECT date, revenue_thb, expected_thb, 0.6745 * (revenue_thb - expected_thb) / nullif(spread, 0) AS score,
       coalesce(abs(0.6745 * (revenue_thb - expected_thb) / nullif(spread, 0)) > 3.5, false) AS is_unusual FROM s"""
)
