"""The cleaning job: price every line in THB, drop duplicates, then invalid lines.

Order matters and is kept: duplicates are removed first, keeping the first
joined row per (TransactionNo, ProductNo) with nulls equal, and only then is
validity checked, so an invalid first row also removes its valid duplicates.

The first joined row of a key always comes from its first source line, so the
lines are deduplicated before any name or rate is joined to them. The clean
table, the quality counts and the quarantine all read one frame with a row per
key; joins whose columns a report does not use drop out of its plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmith.config import CLEAN_COLUMNS, DEDUP_KEYS, EXACT, FALLBACK_RATE
from salesmith.functions.columns import nulls_last_key
from salesmith.operators.dedup import first_by_id, first_per_key
from salesmith.operators.enrich import (
    day_key,
    first_products,
    first_rates,
    first_shoppers,
    match_key,
    join_dimensions,
    price_in_thb,
    project_source,
)
from salesmith.sources import rate_feed, tables

DEDUP_KEY_COLUMNS = ("transaction_id", "product_id")

# Order of the kept row within a key: source line, then rate record, then
# dimension attributes, all ascending with nulls last.
DEDUP_ORDER_COLUMNS = ("line_seq", "fetch_id", "position", "product_name", "customer_name", "customer_country")

QUARANTINE_REASONS = ("null_transaction", "null_date", "null_price", "negative_price")


def is_valid_line(price: Column | str = "price", transaction_id: Column | str = "transaction_id", date: Column | str = "date") -> Column:
    """Price present (not null or NaN) and >= 0, order id present, sale time present. Never null."""
    price, transaction_id, date = (F.col(c) if isinstance(c, str) else c for c in (price, transaction_id, date))
    return F.coalesce((price >= 0) & ~F.isnan(price), F.lit(False)) & transaction_id.isNotNull() & date.isNotNull()


def invalid_reason() -> Column:
    """First failing validity check of a line, null when valid."""
    return (
        F.when(F.col("transaction_id").isNull(), F.lit("null_transaction"))
        .when(F.col("date").isNull(), F.lit("null_date"))
        .when(F.col("price").isNull() | F.isnan("price"), F.lit("null_price"))
        .when(F.col("price") < 0, F.lit("negative_price"))
    )


def keyed_lines(priced: DataFrame, order_by: list[Column]) -> DataFrame:
    """One row per dedup key: ``rows`` joined rows, the first one by order_by, and ``ok``."""
    return first_per_key(priced, DEDUP_KEY_COLUMNS, order_by).withColumn("ok", is_valid_line())


def clean_rows(keyed: DataFrame) -> DataFrame:
    """The 11 published columns of the valid first rows."""
    return keyed.where("ok").select(
        *[F.col("join_date").alias("date") if c == "date" else F.col(c) for c in CLEAN_COLUMNS]
    )


def quality_counts(keyed: DataFrame) -> DataFrame:
    """Exactly one row: initial, duplicate, bad and final counts."""
    zero = F.lit(0).cast("bigint")
    return keyed.agg(
        F.coalesce(F.sum("rows"), zero).cast("bigint").alias("initial_rows"),
        F.coalesce(F.sum(F.col("rows") - 1), zero).cast("bigint").alias("duplicates_dropped"),
        F.count_if(~F.col("ok")).cast("bigint").alias("bad_rows_removed"),
        F.count_if(F.col("ok")).cast("bigint").alias("final_rows"),
    )


def quarantined_rows(keyed: DataFrame) -> DataFrame:
    """The invalid first rows, with the first failing check as ``reason``."""
    return keyed.where(~F.col("ok")).select(
        "line_seq",
        "transaction_id",
        "date",
        "product_id",
        "price",
        "quantity",
        "customer_id",
        invalid_reason().alias("reason"),
    )


@dataclass
class Cleaning:
    """The lazy frames of one cleaning run: rate records, and one row per dedup key."""

    rates: DataFrame
    keyed: DataFrame

    @property
    def clean(self) -> DataFrame:
        return clean_rows(self.keyed)

    @property
    def quality(self) -> DataFrame:
        return quality_counts(self.keyed)

    @property
    def quarantine(self) -> DataFrame:
        return quarantined_rows(self.keyed)

    @property
    def kept(self) -> DataFrame:
        """Valid first rows with every joined column; ``date`` as day text."""
        return self.keyed.where("ok").drop("date").withColumnRenamed("join_date", "date")


def clean_extract(
    extract: DataFrame, rates: DataFrame, fallback_rate: float = FALLBACK_RATE, line_order: Sequence[str] = ("line_seq",)
) -> Cleaning:
    """Dedup a staged extract, then price and validate the rows that are left.

    A key's first line is kept by line_order, nulls last. A row counts once for
    each rate record of its day, though only the first record is joined.
    """
    day_rates = first_rates(rates)
    sized = extract.withColumn("rate_day", day_key("date")).join(
        day_rates.select("rate_day", F.col("matches").alias("_rates")), "rate_day", "left")
    # Each column is moved once: as part of the key, of the order, or of the rest.
    ordered = [c for c in (*line_order, "product_name", "customer_name", "customer_country") if c not in DEDUP_KEY_COLUMNS]
    order = [c.alias(f"_null{i // 2}" if i % 2 == 0 else ordered[i // 2]) for i, c in enumerate(nulls_last_key(*ordered))]
    rest = [c for c in extract.columns if c not in (*DEDUP_KEY_COLUMNS, *ordered)]
    firsts = sized.groupBy(*DEDUP_KEY_COLUMNS).agg(
        F.sum(F.coalesce("_rates", F.lit(1))).cast("bigint").alias("rows"), F.min(F.struct(*order, *rest)).alias("first")
    ).select("rows", *[c if c in DEDUP_KEY_COLUMNS else f"first.{c}" for c in extract.columns], day_key("first.date").alias("rate_day"))
    priced = price_in_thb(firsts.join(day_rates.drop("matches"), "rate_day", "left").drop("rate_day"), fallback_rate)
    return Cleaning(rates, priced.withColumn("ok", is_valid_line()))


def first_lines(
    lines: DataFrame, products: DataFrame, shoppers: DataFrame, rates: DataFrame, collation: str = EXACT, totals: Sequence[Column] = ()
) -> DataFrame:
    """The first source line per key, and ``rows``: the rows that all its lines make once joined.

    A line makes one row per combination of its product, customer and rate matches.
    ``totals`` are further aggregates over all lines of a key.
    """
    sized = (
        lines.withColumn("rate_day", day_key("Date"))
        .join(products.select(F.col("ProductNo").alias("_code"), F.col("matches").alias("_products")), match_key("ProductNo", collation) == match_key("_code", collation), "left")
        .drop("_code")
        .join(shoppers.select("CustomerNo", F.col("matches").alias("_shoppers")), "CustomerNo", "left")
        .join(rates.select("rate_day", F.col("matches").alias("_rates")), "rate_day", "left")
    )
    one = F.lit(1).cast("bigint")
    joined_rows = F.coalesce("_products", one) * F.coalesce("_shoppers", one) * F.coalesce("_rates", one)
    return first_by_id(sized, DEDUP_KEYS, "LineSeq", F.sum(joined_rows).alias("rows"), *totals)


def priced_firsts(
    firsts: DataFrame,
    products: DataFrame,
    shoppers: DataFrame,
    day_rates: DataFrame,
    fallback_rate: float = FALLBACK_RATE,
    collation: str = EXACT,
    extra: Sequence[str] = (),
) -> DataFrame:
    """First lines with their names, rate, THB amount and ``ok``; ``extra`` columns are kept.

    ``products``, ``shoppers`` and ``day_rates`` hold one row per key, so a line stays one row.
    """
    columns = [*[F.col(c) for c in extra], day_key("Date").alias("rate_day")]
    extract = project_source(join_dimensions(firsts, products, shoppers, collation), columns)
    priced = price_in_thb(extract.join(day_rates.drop("matches"), "rate_day", "left").drop("rate_day"), fallback_rate)
    return priced.withColumn("ok", is_valid_line())


def cleaning_from_frames(
    lines: DataFrame,
    products: DataFrame,
    shoppers: DataFrame,
    payloads: DataFrame,
    fallback_rate: float = FALLBACK_RATE,
    collation: str = EXACT,
) -> Cleaning:
    """The whole cleaning plan over source frames; rates from every usable payload.

    collation says when a line's product code equals one of products.
    """
    rates = rate_feed.ingest_rates(payloads)
    products, shoppers, day_rates = first_products(products, collation), first_shoppers(shoppers), first_rates(rates)
    firsts = first_lines(lines, products, shoppers, day_rates, collation)
    return Cleaning(rates, priced_firsts(firsts, products, shoppers, day_rates, fallback_rate, collation, ["rows"]))


def cleaning(spark: SparkSession, tables_dir: str, fallback_rate: float = FALLBACK_RATE, collation: str = EXACT) -> Cleaning:
    """The cleaning plan over the source tables of ``tables_dir``."""
    return cleaning_from_frames(
        tables.txn_lines(spark, tables_dir),
        tables.products(spark, tables_dir),
        tables.shoppers(spark, tables_dir),
        tables.rate_payloads(spark, tables_dir),
        fallback_rate,
        collation,
    )


def clean_sales_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean sales rows of ``tables_dir``, lazily, without writing."""
    return cleaning(spark, tables_dir).clean


# Reference SQL (DuckDB dialect) over views of the source tables, written
# independently of the plan above; the tests compare the two.
CLEAN_SALES_CTES = (
    rate_feed.RATE_CHECK_CTES
    + r""",
sales_extract AS (
  SELECT t.LineSeq AS line_seq, t.TransactionNo AS transaction_id, t.Date AS date,
         t.ProductNo AS product_id, t.Price AS price, t.Quantity AS quantity,
         t.CustomerNo AS customer_id, p.ProductName AS product_name, s.Country AS customer_country,
         s.Name AS customer_name, t.Price * t.Quantity AS total_amount,
         strftime(t.Date, '%Y-%m-%d') AS join_date, t.LoadedAt AS loaded_at
  FROM txn_lines t
  LEFT JOIN products p ON t.ProductNo = p.ProductNo
  LEFT JOIN shoppers s ON t.CustomerNo = s.CustomerNo
), sales_priced AS (
  SELECT x.*, r.fetch_id, r.position, r.gbp_thb,
         x.total_amount * coalesce(r.gbp_thb, 42.0) AS thb_amount
  FROM sales_extract x LEFT JOIN rate_records r
    ON CAST(x.date AS DATE) IS NOT DISTINCT FROM r.rate_date
), sales_ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY transaction_id, product_id
      ORDER BY line_seq, fetch_id NULLS LAST, position NULLS LAST, product_name NULLS LAST,
               customer_name NULLS LAST, customer_country NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY transaction_id, product_id) AS key_rows
  FROM sales_priced
), clean_sales AS (
  SELECT transaction_id, join_date AS date, product_id, price, quantity, customer_id,
         product_name, customer_country, customer_name, total_amount, thb_amount
  FROM sales_ranked
  WHERE rn = 1 AND price >= 0 AND transaction_id IS NOT NULL AND date IS NOT NULL
)"""
)

CLEAN_SALES_SQL = f"WITH {CLEAN_SALES_CTES}\nSELECT * FROM clean_sales"

QUALITY_SUMMARY_SQL = f"""WITH {CLEAN_SALES_CTES}
SELECT CAST(count(*) AS BIGINT) AS initial_rows,
       CAST(count(*) FILTER (WHERE rn > 1) AS BIGINT) AS duplicates_dropped,
       CAST(count(*) FILTER (WHERE rn = 1 AND NOT (coalesce(price >= 0, false)
            AND transaction_id IS NOT NULL AND date IS NOT NULL)) AS BIGINT) AS bad_rows_removed,
       CAST(count(*) FILTER (WHERE rn = 1 AND coalesce(price >= 0, false)
            AND transaction_id IS NOT NULL AND date IS NOT NULL) AS BIGINT) AS final_rows
FROM sales_ranked"""

BAD_LINE_QUARANTINE_SQL = f"""WITH {CLEAN_SALES_CTES}
SELECT line_seq, transaction_id, date, product_id, price, quantity, customer_id,
       CASE WHEN transaction_id IS NULL THEN 'null_transaction'
            WHEN date IS NULL THEN 'null_date'
            WHEN price IS NULL THEN 'null_price'
            ELSE 'negative_price' END AS reason
FROM sales_ranked
WHERE rn = 1 AND NOT (coalesce(price >= 0, false) AND transaction_id IS NOT NULL AND date IS NOT NULL)"""


def with_clean_sales(select_sql: str) -> str:
    """Reference SQL of a report: ``select_sql`` over the ``clean_sales`` CTE."""
    return f"WITH {CLEAN_SALES_CTES}\n{select_sql}"
