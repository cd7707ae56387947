"""Joins that build the sales extract and price it in THB.

The extract is the fact table left-joined to both dimensions, exactly as the
source database would: every dimension row with an equal key multiplies the
line, null keys match nothing and unmatched lines keep nulls. Catalyst picks
broadcast or sort-merge joins from table statistics, and adaptive execution
splits skewed customer partitions at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmith.config import EXACT, FALLBACK_RATE
from salesmith.functions.columns import convert_currency, day_text, fill_rate, line_amount, nulls_last_key, sale_day


def match_key(code: Column | str, collation: str = EXACT) -> Column:
    """A product code as joins compare it; byte-exact codes stay plain text, which joins fastest."""
    code = F.col(code) if isinstance(code, str) else code
    return code if collation == EXACT else F.collate(code, collation)


def join_dimensions(lines: DataFrame, products: DataFrame, shoppers: DataFrame, collation: str = EXACT) -> DataFrame:
    """Left-join source lines to product and customer rows; collation says when product codes are equal.

    White space and accents count under every collation offered here. A line
    keeps its own spelling of the code.
    """
    p = products.select(F.col("ProductNo").alias("_product_key"), "ProductName")
    s = shoppers.select(F.col("CustomerNo").alias("_customer_key"), "Name", "Country")
    joined = lines.join(p, match_key(lines["ProductNo"], collation) == match_key(p["_product_key"], collation), "left")
    return joined.join(s, joined["CustomerNo"] == s["_customer_key"], "left").drop(
        "_product_key", "_customer_key"
    )


def project_source(joined: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Snake-case source columns plus the GBP line amount and the day key.

    ``extra`` columns are appended after the standard twelve.
    """
    return joined.select(
        F.col("LineSeq").alias("line_seq"),
        F.col("TransactionNo").alias("transaction_id"),
        F.col("Date").alias("date"),
        F.col("ProductNo").alias("product_id"),
        F.col("Price").alias("price"),
        F.col("Quantity").alias("quantity"),
        F.col("CustomerNo").alias("customer_id"),
        F.col("ProductName").alias("product_name"),
        F.col("Country").alias("customer_country"),
        F.col("Name").alias("customer_name"),
        line_amount("Price", "Quantity").alias("total_amount"),
        day_text("Date").alias("join_date"),
        *extra,
    )


def extract_sales(lines: DataFrame, products: DataFrame, shoppers: DataFrame, collation: str = EXACT) -> DataFrame:
    """The staged sales extract: one row per line and dimension match."""
    return project_source(join_dimensions(lines, products, shoppers, collation))


def join_daily_rate(extract: DataFrame, rates: DataFrame) -> DataFrame:
    """Add every rate record of the sale's wall-clock day.

    The day comparison is null-safe: a line without a date meets the records
    without one. Several records for a day multiply the line. ``rates``
    should already be broadcast when proven small.
    """
    r = rates.select("fetch_id", "position", F.col("rate_date").alias("_rate_date"), "gbp_thb")
    return extract.join(r, sale_day(extract["date"]).eqNullSafe(r["_rate_date"]), "left").drop("_rate_date")


def first_products(products: DataFrame, collation: str = EXACT) -> DataFrame:
    """One row per product code: its first name (nulls last) and ``matches``, the code's rows."""
    return products.groupBy(match_key("ProductNo", collation).alias("ProductNo")).agg(F.min("ProductName").alias("ProductName"), F.count(F.lit(1)).alias("matches"))


def first_shoppers(shoppers: DataFrame) -> DataFrame:
    """One row per customer number: its first name and country (nulls last) and ``matches``, the number's rows."""
    first = F.min(F.struct(*nulls_last_key("Name", "Country"))).alias("first")
    return (
        shoppers.groupBy("CustomerNo")
        .agg(first, F.count(F.lit(1)).alias("matches"))
        .select("CustomerNo", F.col("first.Name").alias("Name"), F.col("first.Country").alias("Country"), "matches")
    )


def day_key(ts: Column | str) -> Column:
    """The wall-clock day as text that is never null, so that missing days are equal in a plain join."""
    return F.coalesce(sale_day(ts).cast("string"), F.lit(""))


def first_rates(rates: DataFrame) -> DataFrame:
    """One row per day: its first rate record by fetch and position, and ``matches``, the day's records."""
    first = F.min(F.struct(*nulls_last_key("fetch_id", "position"), F.col("gbp_thb"))).alias("first")
    return (
        rates.groupBy(day_key("rate_date").alias("rate_day"))
        .agg(first, F.count(F.lit(1)).alias("matches"))
        .select("rate_day", *[F.col(f"first.{c}").alias(c) for c in ("fetch_id", "position", "gbp_thb")], "matches")
    )


def price_in_thb(priced: DataFrame, fallback_rate: float = FALLBACK_RATE) -> DataFrame:
    """Fill a missing rate with ``fallback_rate`` and convert the line amount."""
    return priced.withColumn("rate", fill_rate("gbp_thb", fallback_rate)).withColumn(
        "thb_amount", convert_currency("total_amount", "rate")
    )
