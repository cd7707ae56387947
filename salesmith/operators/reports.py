"""Dashboard reports over the clean sales table.

Every report is a grouped aggregate with map-side partial aggregation, so
the shuffle carries at most one row per group per map task. Rankings use
``orderBy().limit()`` (a distributed top-k) or a window with a per-group
limit that Spark applies before the shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmith.functions.columns import month_text
from salesmith.sinks.files import kept

DEFAULT_START = _dt.date(2023, 10, 1)
DEFAULT_END = _dt.date(2023, 12, 31)
DEFAULT_COUNTRIES = ("United Kingdom", "Germany", "France")


def _sum_or_null(c: str) -> Column:
    # Spark's sum ignores nulls and is null when every input is.
    return F.sum(c)


def filter_sales(
    clean: DataFrame,
    start: _dt.date | str | None = None,
    end: _dt.date | str | None = None,
    countries: Sequence[str] | None = None,
) -> DataFrame:
    """Dashboard filters: an inclusive day range and a country list (byte-exact).

    ``None`` leaves that filter off. A null country never passes a country filter.
    """
    out = clean
    if start is not None:
        out = out.where(F.col("date") >= F.lit(str(start)))
    if end is not None:
        out = out.where(F.col("date") <= F.lit(str(end)))
    if countries is not None:
        out = out.where(F.col("customer_country").isin(list(countries)))
    return out


def kpi_headline(clean: DataFrame) -> DataFrame:
    """One row: revenue net of refunds, orders, items net of returns, customers."""
    return clean.agg(
        _sum_or_null("thb_amount").alias("revenue_thb"),
        F.count_distinct("transaction_id").cast("bigint").alias("orders"),
        F.sum("quantity").cast("bigint").alias("items"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
    )


def daily_revenue(clean: DataFrame) -> DataFrame:
    """THB revenue per sales day; days without sales have no row."""
    return clean.groupBy("date").agg(_sum_or_null("thb_amount").alias("revenue_thb"))


def revenue_by_country(clean: DataFrame, with_orders: bool = False) -> DataFrame:
    """THB revenue per customer country, null country its own group."""
    aggs = [_sum_or_null("thb_amount").alias("revenue_thb")]
    if with_orders:
        aggs.append(F.count_distinct("transaction_id").cast("bigint").alias("orders"))
    return clean.groupBy("customer_country").agg(*aggs)


def country_share(clean: DataFrame) -> DataFrame:
    """Each country's revenue and orders, and their shares of the headline totals.

    The clean rows feed both the totals (as scalar subqueries) and the
    groups, so they are written once instead of being cleaned twice.
    """
    clean = clean.transform(kept)
    totals = kpi_headline(clean)
    per_country = revenue_by_country(clean, with_orders=True)
    total_revenue = totals.select("revenue_thb").scalar()
    total_orders = totals.select("orders").scalar()
    return per_country.select(
        "customer_country",
        "revenue_thb",
        (F.col("revenue_thb") / total_revenue).alias("revenue_share"),
        "orders",
        (F.col("orders") / total_orders).alias("order_share"),
    )


def monthly_revenue_by_country(clean: DataFrame) -> DataFrame:
    return (
        clean.withColumn("month", month_text("date"))
        .groupBy("month", "customer_country")
        .agg(
            _sum_or_null("thb_amount").alias("revenue_thb"),
            F.count_distinct("transaction_id").cast("bigint").alias("orders"),
            F.sum("quantity").cast("bigint").alias("items"),
        )
    )


def running_revenue(daily: DataFrame) -> DataFrame:
    """Cumulative revenue over the daily series (one row per sales day).

    The window has no partition, but its input is one row per calendar day,
    bounded by the length of the sales history, not by the data volume.
    """
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "date",
        "revenue_thb",
        F.sum(F.coalesce(F.col("revenue_thb"), F.lit(0.0))).over(w).alias("cumulative_thb"),
    )


def moving_average_revenue(daily: DataFrame, days: int = 7) -> DataFrame:
    """Average daily revenue over the ``days`` calendar days ending on each sales day.

    Days without sales (and null revenue) count as zero; the range frame on
    the day number makes gaps in the series count correctly.
    """
    day_number = F.unix_date(F.to_date("date"))
    w = Window.orderBy(day_number).rangeBetween(-(days - 1), 0)
    total = F.sum(F.coalesce(F.col("revenue_thb"), F.lit(0.0))).over(w)
    return daily.select("date", (total / F.lit(float(days))).alias(f"avg{days}_thb"))


def order_totals(clean: DataFrame) -> DataFrame:
    """One row per order: day, customer, lines, items and GBP/THB totals."""
    return clean.groupBy("transaction_id").agg(
        F.min("date").alias("date"),
        F.min("customer_id").alias("customer_id"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("quantity").cast("bigint").alias("items"),
        _sum_or_null("total_amount").alias("total_gbp"),
        _sum_or_null("thb_amount").alias("total_thb"),
    )


def basket_size_histogram(orders: DataFrame) -> DataFrame:
    """How many orders have each number of lines."""
    return orders.groupBy("lines").agg(F.count(F.lit(1)).cast("bigint").alias("orders"))


def average_order_value_daily(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy("date")
        .agg(
            F.count_distinct("transaction_id").cast("bigint").alias("orders"),
            _sum_or_null("thb_amount").alias("revenue_thb"),
        )
        .withColumn("avg_order_thb", F.col("revenue_thb") / F.col("orders"))
    )


def returns_by_product(clean: DataFrame) -> DataFrame:
    q = F.col("quantity")
    sold = F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint")
    returned = F.coalesce(-F.sum(F.when(q < 0, q)), F.lit(0)).cast("bigint")
    refund = F.coalesce(-F.sum(F.when(q < 0, F.col("thb_amount"))), F.lit(0.0))
    out = clean.groupBy("product_id").agg(
        sold.alias("sold_units"), returned.alias("returned_units"), refund.alias("refund_thb")
    )
    rate = F.when(F.col("sold_units") != 0, F.col("returned_units") / F.col("sold_units"))
    return out.select("product_id", "sold_units", "returned_units", rate.alias("return_rate"), "refund_thb")


def refund_share_by_country(clean: DataFrame) -> DataFrame:
    q = F.col("quantity")
    gross = F.coalesce(F.sum(F.when(q > 0, F.col("thb_amount"))), F.lit(0.0))
    refund = F.coalesce(-F.sum(F.when(q < 0, F.col("thb_amount"))), F.lit(0.0))
    out = clean.groupBy("customer_country").agg(gross.alias("gross_thb"), refund.alias("refund_thb"))
    share = F.when(F.col("gross_thb") != 0, F.col("refund_thb") / F.col("gross_thb"))
    return out.withColumn("refund_share", share)


def product_totals(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Units, THB revenue and the smallest name per product (within ``by`` groups)."""
    return clean.groupBy(*by, "product_id").agg(
        F.min("product_name").alias("product_name"),
        F.sum("quantity").cast("bigint").alias("units"),
        _sum_or_null("thb_amount").alias("revenue_thb"),
    )


def _product_order(measure: str) -> list[Column]:
    return [F.col(measure).desc_nulls_last(), F.col("product_id").asc_nulls_last()]


def top_products(clean: DataFrame, k: int = 10, by: str = "units") -> DataFrame:
    """The first ``k`` products by ``by`` (``units`` or ``revenue_thb``), numbered 1..k.

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps its
    best ``k`` and only those reach the final merge.
    """
    order = _product_order(by)
    top = product_totals(clean).orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return top.select(rank.alias("rank"), "product_id", "product_name", "units", "revenue_thb")


def top_products_per_country(clean: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` products by units within each customer country."""
    w = Window.partitionBy("customer_country").orderBy(*_product_order("units"))
    ranked = product_totals(clean, by=["customer_country"]).withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select(
        "customer_country", "rank", "product_id", "product_name", "units", "revenue_thb"
    )


def customer_spend(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Spend, orders and smallest name and country per customer; null spend dropped."""
    return (
        clean.where(F.col("customer_id").isNotNull())
        .groupBy(*by, "customer_id")
        .agg(
            F.min("customer_name").alias("customer_name"),
            F.min("customer_country").alias("_country"),
            _sum_or_null("thb_amount").alias("spend"),
            F.count_distinct("transaction_id").cast("bigint").alias("orders"),
        )
        .where(F.col("spend").isNotNull())
    )


def top_customers(clean: DataFrame, k: int = 10) -> DataFrame:
    """Every customer whose spend rank (1 + customers spending more) is at most ``k``.

    Only the ``k`` largest spends are ranked; every customer with one of them
    takes its rank, however many share it. The spends are written once, so equal
    ones stay equal.
    """
    spend = customer_spend(clean).transform(kept)
    largest = spend.select("spend").orderBy(F.col("spend").desc()).limit(k)
    rank = F.rank().over(Window.orderBy(F.col("spend").desc())).cast("bigint")
    ranks = largest.select("spend", rank.alias("rank")).distinct()
    return spend.join(ranks, "spend").select(
        "rank", "customer_id", "customer_name", F.col("_country").alias("customer_country"), "spend", "orders"
    )


def top_customers_per_country(clean: DataFrame, k: int = 3) -> DataFrame:
    spend = customer_spend(clean, by=["customer_country"])
    w = Window.partitionBy("customer_country").orderBy(F.col("spend").desc())
    ranked = spend.withColumn("rank", F.rank().over(w).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select("customer_country", "customer_id", "rank", "spend")


def rate_trend(kept: DataFrame) -> DataFrame:
    """Largest rate applied per day to kept rows, after the fallback."""
    return kept.groupBy("date").agg(F.max("rate").alias("gbp_thb"))


def fallback_rate_usage(kept: DataFrame) -> DataFrame:
    """Per day: kept rows, those priced at the fallback rate, and their share."""
    out = kept.groupBy("date").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(F.col("gbp_thb").isNull()).cast("bigint").alias("fallback_lines"),
    )
    return out.withColumn("fallback_share", F.col("fallback_lines") / F.col("lines"))


def rate_gaps(clean: DataFrame, rates: DataFrame) -> DataFrame:
    """Calendar days of the sales period without a usable, non-null rate.

    The day list is generated from the first and last sales day: one row per
    calendar day, bounded by the length of the history.
    """
    days = clean.select(F.to_date("date").alias("d")).transform(kept)
    span = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    calendar = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date"))
    rated = rates.where(F.col("gbp_thb").isNotNull() & F.col("rate_date").isNotNull()).select(
        F.col("rate_date").alias("date")
    ).distinct()
    per_day = days.groupBy(F.col("d").alias("date")).agg(F.count(F.lit(1)).cast("bigint").alias("sale_lines"))
    gaps = calendar.join(rated, "date", "left_anti")
    return gaps.join(per_day, "date", "left").select(
        "date", F.coalesce(F.col("sale_lines"), F.lit(0).cast("bigint")).alias("sale_lines")
    )


def rate_day_conflicts(rates: DataFrame) -> DataFrame:
    """Days with two or more usable rate records."""
    return (
        rates.where(F.col("rate_date").isNotNull())
        .groupBy("rate_date")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("records"),
            F.count_distinct("gbp_thb").cast("bigint").alias("distinct_rates"),
            F.min("gbp_thb").alias("min_rate"),
            F.max("gbp_thb").alias("max_rate"),
        )
        .where(F.col("records") >= 2)
    )


CUBE_KEYS = ("month", "customer_country", "product_id")


def _cube_levels() -> Column:
    """A row for each level of the cube: its name, and the keys that it keeps (others null)."""
    levels = [kept_keys for n in range(len(CUBE_KEYS) + 1) for kept_keys in combinations(CUBE_KEYS, n)]
    return F.inline(F.array(*[
        F.struct(F.lit("+".join(level) or "total").alias("level"), *[(F.col(k) if k in level else F.lit(None).cast("string")).alias(k) for k in CUBE_KEYS])
        for level in levels
    ]))


def _distinct_by_level(rows: DataFrame, column: str, alias: str) -> DataFrame:
    """Distinct non-null values of a column at every level.

    All rows of a value meet in one place once. There, each level drops the
    value's repetitions, and what is left is counted without moving it again.
    """
    placed = rows.where(F.col(column).isNotNull()).select(column, *CUBE_KEYS).repartition(column)
    once = placed.select(column, _cube_levels()).distinct()
    return once.groupBy("level", *CUBE_KEYS).agg(F.count(F.lit(1)).alias(alias))


def sales_cube(clean: DataFrame) -> DataFrame:
    """Revenue, units, orders and customers by month, country and product, with every subtotal.

    ``level`` names the columns that a row is broken down by, so that a missing
    country or product is told from a subtotal over all of them. Sums are added
    up from the finest level; distinct counts can't be, so each level has its own.
    """
    columns = ["customer_country", "product_id", "transaction_id", "customer_id", "thb_amount", "quantity"]
    rows = clean.select(month_text("date").alias("month"), *columns).transform(kept)
    finest = rows.groupBy(*CUBE_KEYS).agg(F.sum("thb_amount").alias("revenue_thb"), F.sum("quantity").alias("units"))
    orders = _distinct_by_level(rows, "transaction_id", "orders")
    # A customer may have very many lines, but buys the same product in few months and countries.
    customers = _distinct_by_level(rows.select("customer_id", *CUBE_KEYS).distinct(), "customer_id", "customers")
    figures = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [finest.select(_cube_levels(), "revenue_thb", "units"), orders, customers])
    none = F.lit(0).cast("bigint")
    return figures.groupBy("level", *CUBE_KEYS).agg(
        F.sum("revenue_thb").alias("revenue_thb"),
        F.sum("units").alias("units"),
        F.coalesce(F.sum("orders"), none).alias("orders"),
        F.coalesce(F.sum("customers"), none).alias("customers"),
    )


def unusual_revenue_days(clean: DataFrame, limit: float = 3.5) -> DataFrame:
    """Every calendar day's revenue beside the median of its weekday, flagged if it is far off.

    The score is the distance from that median in robust standard deviations
    (0.6745 times the distance over the median distance), so a few odd days
    don't hide each other. It is null where half of a weekday's days have the
    same revenue. Days without sales count as 0. The windows hold calendar days only.
    """
    revenue = daily_revenue(clean).select(F.to_date("date").alias("date"), "revenue_thb").transform(kept)
    span = revenue.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("date")).join(revenue, "date", "left")
    weekday = Window.partitionBy(F.weekday("date"))
    scored = (
        days.withColumn("revenue_thb", F.coalesce("revenue_thb", F.lit(0.0)))
        .withColumn("expected_thb", F.median("revenue_thb").over(weekday))
        .withColumn("distance", F.col("revenue_thb") - F.col("expected_thb"))
        .withColumn("score", F.try_divide(0.6745 * F.col("distance"), F.median(F.abs("distance")).over(weekday)))
    )
    return scored.select("date", "revenue_thb", "expected_thb", "score", F.coalesce(F.abs("score") > limit, F.lit(False)).alias("is_unusual"))
