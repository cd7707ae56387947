"""Data-quality reports on the raw source tables.

They explain where the cleaning job's counts come from: duplicate lines,
orphan keys, conflicting dimension rows and late-arriving lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmith.functions.columns import sale_day
from salesmith.operators.dedup import losers_of_dedup, most_frequent


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows, as a lazy aggregate (no driver round trip)."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def duplicate_count(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row: rows beyond the first of their key (nulls equal), 0 for none.

    Counted as the sum over keys of ``rows - 1``, with map-side partial
    aggregation; ``count_distinct`` would skip null keys and undercount.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicates"))


def is_empty(df: DataFrame) -> bool:
    """Whether ``df`` has no row; reads at most one row."""
    return df.isEmpty()


def duplicate_line_report(lines: DataFrame) -> DataFrame:
    """Lines that lose deduplication on (TransactionNo, ProductNo), and the line they lose to."""
    losers = losers_of_dedup(lines, ["TransactionNo", "ProductNo"], "LineSeq")
    return losers.select(
        F.col("LineSeq").alias("line_seq"),
        F.col("TransactionNo").alias("transaction_id"),
        F.col("ProductNo").alias("product_id"),
        F.col("kept_LineSeq").alias("kept_line_seq"),
        "exact_copy",
    )


def orphan_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Product codes on lines with no byte-equal product row."""
    codes = products.select(F.col("ProductNo").alias("product_no")).distinct()
    used = (
        lines.where(F.col("ProductNo").isNotNull())
        .groupBy(F.col("ProductNo").alias("product_no"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"), F.min("Date").alias("first_sale"))
    )
    return used.join(codes, "product_no", "left_anti")


def orphan_customers(lines: DataFrame, shoppers: DataFrame) -> DataFrame:
    numbers = shoppers.select(F.col("CustomerNo").alias("customer_no")).distinct()
    used = (
        lines.where(F.col("CustomerNo").isNotNull())
        .groupBy(F.col("CustomerNo").alias("customer_no"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"), F.min("Date").alias("first_sale"))
    )
    return used.join(numbers, "customer_no", "left_anti")


def product_key_conflicts(products: DataFrame) -> DataFrame:
    return (
        products.groupBy(F.col("ProductNo").alias("product_no"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_distinct("ProductName").cast("bigint").alias("distinct_names"),
            F.array_sort(F.collect_set("ProductName")).alias("names"),
        )
        .where(F.col("rows") >= 2)
    )


def customer_key_conflicts(shoppers: DataFrame) -> DataFrame:
    return (
        shoppers.groupBy(F.col("CustomerNo").alias("customer_no"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_distinct("Country").cast("bigint").alias("distinct_countries"),
            F.count_distinct("Name").cast("bigint").alias("distinct_names"),
            F.array_sort(F.collect_set("Country")).alias("countries"),
        )
        .where(F.col("rows") >= 2)
    )


def _stripped(c: str) -> F.Column:
    # Without leading and trailing white space, not only blanks.
    return F.regexp_replace(F.col(c), r"^\s+|\s+$", "")


def _loose_code(c: str) -> F.Column:
    return F.upper(_stripped(c))


def product_master(products: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per product over all spellings of its code: most frequent name, spellings and sales lines.

    Codes mean the same product if they are equal once trimmed and upper-cased.
    Lines are counted by written code first, so a popular product is one row per
    spelling when its spellings meet.
    """
    sold = lines.where(F.col("ProductNo").isNotNull()).groupBy("ProductNo").agg(F.count(F.lit(1)).alias("lines"))
    listed = products.where(F.col("ProductNo").isNotNull())
    codes = sold.unionByName(listed.select("ProductNo").distinct().withColumn("lines", F.lit(0).cast("bigint")))
    spelled = codes.groupBy(_loose_code("ProductNo").alias("product_code")).agg(
        F.array_sort(F.collect_set("ProductNo")).alias("spellings"), F.sum("lines").alias("lines")
    )
    named = listed.select(_loose_code("ProductNo").alias("product_code"), _stripped("ProductName").alias("name")).where("name != ''")
    return spelled.join(most_frequent(named, "product_code", "name", "product_name"), "product_code", "left").select(
        "product_code", "product_name", "spellings", "lines"
    )


def near_miss_product_codes(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Orphan sales codes that match a product code after trimming and upper-casing."""
    orphans = orphan_products(lines, products).select("product_no", "lines")
    codes = products.select(F.col("ProductNo").alias("matched_code")).distinct()
    return (
        orphans.withColumn("_loose", _loose_code("product_no"))
        .join(codes.withColumn("_loose", _loose_code("matched_code")), "_loose")
        .select("product_no", "matched_code", "lines")
    )


def late_line_report(lines: DataFrame) -> DataFrame:
    """Per sale day: lines, lines loaded after the day ended, and the longest delay in days."""
    day = sale_day("Date")
    dated = lines.where(F.col("Date").isNotNull()).select(day.alias("sale_day"), F.to_date("LoadedAt").alias("load_day"))
    return dated.groupBy("sale_day").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(F.col("load_day") > F.col("sale_day")).cast("bigint").alias("late_lines"),
        F.max(F.date_diff("load_day", "sale_day")).cast("int").alias("max_delay_days"),
    )


def country_normalization_report(clean: DataFrame) -> DataFrame:
    """Customer countries that differ only by letter case or surrounding blanks.

    Clean lines are counted per country first (one partial aggregate, so a
    country's lines never travel as rows), then spellings are grouped by
    their lower-cased, trimmed form; forms with two or more spellings are
    reported, one row per spelling with its line count.
    """
    per_country = clean.where(F.col("customer_country").isNotNull()).groupBy("customer_country").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines")
    )
    keyed = per_country.withColumn("country_key", F.lower(F.trim(F.col("customer_country"))))
    forms = keyed.groupBy("country_key").agg(F.count(F.lit(1)).cast("bigint").alias("spellings"))
    return (
        keyed.join(forms.where(F.col("spellings") >= 2), "country_key")
        .select("country_key", "customer_country", "lines", "spellings")
    )


def rate_feed_health(checked: DataFrame, rates: DataFrame) -> DataFrame:
    """Per month: days with a usable rate, their share of the month, and fetch outcomes.

    ``checked`` holds one row per distinct fetch with its ``reason`` (null
    when usable); ``rates`` holds the rate records of usable fetches. A day
    counts as covered when some record for it carries a rate, since a record
    without one leaves its lines on the fallback rate. Months come from both
    fetch times and rate days, so a month with only failed fetches shows zero
    coverage.
    """
    fetches = checked.groupBy(F.date_format("FetchedAt", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("fetches"),
        F.count_if(F.col("reason").isNotNull()).cast("bigint").alias("rejected_fetches"),
    )
    covered = (
        rates.where(F.col("rate_date").isNotNull() & F.col("gbp_thb").isNotNull())
        .groupBy(F.date_format("rate_date", "yyyy-MM").alias("month"))
        .agg(F.count_distinct("rate_date").cast("bigint").alias("covered_days"))
    )
    zero = F.lit(0).cast("bigint")
    days = F.dayofmonth(F.last_day(F.to_date(F.concat(F.col("month"), F.lit("-01")))))
    return (
        fetches.join(covered, "month", "full")
        .select(
            "month",
            days.alias("days_in_month"),
            F.coalesce("covered_days", zero).alias("covered_days"),
            F.coalesce("fetches", zero).alias("fetches"),
            F.coalesce("rejected_fetches", zero).alias("rejected_fetches"),
        )
        .withColumn("coverage", F.col("covered_days") / F.col("days_in_month"))
    )


def value_conflicts(df: DataFrame, key: str, value: str) -> DataFrame:
    """Keys carrying more than one non-null ``value``, one row per (key, value).

    ``lines`` counts the rows of each pair, ``values`` the distinct values of
    the key, and ``kept`` marks the value a dimension built from these rows
    keeps: the most frequent one, the smallest on ties. Rows are first
    counted per (key, value), so the window runs over at most one row per
    distinct value of a key, however many rows that key has.
    """
    counts = df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).groupBy(key, value).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines")
    )
    per_key = Window.partitionBy(key)
    rank = F.row_number().over(per_key.orderBy(F.col("lines").desc(), F.col(value)))
    return (
        counts.withColumn("values", F.count(F.lit(1)).over(per_key).cast("bigint"))
        .where(F.col("values") >= 2)
        .withColumn("kept", rank == 1)
        .select(key, value, "lines", "values", "kept")
    )
