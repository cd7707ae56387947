"""How published revenue comes about and how it changes between snapshots.

These jobs account for lines that cleaning removes, for revenue that rests on
the fallback rate, and for differences between the snapshots of two days.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmith.config import CLEAN_COLUMNS, DEDUP_KEYS, FALLBACK_RATE
from salesmith.functions.columns import fill_rate, line_amount, month_text, nulls_last_key, sale_day
from salesmith.operators.enrich import day_key, first_products, first_shoppers
from salesmith.plans.clean import DEDUP_KEY_COLUMNS, clean_sales_frame, cleaning, is_valid_line, with_clean_sales
from salesmith.plans.etl import snapshot_as_of
from salesmith.session import work_path
from salesmith.sinks.files import kept, stage
from salesmith.sources import rate_feed, tables


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale month, source lines and pounds = duplicates + invalid lines + published sales.

    The published figures come from the clean sales themselves, so a line lost
    or priced differently by cleaning shows up as a difference. Repeated copies
    of a line count once; lines without a date have a row of null month.
    """
    lines = tables.txn_lines(spark, tables_dir).select("LineSeq", *DEDUP_KEYS, "Date", "Price", "Quantity").distinct()
    firsts = lines.groupBy(*DEDUP_KEYS).agg(F.min("LineSeq").alias("LineSeq")).select("LineSeq", F.lit(True).alias("first"))
    first = F.col("first").isNotNull()
    valid = is_valid_line("Price", "TransactionNo", "Date")
    pounds = F.nanvl(line_amount("Price", "Quantity"), F.lit(None).cast("double"))

    def figures(name: str, chosen: Column) -> list[Column]:
        return [F.count_if(chosen).alias(f"{name}_lines"), F.sum(F.when(chosen, pounds)).alias(f"{name}_gbp")]

    source = lines.join(firsts, "LineSeq", "left").groupBy(F.date_format("Date", "yyyy-MM").alias("month")).agg(
        *figures("source", F.lit(True)), *figures("duplicate", ~first), *figures("invalid", first & ~valid)
    )
    published = clean_sales_frame(spark, tables_dir).groupBy(month_text("date").alias("sales_month")).agg(
        F.count(F.lit(1)).alias("published_lines"), F.sum("total_amount").alias("published_gbp")
    )
    both = source.join(published, source["month"] == published["sales_month"], "full")
    totals = [c for c in both.columns if c.endswith(("_lines", "_gbp"))]
    return both.select(F.coalesce("month", "sales_month").alias("month"), *[F.coalesce(c, F.lit(0)).alias(c) for c in totals])


def fallback_rate_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly THB revenue as published, and as it would be with the last known rate instead of the fallback.

    Lines are summed by day first; only days, which the length of the sales
    history bounds, meet the rates in one ordered window.
    """
    fallback = F.col("gbp_thb").isNull()
    days = cleaning(spark, tables_dir).kept.groupBy(F.to_date("date").alias("day")).agg(
        F.count_if(fallback).alias("fallback_lines"),
        F.sum("thb_amount").alias("revenue_thb"),
        F.sum(F.when(~fallback, F.col("thb_amount"))).alias("rated_thb"),
        F.sum(F.when(fallback, F.col("total_amount"))).alias("fallback_gbp"),
    )
    rates = rate_feed.best_rate_per_day(tables.rate_payloads(spark, tables_dir)).select(F.col("rate_date").alias("day"), "best.gbp_thb")
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_known = F.coalesce(F.last("gbp_thb", ignorenulls=True).over(so_far), F.lit(FALLBACK_RATE))
    rated = days.join(rates, "day", "full").withColumn("repriced_thb", F.col("fallback_gbp") * last_known)
    out = rated.where(F.col("fallback_lines").isNotNull()).groupBy(F.date_format("day", "yyyy-MM").alias("month")).agg(
        F.sum("fallback_lines").alias("fallback_lines"),
        F.sum("revenue_thb").alias("revenue_thb"),
        F.sum("rated_thb").alias("rated_thb"),
        F.sum("repriced_thb").alias("repriced_thb"),
    )
    total = F.coalesce(F.col("rated_thb") + F.col("repriced_thb"), "rated_thb", "repriced_thb")
    return out.select("month", "fallback_lines", "revenue_thb", total.alias("last_known_thb"))


def _versions(firsts: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Rows that were a key's first one at some month's end, with the months ``since`` and ``until`` (null: still).

    ``firsts`` holds the first row by ``order`` among those that arrived in each
    month ``since``, so a key has at most as many rows as there are months.
    """
    earlier = Window.partitionBy(*keys).orderBy("since")
    best = F.min(order).over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    leading = firsts.withColumn("_best", best).where(F.col("_best").isNull() | (F.col(order) < F.col("_best"))).drop("_best")
    return leading.withColumn("until", F.lead("since").over(earlier))


def _in_force(as_of: Column | str = "as_of") -> Column:
    as_of = F.col(as_of) if isinstance(as_of, str) else as_of
    return (F.col("since") <= as_of) & (F.col("until").isNull() | (F.col("until") > as_of))


def revenue_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and THB revenue of every sale month in each month-end snapshot, beside the snapshot before.

    All snapshots come from one pass: a line counts from the end of the month it
    was loaded in until a line that precedes it in its key arrives. Lines are
    summed by sale day and those two months before snapshots and rates are joined.
    """
    lines = tables.txn_lines(spark, tables_dir).where(F.col("LoadedAt").isNotNull()).withColumn("since", F.last_day(sale_day("LoadedAt")))
    columns = ["Date", "Price", "Quantity"]
    firsts = lines.groupBy(*DEDUP_KEYS, "since").agg(F.min("LineSeq").alias("LineSeq"), *[F.min_by(c, "LineSeq").alias(c) for c in columns])
    days = (
        _versions(firsts, list(DEDUP_KEYS), "LineSeq")
        .where(is_valid_line("Price", "TransactionNo", "Date"))
        .groupBy(sale_day("Date").alias("day"), "since", "until")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(line_amount("Price", "Quantity")).alias("gbp"))
    )
    span = lines.agg(F.min("since").alias("first"), F.max("since").alias("last")).where(F.col("first").isNotNull())
    months = span.select(F.explode(F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    snapshots = months.select(F.last_day("month_start").alias("as_of")).transform(kept)

    records = rate_feed.records_with_fetch_time(tables.rate_payloads(spark, tables_dir)).where("rate_date is not null and FetchedAt is not null")
    place = F.struct(*nulls_last_key("fetch_id", "position")).alias("place")
    rates = records.groupBy(F.col("rate_date").alias("day"), F.last_day(sale_day("FetchedAt")).alias("since")).agg(
        F.min(F.struct(place, "gbp_thb")).alias("record")
    )
    rates = _versions(rates.select("day", "since", "record.*"), ["day"], "place")
    day_rates = snapshots.join(rates, _in_force()).select("as_of", "day", "gbp_thb")

    revenue = (
        snapshots.join(days, _in_force()).join(day_rates, ["as_of", "day"], "left")
        .groupBy("as_of", F.date_format("day", "yyyy-MM").alias("month"))
        .agg(F.sum("lines").alias("lines"), F.sum(F.col("gbp") * fill_rate("gbp_thb")).alias("revenue_thb"))
    )
    by_snapshot = Window.partitionBy("month").orderBy("as_of")
    follows = F.lag("as_of").over(by_snapshot) == F.last_day(F.add_months("as_of", -1))
    return revenue.withColumn("previous_thb", F.when(follows, F.lag("revenue_thb").over(by_snapshot)))


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality counts that a full refresh would have reported at the end of every day since the first load.

    No day is cleaned again. What each day changed is added up instead: rows that
    new lines and newly fetched rate records make for a sale day, and keys whose
    first line appears or gives way to an earlier one.
    """
    lines = tables.txn_lines(spark, tables_dir).withColumn("day", sale_day("LoadedAt"))
    products = first_products(tables.products(spark, tables_dir)).select("ProductNo", F.col("matches").alias("_products"))
    shoppers = first_shoppers(tables.shoppers(spark, tables_dir)).select("CustomerNo", F.col("matches").alias("_shoppers"))
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    loaded = lines.join(products, "ProductNo", "left").join(shoppers, "CustomerNo", "left").groupBy("day", day_key("Date").alias("rate_day")).agg(
        F.sum(F.coalesce("_products", one) * F.coalesce("_shoppers", one)).alias("lines"), F.lit(0).cast("bigint").alias("records"))
    records = rate_feed.records_with_fetch_time(tables.rate_payloads(spark, tables_dir)).select("fetch_id", "position", "rate_date", "FetchedAt").distinct()
    fetched = records.groupBy(sale_day("FetchedAt").alias("day"), day_key("rate_date").alias("rate_day")).agg(none.alias("lines"), F.count(F.lit(1)).alias("records"))
    so_far = Window.partitionBy("rate_day").orderBy("day")
    joined_rows = F.sum("lines").over(so_far) * F.greatest(one, F.sum("records").over(so_far))
    rows = loaded.union(fetched).groupBy("rate_day", "day").agg(F.sum("lines").alias("lines"), F.sum("records").alias("records")).withColumn("rows", joined_rows)
    initial = rows.select("day", (F.col("rows") - F.lag("rows", 1, 0).over(so_far)).alias("initial_rows"), none.alias("bad_rows_removed"), none.alias("final_rows"))

    firsts = lines.withColumnRenamed("day", "since").groupBy(*DEDUP_KEYS, "since").agg(
        F.min("LineSeq").alias("LineSeq"), *[F.min_by(c, "LineSeq").alias(c) for c in ("Date", "Price")])
    terms = F.inline(F.array(F.struct(F.col("since").alias("day"), F.lit(1).alias("n")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("n"))))
    kept_lines = _versions(firsts, list(DEDUP_KEYS), "LineSeq").select(is_valid_line("Price", "TransactionNo", "Date").alias("ok"), terms).where("day is not null")
    keys = kept_lines.select("day", none, F.when(F.col("ok"), 0).otherwise(F.col("n")), F.when(F.col("ok"), F.col("n")).otherwise(0))

    span = lines.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day")).transform(kept)
    counts = ["initial_rows", "bad_rows_removed", "final_rows"]
    daily = initial.union(keys).union(calendar.select("day", none, none, none)).groupBy("day").agg(*[F.sum(c).alias(c) for c in counts])
    totals = daily.select("day", *[F.sum(c).over(Window.orderBy("day")).alias(c) for c in counts]).join(calendar, "day")
    duplicates = F.col("initial_rows") - F.col("bad_rows_removed") - F.col("final_rows")
    return totals.select(F.col("day").alias("run_day"), "initial_rows", duplicates.alias("duplicates_dropped"), "bad_rows_removed", "final_rows")


def changes_between(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows added, removed or changed from one clean table to another, matched on order and product.

    A changed row lists its differing columns. Nulls are equal to each other.
    Clean tables have one row per key. Where both were deduplicated by that key,
    their rows already lie together and are matched without being moved again.
    """
    values = [c for c in CLEAN_COLUMNS if c not in DEDUP_KEY_COLUMNS]
    old, new = (df.select(*DEDUP_KEY_COLUMNS, F.lit(name).alias("side"), F.struct(*CLEAN_COLUMNS).alias("row")) for name, df in (("old", old), ("new", new)))
    sides = [F.max(F.when(F.col("side") == name, F.col("row"))).alias(name) for name in ("old", "new")]
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values]))
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (
        old.union(new).groupBy(*DEDUP_KEY_COLUMNS).agg(*sides)
        .select(change.alias("change"), F.when(both, differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
                F.coalesce("new", "old").alias("row"))
        .where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
        .select("change", "changed_columns", "row.*")
    )


def snapshot_changes(
    spark: SparkSession,
    tables_dir: str,
    from_day: _dt.date | str = _dt.date(2024, 1, 30),
    to_day: _dt.date | str = _dt.date(2024, 2, 29),
    output_path: str | None = None,
) -> DataFrame:
    """The change feed from one day's snapshot to another's, written for downstream copies of the clean table."""
    feed = changes_between(snapshot_as_of(spark, tables_dir, from_day), snapshot_as_of(spark, tables_dir, to_day))
    return stage(feed, output_path or work_path(spark, "changes", f"{from_day}_{to_day}"))


# Reference SQL (DuckDB) of the jobs above, over views of the source tables.
REVENUE_RECONCILIATION_SQL = with_clean_sales(
    """, l AS (
  SELECT *, row_number() OVER (PARTITION BY TransactionNo, ProductNo ORDER BY LineSeq) > 1 AS again,
         coalesce(Price >= 0 AND TransactionNo IS NOT NULL AND Date IS NOT NULL, false) AS valid
  FROM (SELECT DISTINCT LineSeq, TransactionNo, ProductNo, Date, Price, Quantity FROM txn_lines)
), s AS (
  SELECT strftime(Date, '%Y-%m') AS month, count(*) AS source_lines, sum(Price * Quantity) AS source_gbp,
         count(*) FILTER (WHERE again) AS duplicate_lines, sum(Price * Quantity) FILTER (WHERE again) AS duplicate_gbp,
         count(*) FILTER (WHERE NOT again AND NOT valid) AS invalid_lines,
         sum(Price * Quantity) FILTER (WHERE NOT again AND NOT valid) AS invalid_gbp
  FROM l GROUP BY 1
), p AS (SELECT substr(date, 1, 7) AS month, count(*) AS n, sum(total_amount) AS gbp FROM clean_sales GROUP BY 1)
SELECT s.month, source_lines, coalesce(source_gbp, 0) AS source_gbp, duplicate_lines, coalesce(duplicate_gbp, 0) AS duplicate_gbp,
       invalid_lines, coalesce(invalid_gbp, 0) AS invalid_gbp, coalesce(p.n, 0) AS published_lines, coalesce(p.gbp, 0) AS published_gbp
FROM s LEFT JOIN p ON s.month = p.month"""
)

FALLBACK_RATE_IMPACT_SQL = with_clean_sales(
    """, known AS (
  SELECT rate_date, arg_max(gbp_thb, (p.FetchedAt, r.fetch_id, r.position)) AS gbp_thb
  FROM rate_records r JOIN rp_distinct p ON p.FetchId = r.fetch_id
  WHERE r.rate_date IS NOT NULL AND r.gbp_thb IS NOT NULL GROUP BY rate_date
), k AS (
  SELECT CAST(date AS DATE) AS day, gbp_thb, total_amount, thb_amount FROM sales_ranked
  WHERE rn = 1 AND price >= 0 AND transaction_id IS NOT NULL AND date IS NOT NULL
)
SELECT strftime(k.day, '%Y-%m') AS month, CAST(count(*) FILTER (WHERE k.gbp_thb IS NULL) AS BIGINT) AS fallback_lines,
       sum(thb_amount) AS revenue_thb,
       sum(CASE WHEN k.gbp_thb IS NULL THEN total_amount * coalesce(known.gbp_thb, 42.0) ELSE thb_amount END) AS last_known_thb
FROM k ASOF LEFT JOIN known ON k.day >= known.rate_date GROUP BY 1"""
)
