"""Bounded-memory estimates and sampling over the clean table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmith.sinks.files import kept

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_customers(clean: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null customers (deterministic)."""
    return clean.agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers_est"))


def approx_daily_customers(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    return clean.groupBy("date").agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers_est")
    )


def daily_customer_sketches(clean: DataFrame, lg_k: int = 15) -> DataFrame:
    """A HyperLogLog sketch of each day's customers, to be stored: at most 2**lg_k bytes a day, however many there are."""
    known = clean.where(F.col("customer_id").isNotNull())
    return known.groupBy("date").agg(F.hll_sketch_agg(F.col("customer_id").cast("string"), lg_k).alias("customers"))


def customers_by_period(sketches: DataFrame) -> DataFrame:
    """Distinct customers of every calendar week and month, merged from daily sketches.

    Distinct counts of days can't be added up, but sketches can be merged, so a
    longer period needs no second look at the sales. Weeks begin on Monday.
    """
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc(F.to_date("date"), p).alias("starts")) for p in ("week", "month")])
    return sketches.select("customers", F.inline(periods)).groupBy("period", "starts").agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers_est"))


def approx_quantiles(values: DataFrame, column: str, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna style quantile sketch: rank error at most N / accuracy."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = values.agg(F.percentile_approx(column, [float(q) for q in quantiles], accuracy).alias("v"))
    nulls = F.array(*[F.lit(None).cast("double") for _ in quantiles])
    zipped = est.select(F.arrays_zip(qs.alias("q"), F.coalesce("v", nulls).alias("value_thb")).alias("z"))
    return zipped.select(F.inline("z"))


def heavy_hitter_products(clean: DataFrame, share: float = 0.01, tracked: int = 100_000) -> DataFrame:
    """Products on at least ``share`` of the lines, with their estimated line counts.

    One pass with a frequent-items sketch of at most ``tracked`` products per
    task, so memory stays bounded however many products there are. A count is
    off by at most ``3.5 / tracked`` of all lines, and the threshold is lowered
    by that much, so no frequent product is missed.
    """
    most = math.ceil(2 / share)
    sketch = clean.agg(F.expr(f"approx_top_k(product_id, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    found = sketch.select("total", F.inline("top").alias("product_id", "lines_est"))
    frequent = F.col("lines_est") >= F.lit(share - 3.5 / tracked) * F.col("total")
    return found.where(F.col("product_id").isNotNull() & frequent).drop("total")


def _end_of_sample(counts: DataFrame) -> DataFrame:
    """Per stratum ``_es``: the slice ``_edge`` where the running count reaches ``_need``, and the rows to ``_take`` of it."""
    by_slice = Window.partitionBy("_s").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.sum("_c").over(by_slice) - F.col("_c")
    edge = counts.withColumn("_before", before).where((F.col("_before") < F.col("_need")) & (F.col("_before") + F.col("_c") >= F.col("_need")))
    # Written, so that its size is known: a row for each stratum is sent to the rows, not the rows to it.
    return edge.select(F.col("_s").alias("_es"), F.col("_b").alias("_edge"), (F.col("_need") - F.col("_before")).alias("_take")).transform(kept)


def stratified_sample(
    rows: DataFrame,
    stratum: str,
    fraction: float = 0.01,
    seed: int = 42,
    identity: tuple[str, ...] = ("transaction_id", "product_id"),
    buckets: int = 65_536,
) -> DataFrame:
    """Exactly ``ceil(fraction * n)`` rows of each stratum of ``n`` rows, uniformly at random.

    Each row gets a seeded hash of its identity as a uniform key ``u``; the
    sample is the smallest keys of each stratum. The slice of ``u`` where the
    sample ends, out of ``buckets`` equal ones, is found in two steps: rows are
    counted in coarse slices, then those of the coarse slice that holds the end
    in fine ones. Slices below it are taken whole, and only the rows of that one
    slice are ranked. No task ever ranks more than about ``n / buckets`` rows,
    however large a stratum is.
    """
    key = (F.xxhash64(F.lit(seed), *[F.col(c) for c in identity]).cast("double") + 2.0**63) / 2.0**64
    keyed = (
        rows.withColumn("_u", key)
        .withColumn("_s", F.col(stratum))
        .withColumn("_b", F.least(F.floor(F.col("_u") * buckets), F.lit(buckets - 1)).cast("int"))
        .transform(kept)
    )
    coarse = F.floor(F.col("_b") / math.isqrt(buckets))
    counts = keyed.groupBy("_s", coarse.alias("_b")).agg(F.count(F.lit(1)).alias("_c"))
    size = F.sum("_c").over(Window.partitionBy("_s"))
    ends = _end_of_sample(counts.withColumn("_need", F.ceil(F.lit(float(fraction)) * size)))
    near = keyed.join(ends, keyed["_s"].eqNullSafe(ends["_es"]) & (coarse == ends["_edge"]))
    edge = _end_of_sample(near.groupBy("_s", "_b").agg(F.count(F.lit(1)).alias("_c"), F.first("_take").alias("_need")))
    located = keyed.join(edge, keyed["_s"].eqNullSafe(edge["_es"]), "inner")
    below = located.where(F.col("_b") < F.col("_edge"))
    rank = Window.partitionBy("_s").orderBy("_u", *identity)
    boundary = (
        located.where(F.col("_b") == F.col("_edge"))
        .withColumn("_rn", F.row_number().over(rank))
        .where(F.col("_rn") <= F.col("_take"))
    )
    return below.select(*rows.columns).unionByName(boundary.select(*rows.columns))
