"""Keep the first row per key, skew-proof.

"First" is an explicit order, never arrival order, so reruns and task
retries give the same rows. The first row is found with a ``min`` over a
struct of the order keys followed by the row itself. Unlike a window, that
aggregate is combined on the map side before the shuffle, so a key holding a
third of the table still leaves each map task as a single row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmith.sinks.files import kept


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    carry: Sequence[str] | None = None,
    count_as: str = "rows",
) -> DataFrame:
    """One row per distinct ``keys`` (nulls equal): the first row by ``order_by``.

    ``order_by`` columns sort ascending with nulls first; use
    :func:`salesmith.functions.columns.nulls_last_key` for nulls last. The
    result holds ``count_as`` (rows of the key) followed by the ``carry``
    columns of the first row, by default all columns of ``df``.
    """
    carry = list(carry if carry is not None else df.columns)
    order_fields = [c.alias(f"_o{i}") for i, c in enumerate(order_by)]
    row = F.struct(*[F.col(c) for c in carry]).alias("row")
    grouped = df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)])
    firsts = grouped.agg(
        F.count(F.lit(1)).alias(count_as),
        F.min(F.struct(*order_fields, row)).alias("_first"),
    )
    return firsts.select(count_as, *[F.col(f"_first.row.{c}").alias(c) for c in carry])


def most_frequent(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Per ``key``: its most frequent non-null ``value`` (ties: smallest), partially aggregated."""
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    best = first_per_key(counts, [key], [(-F.col("_n")), F.col(value)], carry=[key, value], count_as="_values")
    return best.select(key, F.col(value).alias(alias))


def first_by_id(df: DataFrame, keys: Sequence[str], row_id: str, *totals: Column) -> DataFrame:
    """One row per distinct ``keys`` (nulls equal): the row with the smallest ``row_id``, and ``totals`` over all rows.

    Rows that share a ``row_id`` must be copies of each other. ``min_by``
    keeps one buffer per column, so numbers are aggregated by hash without a
    sort, and columns that nobody reads drop out of the plan.
    """
    carry = [c for c in df.columns if c not in (*keys, row_id)]
    return df.groupBy(*keys).agg(*totals, F.min(row_id).alias(row_id), *[F.min_by(c, row_id).alias(c) for c in carry])


def losers_of_dedup(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Rows that are not the first of their key by ``order_col`` (never null).

    Every row except exactly one copy of the first is returned, with
    ``kept_<order_col>`` and ``exact_copy`` (null-safe equal to the first row
    in every column). Copies of the first row are counted per key and
    re-emitted, so no single task ever holds a whole hot key. Keys are counted
    first, so that only rows of repeated keys are compared and written.
    """
    cols = df.columns
    counts = df.groupBy(*[F.col(k).alias(f"_r{i}") for i, k in enumerate(keys)]).agg(F.count(F.lit(1)).alias("_n"))
    repeated = counts.where("_n > 1").drop("_n")
    same_key = reduce(and_, [df[k].eqNullSafe(repeated[f"_r{i}"]) for i, k in enumerate(keys)])
    df = df.join(repeated, same_key, "left_semi").transform(kept)
    first = (
        df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)])
        .agg(F.min(F.struct(F.col(order_col).alias("_o"), F.struct(*cols).alias("row"))).alias("_first"))
        .select(*[f"_k{i}" for i in range(len(keys))], F.col("_first.row").alias("_first_row"))
    )
    cond = [df[k].eqNullSafe(first[f"_k{i}"]) for i, k in enumerate(keys)]
    joined = df.join(first, cond, "inner")
    same_as_first = [F.col(c).eqNullSafe(F.col(f"_first_row.{c}")) for c in cols]
    exact = same_as_first[0]
    for c in same_as_first[1:]:
        exact = exact & c
    tagged = joined.select(
        *cols,
        F.col(f"_first_row.{order_col}").alias(f"kept_{order_col}"),
        exact.alias("exact_copy"),
        (F.col(order_col) == F.col(f"_first_row.{order_col}")).alias("_is_first_seq"),
        *[F.col(f"_k{i}") for i in range(len(keys))],
    )
    later = tagged.where(~F.col("_is_first_seq")).drop("_is_first_seq", *[f"_k{i}" for i in range(len(keys))])
    # Rows sharing the first row's order value: all copies but one are
    # reported. Count them per distinct row and re-emit, skipping one copy of
    # the first row itself.
    copies = (
        tagged.where(F.col("_is_first_seq"))
        .groupBy(*[f"_k{i}" for i in range(len(keys))], *cols, f"kept_{order_col}", "exact_copy")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_from", F.when(F.col("exact_copy"), F.lit(2)).otherwise(F.lit(1)))
    )
    extra = copies.where(F.col("_n") >= F.col("_from")).select(
        *cols,
        f"kept_{order_col}",
        "exact_copy",
        F.explode(F.sequence(F.col("_from"), F.col("_n"))).alias("_copy"),
    ).drop("_copy")
    return later.unionByName(extra)
