"""Streaming cleaning: sales lines arrive by load time, the clean table stays current.

Each micro-batch is reduced to one record per dedup key and appended to a log,
which is the only state: nothing else about earlier lines is stored, and a
restart goes on after the last committed micro-batch.

A job keeps the log that it reads. ``keys`` has how many rows a key's lines
make once joined, and whether its first line is valid; records of several
batches add up. ``firsts`` has a key's first source line, named and priced; of
several, the one with the smallest line number counts. For daily revenue it
holds only the line's day, its amount and whether it came in time. Each epoch has its own
folder, which a replayed batch overwrites, so every line counts exactly once,
in whatever order lines arrive.

Every COMPACT_EVERY epochs, the merged records of all keys so far are written
together. Readers start from the newest such copy and add the epochs after it,
so they never open more than that many epoch folders, however long the stream runs.
"""

from __future__ import annotations

import datetime as _dt
import posixpath
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmith.config import CLEAN_COLUMNS, DEDUP_KEYS, FALLBACK_RATE
from salesmith.functions.columns import day_text, line_amount, sale_day
from salesmith.operators.dedup import first_by_id, first_per_key
from salesmith.operators.enrich import day_key, price_in_thb
from salesmith.plans.clean import first_lines, is_valid_line, priced_firsts
from salesmith.sinks.files import is_committed, path_exists, subfolders

COMPACT_EVERY = 100

# Stored first rows; declared so that a log without any rows can be read.
FIRSTS_SCHEMA = """line_seq bigint, transaction_id string, date timestamp_ntz, product_id string, price double,
quantity bigint, customer_id double, product_name string, customer_country string, customer_name string,
total_amount double, join_date string, thb_amount double, ok boolean, on_time boolean, sale_month int, epoch int"""

KEYS_SCHEMA = "transaction_id string, product_id string, rows bigint, ok boolean, line_seq bigint, epoch int"


KEY = ["transaction_id", "product_id"]


class Dimensions(NamedTuple):
    """What lines are joined to, one row per product code, customer number and day."""

    products: DataFrame
    shoppers: DataFrame
    day_rates: DataFrame


def write_keys(lines: DataFrame, epoch_id: int, sink_dir: str, dimensions: Dimensions) -> None:
    """The keys of one micro-batch: the rows that their lines make once joined, and whether the first line is valid."""
    checked = lines.withColumn("ok", is_valid_line("Price", "TransactionNo", "Date"))
    first_lines(checked, *dimensions).select(
        F.col("TransactionNo").alias("transaction_id"),
        F.col("ProductNo").alias("product_id"),
        "rows",
        "ok",
        F.col("LineSeq").alias("line_seq"),
    ).write.mode("overwrite").parquet(f"{sink_dir}/keys/epoch={epoch_id}")


def write_clean_lines(lines: DataFrame, epoch_id: int, sink_dir: str, dimensions: Dimensions, fallback_rate: float = FALLBACK_RATE) -> None:
    """The first lines of one micro-batch, named and priced."""
    priced = priced_firsts(first_by_id(lines, DEDUP_KEYS, "LineSeq"), *dimensions, fallback_rate)
    _write_firsts(priced.drop("fetch_id", "position", "gbp_thb", "rate"), lines, epoch_id, sink_dir)


def write_revenue_lines(
    lines: DataFrame, epoch_id: int, sink_dir: str, dimensions: Dimensions, allowed_days: int, fallback_rate: float = FALLBACK_RATE
) -> None:
    """What the first lines of one micro-batch add to their days, and the load time that it reached.

    Lines are priced where they are read, so that only results are moved.
    """
    lines.agg(F.max("LoadedAt").alias("loaded_through")).write.mode("overwrite").parquet(f"{sink_dir}/progress/epoch={epoch_id}")
    rates = dimensions.day_rates.select("rate_day", "gbp_thb")
    sized = lines.withColumns({"rate_day": day_key("Date"), "total_amount": line_amount("Price", "Quantity")})
    priced = price_in_thb(sized.join(rates, "rate_day", "left"), fallback_rate).select(
        F.col("TransactionNo").alias("transaction_id"),
        F.col("ProductNo").alias("product_id"),
        F.col("LineSeq").alias("line_seq"),
        sale_day("Date").alias("day"),
        "thb_amount",
        is_valid_line("Price", "TransactionNo", "Date").alias("ok"),
        on_time(allowed_days).alias("on_time"),
    )
    firsts = first_by_id(priced, KEY, "line_seq").withColumn("join_date", day_text("day")).drop("day")
    _write_firsts(firsts, lines, epoch_id, sink_dir)


def _sale_month(day: Column) -> Column:
    """Year and month as one number; 0 without a day."""
    return F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0))


def _write_firsts(firsts: DataFrame, lines: DataFrame, epoch_id: int, sink_dir: str) -> None:
    """Log the first ``lines`` of a micro-batch, but for those that follow a stored line of their key and month."""
    firsts = firsts.withColumn("sale_month", _sale_month(F.to_date("join_date")))
    stored = _logged(lines.sparkSession, sink_dir, "firsts", FIRSTS_SCHEMA, epoch_id, epoch_id)
    if stored is not None:
        months = [r[0] for r in lines.select(_sale_month(sale_day("Date"))).distinct().collect()]
        stored = stored.where(F.col("sale_month").isin(months)).select(*[F.col(c).alias(f"_{c}") for c in (*KEY, "line_seq")])
        firsts = firsts.join(stored, _same_key(firsts, stored, "_") & (F.col("_line_seq") <= F.col("line_seq")), "left_anti")
    # Lines of an order lie together, where their numbers take less room.
    ordered = firsts.sortWithinPartitions("sale_month", "transaction_id", "line_seq")
    ordered.write.mode("overwrite").partitionBy("sale_month").parquet(f"{sink_dir}/firsts/epoch={epoch_id}")


def _same_key(a: DataFrame, b: DataFrame, prefix: str) -> Column:
    """Rows of a and b have the same key, nulls equal; b's columns carry the prefix."""
    return reduce(and_, [a[c].eqNullSafe(b[f"{prefix}{c}"]) for c in KEY])


def _logged(
    spark: SparkSession, sink_dir: str, log: str, schema: str, copies_before: int | None = None, before: int | None = None
) -> DataFrame | None:
    """Records of a log: its newest compacted copy and the epochs after that one; None without any.

    With ``copies_before``, only copies made before that epoch are used; with
    ``before``, only epochs before that one.
    """
    copies = [int(n.partition("=")[2]) for n in subfolders(spark, f"{sink_dir}/{log}_compacted")]
    copies = [
        n for n in copies if (copies_before is None or n < copies_before) and is_committed(spark, f"{sink_dir}/{log}_compacted/through={n}")
    ]
    through = max(copies, default=-1)
    epochs = [int(n.partition("=")[2]) for n in subfolders(spark, f"{sink_dir}/{log}")]
    epochs = [f"{sink_dir}/{log}/epoch={n}" for n in epochs if n > through and (before is None or n < before)]
    parts = [spark.read.schema(schema).option("basePath", f"{sink_dir}/{log}").parquet(*epochs)] if epochs else []
    if copies:
        parts.append(spark.read.schema(schema).parquet(f"{sink_dir}/{log}_compacted/through={through}"))
    return reduce(DataFrame.unionByName, parts) if parts else None


def _is_merged(records: DataFrame) -> bool:
    """Whether the records are of a single epoch or compacted copy, which has one for each key already."""
    return len({posixpath.dirname(f).split("/sale_month=")[0] for f in records.inputFiles()}) < 2


def _first(records: DataFrame) -> DataFrame:
    """The first line of each key."""
    return records if _is_merged(records) else first_per_key(records, KEY, [F.col("line_seq")], count_as="_n").drop("_n")


def _summed(records: DataFrame) -> DataFrame:
    """One record for each key: all its rows, and whether its first line is valid."""
    if _is_merged(records):
        return records
    return first_by_id(records.select(*KEY, "line_seq", "ok", F.col("rows").alias("_rows")), KEY, "line_seq", F.sum("_rows").alias("rows")).drop("_rows")


def compact(spark: SparkSession, sink_dir: str, epoch_id: int) -> None:
    """Write the merged records of all keys up to this epoch; a replayed epoch writes its copy again."""
    keys = _logged(spark, sink_dir, "keys", KEYS_SCHEMA, epoch_id)
    if keys is not None:
        _summed(keys).write.mode("overwrite").parquet(f"{sink_dir}/keys_compacted/through={epoch_id}")
    firsts = _logged(spark, sink_dir, "firsts", FIRSTS_SCHEMA, epoch_id)
    if firsts is not None:
        months = _first(firsts).hint("rebalance", "sale_month").write.mode("overwrite").partitionBy("sale_month")
        months.parquet(f"{sink_dir}/firsts_compacted/through={epoch_id}")


def run_stream(
    lines: DataFrame,
    write_epoch: Callable[[DataFrame, int], None],
    sink_dir: str,
    checkpoint_dir: str,
    on_epoch=None,
    available_now: bool = True,
):
    """Start the stream of lines; with ``available_now`` it drains the input and stops.

    ``write_epoch`` writes a micro-batch to the log that the job keeps.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, epoch_id)
        if (epoch_id + 1) % COMPACT_EVERY == 0:
            compact(batch.sparkSession, sink_dir, epoch_id)
        if on_epoch is not None:
            on_epoch(batch.sparkSession, epoch_id)

    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def latest_firsts(spark: SparkSession, sink_dir: str) -> DataFrame | None:
    records = _logged(spark, sink_dir, "firsts", FIRSTS_SCHEMA)
    return None if records is None else _first(records).drop("sale_month")


def clean_table(spark: SparkSession, sink_dir: str, schema_like: DataFrame) -> DataFrame:
    """The streamed clean table: the first row per key, valid ones, 11 columns."""
    firsts = latest_firsts(spark, sink_dir)
    if firsts is None:
        return spark.createDataFrame([], schema_like.schema)
    return firsts.where("ok").select(
        *[F.col("join_date").alias("date") if c == "date" else F.col(c) for c in CLEAN_COLUMNS]
    )


def quality_table(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Quality counts from the key records: initial = duplicates + bad + final."""
    zero = F.lit(0).cast("bigint")
    records = _logged(spark, sink_dir, "keys", KEYS_SCHEMA)
    if records is None:
        return spark.range(1).select(*[zero.alias(c) for c in ("initial_rows", "duplicates_dropped", "bad_rows_removed", "final_rows")])
    return _summed(records).agg(
        F.coalesce(F.sum("rows"), zero).cast("bigint").alias("initial_rows"),
        F.coalesce(F.sum(F.col("rows") - 1), zero).cast("bigint").alias("duplicates_dropped"),
        F.count_if(~F.col("ok")).cast("bigint").alias("bad_rows_removed"),
        F.count_if(F.col("ok")).cast("bigint").alias("final_rows"),
    )


def on_time(allowed_days: int) -> Column:
    """The line loaded before its sale day's start plus ``allowed_days + 1`` days."""
    return F.col("LoadedAt") < sale_day("Date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(allowed_days + 1))


def daily_revenue_with_lateness(firsts: DataFrame) -> DataFrame:
    """Per sale day: revenue of rows loaded in time, and how many clean rows were late."""
    out = firsts.where("ok").groupBy(F.col("join_date").alias("date")).agg(
        F.sum(F.when(F.col("on_time"), F.col("thb_amount"))).alias("revenue_thb"),
        F.count_if(~F.col("on_time")).cast("bigint").alias("late_lines"),
        F.count_if(F.col("on_time")).alias("_counted"),
    )
    return out.where(F.col("_counted") > 0).drop("_counted")


def emit_closed_days(spark: SparkSession, epoch_id: int, sink_dir: str, allowed_days: int) -> None:
    """After a batch, publish the figures of days whose lateness allowance has passed.

    The allowance is measured against the latest load time seen so far. Each
    day is published once, in the first epoch that closes it. Of other days,
    only lines whose key also has one on the days closed are compared.
    """
    progress_dir = f"{sink_dir}/progress"
    if not path_exists(spark, progress_dir):
        return
    progress = spark.read.parquet(progress_dir).where(F.col("epoch") <= epoch_id).agg(F.max("loaded_through")).first()[0]
    if progress is None:
        return
    closed_through = (progress - _dt.timedelta(days=allowed_days + 1)).date()
    days_dir = f"{sink_dir}/days"
    earlier = None
    if path_exists(spark, days_dir):
        earlier = spark.read.parquet(days_dir).where(F.col("epoch") < epoch_id)
    start = None if earlier is None else earlier.agg(F.max("closed_through")).first()[0]
    if start is not None and start >= closed_through:
        return
    day = F.to_date("join_date")
    closing = (F.col("sale_month") <= closed_through.year * 100 + closed_through.month) & (day <= F.lit(closed_through))
    if start is not None:
        closing &= (F.col("sale_month") >= start.year * 100 + start.month) & (day > F.lit(start))
    records = _logged(spark, sink_dir, "firsts", FIRSTS_SCHEMA).select(*KEY, "line_seq", "join_date", "thb_amount", "ok", "on_time", "sale_month")
    if not _is_merged(records):
        closed = records.where(closing).select(*[F.col(c).alias(f"_{c}") for c in KEY])
        records = _first(records.join(closed, _same_key(records, closed, "_"), "left_semi"))
    figures = daily_revenue_with_lateness(records.where(closing)).withColumn("closed_through", F.lit(closed_through))
    figures.write.mode("overwrite").parquet(f"{days_dir}/epoch={epoch_id}")
