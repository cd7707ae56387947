"""Helpers that the text operators share: staged tables, unique row keys, connected groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmith.session import fresh_work_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write df below the cluster's shared checkpoint folder and read it back.

    What follows no longer depends on the executors that computed df.
    """
    path = fresh_work_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(df: DataFrame, id_column: str, order: str, key: str = "row_key") -> DataFrame:
    """Add a unique, filled long key that sorts as id_column does.

    It is the id itself where ids are unique and filled. Otherwise rows are
    numbered by id, then by the order column, nulls first, in a staged copy,
    so that repeated ids stay rows of their own.
    """
    odd = df.groupBy(id_column).count().where((F.col("count") > 1) | F.col(id_column).isNull())
    if odd.isEmpty():
        return df.withColumn(key, F.col(id_column).cast("long"))
    ordered = df.repartitionByRange(id_column, order).sortWithinPartitions(id_column, order)
    return staged(ordered.withColumn(key, F.monotonically_increasing_id()), "rows")


def _smallest_links(links: DataFrame) -> DataFrame:
    """One contraction: each node's neighbours are linked to the smallest node among them and itself."""
    both = links.union(links.select(F.col("small").alias("big"), F.col("big").alias("small")))
    lowest = both.groupBy(F.col("big").alias("node")).agg(F.min("small").alias("low"))
    lowest = lowest.select("node", F.least("node", "low").alias("low"))
    larger = (
        both.join(lowest, F.col("big") == F.col("node"))
        .where(F.col("small") > F.col("node"))
        .select(F.col("small").alias("big"), F.col("low").alias("small"))
    )
    # then the same among smaller neighbours, which joins separate stars
    low = larger.groupBy(F.col("big").alias("node")).agg(F.min("small").alias("low"))
    joined = larger.join(low, F.col("big") == F.col("node"))
    kept = joined.select(F.explode(F.array(
        F.struct(F.col("node").alias("big"), F.col("low").alias("small")),
        F.struct(F.col("small").alias("big"), F.col("low").alias("small")),
    )).alias("link")).select("link.*")
    return kept.where(F.col("big") > F.col("small")).distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, group) for every node of the links (a, b): group is the smallest node it is connected to.

    Alternates between linking larger and smaller neighbours to the smallest
    one, until only stars are left. Every step is a join and an aggregate over
    links, written to the shared folder; no node's neighbours are collected.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("big"), F.least("a", "b").alias("small")).distinct()
    current, before = staged(links, "links"), None
    while True:
        state = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(big, small))")).first()
        if tuple(state) == before or state[0] == 0:
            break
        before = tuple(state)
        current = staged(_smallest_links(current), "links")
    return current.select(F.col("big").alias("node"), F.col("small").alias("group")).union(
        current.select(F.col("small").alias("node"), F.col("small").alias("group")).distinct()
    )


def source_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
