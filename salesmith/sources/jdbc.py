"""Parallel JDBC reads and writes of the source database tables.

A table is read in ``num_partitions`` parallel range scans of a numeric
column; the bounds come from one ``min``/``max`` query pushed to the
database. Text is read as the database returns it, with no trimming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmith.schemas import SOURCE_SCHEMAS


def jdbc_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None) -> tuple:
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).collect()[0]
    return row["LO"] if "LO" in row.asDict() else row["lo"], row["HI"] if "HI" in row.asDict() else row["hi"]


def jdbc_read(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    num_partitions: int = 8,
    properties: dict | None = None,
    schema_name: str | None = None,
) -> DataFrame:
    """Read a whole table in parallel ranges of ``partition_column``.

    Without a partition column the read is a single query. With a known
    source table name the columns are cast to the declared schema, so the
    result has the same types as the Parquet sources.
    """
    props = dict(properties or {})
    if partition_column:
        lo, hi = jdbc_bounds(spark, url, table, partition_column, props)
        if lo is None:
            df = spark.read.jdbc(url, table, properties=props)
        else:
            df = spark.read.jdbc(
                url,
                table,
                column=partition_column,
                lowerBound=int(lo),
                upperBound=int(hi) + 1,
                numPartitions=num_partitions,
                properties=props,
            )
    else:
        df = spark.read.jdbc(url, table, properties=props)
    schema = SOURCE_SCHEMAS.get(schema_name or "")
    if schema is None:
        return df
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])


def jdbc_write(df: DataFrame, url: str, table: str, mode: str = "overwrite", properties: dict | None = None) -> None:
    """Load ``df`` into a database table; ``overwrite`` replaces earlier rows."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})
