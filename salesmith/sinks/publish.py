"""Publish a snapshot: a new version in the lake and an atomically swapped catalog table.

The lake switches first, then the table, each in one metadata update to a folder
that is complete by then. Readers of either see the old or the new snapshot, never
a mix. A publish that stops in between is completed by running it again.
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmith.sinks.lake import current_version, publish_version, restore_version, versions


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def current_location(spark: SparkSession, table: str) -> str | None:
    """Location of the published table, or None if it does not exist."""
    if not spark.catalog.tableExists(table):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table)}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"] if rows else None


def swap_table(spark: SparkSession, table: str, path: str) -> None:
    """Point ``table`` at ``path``: create it, or change its location in one step."""
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(table.rsplit('.', 1)[0])}")
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {_quote(table)} USING parquet LOCATION '{path}'")


def publish_snapshot(
    df: DataFrame,
    lake_root: str,
    table: str,
    version: str | None = None,
    allow_empty: bool = False,
) -> tuple[bool, str | None]:
    """Publish ``df`` to the lake and the catalog table; returns ``(published, folder)``.

    An empty ``df`` is refused unless ``allow_empty``. A ``version`` that the
    lake already holds is not written again but made current, so publishing
    twice changes nothing, and publishing after another snapshot switches back.
    """
    spark = df.sparkSession
    current = current_version(spark, lake_root)
    known = [v for v in versions(spark, lake_root) if version and v.label == version]
    if not known:
        current = publish_version(df, lake_root, version or "", allow_empty)
        if current is None:
            return False, None
    elif current != known[-1]:
        current = restore_version(spark, lake_root, known[-1].number)
    folder = current.folders[0]
    if urlsplit(current_location(spark, table) or "").path != urlsplit(folder).path:
        swap_table(spark, table, folder)
    return True, folder
