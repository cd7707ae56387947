"""Read the source tables of a tables folder with their declared schemas."""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession

from salesmith.schemas import SOURCE_SCHEMAS
from salesmith.sinks.files import path_exists


def table_path(tables_dir: str, name: str) -> str:
    return posixpath.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan ``<tables_dir>/<name>.parquet`` with the declared schema.

    The scan is lazy; Catalyst prunes unused columns and pushes filters into
    the Parquet reader.
    """
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def txn_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "txn_lines")


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "products")


def shoppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shoppers")


def rate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rate_payloads")


def txn_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "txn_restatements")


def restatement_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "restatement_landings")


def flat_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flat_export")


def source_identity(spark: SparkSession, tables_dir: str, names: tuple[str, ...]) -> str:
    """A short text that changes when any file of the named tables does: its path, size or modification time."""
    found = hashlib.sha256(tables_dir.encode())
    for name in names:
        path = table_path(tables_dir, name)
        if path_exists(spark, path):
            files = spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
            found.update(repr(sorted(map(tuple, files.collect()))).encode())
    return found.hexdigest()[:12]
