"""Staged Parquet and text files."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from salesmith.session import work_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = getattr(spark, "_jvm", None)
    if jvm is not None:
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)
    try:
        spark.read.format("text").load(path)
        return True
    except AnalysisException:
        return False


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder; a table may be one file or a folder of files."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return found.exists(hadoop_path) and found.getFileStatus(hadoop_path).isDirectory()


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished: its ``_SUCCESS`` marker exists.

    A stopped write leaves no marker, so a resumed job redoes that step.
    """
    return path_exists(spark, posixpath.join(path, "_SUCCESS"))


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` to ``path``, replacing what was there, and return the path."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write a stage's result as a new version below path and return it read back, which cuts the lineage.

    Earlier versions stay, since results that still read them may be in use.
    """
    version = posixpath.join(path, uuid.uuid4().hex)
    df.write.parquet(version)
    return df.sparkSession.read.schema(df.schema).parquet(version)


def subfolders(spark: SparkSession, path: str, files: bool = False) -> list[str]:
    """Names of the folders in a folder, or of its files; none if it doesn't exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in found.listStatus(folder) if s.isDirectory() != files) if found.exists(folder) else []


def kept(df: DataFrame) -> DataFrame:
    """df written once for the several parts of one job that read it.

    Unlike a cache, it is never taken for the result of a later job.
    """
    return stage(df, work_path(df.sparkSession, "kept"))


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV text with a header line; nulls as empty fields, inner quotes doubled."""
    writer = df.write.mode("overwrite").options(header=True, emptyValue="", escape='"')
    writer.options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    return path
