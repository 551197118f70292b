"""Typed access to a folder of input tables (one parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its explicit schema (no inference)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def table_bytes(spark: SparkSession, root: str, name: str) -> int:
    """Bytes of one input table's files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getLength()


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream_table(spark: SparkSession, root: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a stream of parquet files.

    A table folder streams its files as they appear; a table stored as one
    file streams that file from its parent folder.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
