"""Streaming readers of raw log and header-response tables (file sources with explicit schemas)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlens.sources.tables import CHAIN_LOGS_SCHEMA, HEADER_BATCHES_SCHEMA, table_path


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def read_parquet_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table that lands as files; files are taken oldest first.

    ``path`` may be a folder of files or one file (then its folder is watched
    with a filter on its name).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def log_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``chain_logs`` read as a stream with its explicit schema."""
    return read_parquet_stream(spark, table_path(tables_dir, "chain_logs"), CHAIN_LOGS_SCHEMA, max_files_per_trigger)


def header_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``header_batches`` read as a stream with its explicit schema."""
    return read_parquet_stream(spark, table_path(tables_dir, "header_batches"), HEADER_BATCHES_SCHEMA,
                               max_files_per_trigger)
