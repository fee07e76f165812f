"""Parquet tables of a dataset folder, read by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed reading feed: reading_id, sensor, ts, value, source_file, received_at."""
    return read_table(spark, tables_dir, "readings")


def reading_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw reading CSV lines: file_name, line_no, line."""
    return read_table(spark, tables_dir, "reading_lines")


def profile_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide profile extract lines: file_name, line_no, line."""
    return read_table(spark, tables_dir, "profile_lines")


def labelled_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-meter labelled lines: file_name, line_no, line."""
    return read_table(spark, tables_dir, "labelled_lines")


def stored_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sensor-day store as last loaded: row_key, replica, bucket, sensor, day, measure1, measure2."""
    return read_table(spark, tables_dir, "stored_days")
