"""Jobs over raw reading CSV lines (``reading_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metergrid.sources import reading_lines as RL
from metergrid.sources.tables import reading_lines
from metergrid.workspace import run_dir


def ingest_reading_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed readings from raw lines; every rejected line is set aside with its reason.

    Writes ``readings``, ``quarantine`` (file_name, line_no, line, reason) and
    ``report`` (lines per outcome) under ``out_dir`` and returns the typed
    readings as written.  The checked lines are written once and both outputs
    are split from that copy, so the raw text is parsed a single time.
    """
    out_dir = out_dir or run_dir(spark, "ingest_reading_lines")
    checked = RL.check_reading_lines(reading_lines(spark, tables_dir), trim=True, check_sensor=True)
    checked.write.parquet(f"{out_dir}/checked")
    checked = spark.read.parquet(f"{out_dir}/checked")
    RL.valid_readings(checked).write.parquet(f"{out_dir}/readings")
    RL.rejected_lines(checked).write.parquet(f"{out_dir}/quarantine")
    RL.reason_counts(checked).write.parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/readings")


def read_readings_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings from raw lines with the fixed three-field schema; lines that do not parse are dropped."""
    return RL.read_readings_csv(reading_lines(spark, tables_dir))


def dedup_reading_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct non-empty line once, with its copies and first occurrence."""
    return RL.dedup_reading_lines(reading_lines(spark, tables_dir))
