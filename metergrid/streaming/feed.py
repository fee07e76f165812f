"""The reading feed as a stream, and event time that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_SCHEMA = (
    "reading_id bigint, sensor string, ts timestamp_ntz, value double, source_file string, received_at timestamp_ntz"
)


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landing under ``path``, oldest first."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def ntz_seconds(ts: Column | str) -> Column:
    """Whole seconds since the epoch of a ``timestamp_ntz`` wall-clock time."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_timestamp(ts)


def event_instant(seconds: Column) -> Column:
    """A ``timestamp`` for watermarks and windows; windows then align with wall-clock hours and days."""
    return F.timestamp_seconds(seconds)


def ntz_from_seconds(seconds: Column) -> Column:
    """``timestamp_ntz`` of whole seconds since the epoch, independent of the session time zone."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int"))
    rest = F.pmod(seconds, F.lit(86400))
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        F.floor(rest / 3600).cast("int"), F.floor(F.pmod(rest, F.lit(3600)) / 60).cast("int"), F.pmod(rest, F.lit(60)).cast("decimal(16,6)"),
    )


def start_with_state_partitions(writer, spark: SparkSession, state_partitions: int | None):
    """Start a streaming query whose stateful operators use ``state_partitions`` partitions.

    Spark fixes a query's state partitioning at its first start (from
    ``spark.sql.shuffle.partitions``) and keeps it in the checkpoint, so the
    setting only needs to hold while the query starts; it is restored after.
    """
    if not state_partitions:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)
