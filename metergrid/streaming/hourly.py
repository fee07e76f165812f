"""Streaming hourly reading counts per meter, closed after a lateness allowance.

An hour's count is emitted once, when the watermark (the latest event time
seen minus the allowance) passes the end of the hour; readings that arrive
after that are dropped.  Output goes to a Parquet file sink, whose log makes
it exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metergrid.streaming.feed import event_instant, ntz_from_seconds, ntz_seconds, start_with_state_partitions


def hourly_counts(feed: DataFrame, allowance: str = "2 hours") -> DataFrame:
    """Append-mode aggregate: sensor, hour_start, hour_end, readings (distinct ids are not required)."""
    rows = feed.withColumn("event_time", event_instant(ntz_seconds("ts"))).withWatermark("event_time", allowance)
    counts = rows.groupBy("sensor", F.window("event_time", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("readings"))
    start = F.unix_seconds(F.col("w.start"))
    return counts.select(
        "sensor",
        ntz_from_seconds(start).alias("hour_start"),
        ntz_from_seconds(start + 3600).alias("hour_end"),
        "readings",
    )


def stream_hourly_counts(
    spark: SparkSession, feed: DataFrame, root: str, allowance: str = "2 hours", available_now: bool = True, state_partitions: int | None = None
) -> StreamingQuery:
    """Start the hourly counts with a Parquet sink at ``<root>/table`` and state at ``<root>/checkpoint``."""
    writer = (
        hourly_counts(feed, allowance)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{root}/table")
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_state_partitions(writer, spark, state_partitions)


def read_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/table")
