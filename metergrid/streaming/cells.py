"""The latest value of every cell, kept up to date while readings stream in.

Each micro-batch is reduced to one row per sensor, day and slot and appended to an
ordinary Parquet table.  Readers take, per cell, the row with the greatest
reading_id.  So a correction counts however late it arrives, a batch that runs again after a
failure changes nothing, and the stream keeps no state but its progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metergrid.operators.cells import latest_reading
from metergrid.operators.profiles import daily_mean

CELLS = "sensor string, day date, slot int, value double, reading_id bigint"


def stream_latest_cells(spark: SparkSession, feed: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Appends each micro-batch's latest values to the table at ``<root>/cells``; progress is kept at ``<root>/checkpoint``."""
    # An empty append, so that readers find the table before the first batch.
    spark.createDataFrame([], CELLS).write.mode("append").parquet(f"{root}/cells")

    def append(batch: DataFrame, epoch: int) -> None:
        latest_reading(batch).write.mode("append").parquet(f"{root}/cells")

    writer = feed.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(append)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_latest_cells(spark: SparkSession, root: str) -> DataFrame:
    """sensor, day, slot, value and reading_id: the latest value of every cell so far."""
    cells = spark.read.schema(CELLS).parquet(f"{root}/cells").groupBy("sensor", "day", "slot")
    return cells.agg(F.max_by("value", "reading_id").alias("value"), F.max("reading_id").alias("reading_id"))


def read_daily_means(spark: SparkSession, root: str) -> DataFrame:
    """sensor, day, n and day_mean of the latest values so far."""
    return daily_mean(read_latest_cells(spark, root)).select("sensor", "day", "n", "day_mean")
