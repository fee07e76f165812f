"""From readings to cells: one value per sensor, day and time slot.

A reading's day is the calendar date of its timestamp and its slot the minute
of day divided by the slot length; times off the grid fall into the slot they
lie in.  When a slot has several readings the latest arrival wins, as writes
to the store overwrite.  Sensor ids are used exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metergrid.functions.slots import slot_label, slot_of, slots_per_day
from metergrid.operators.spread import spread


def split_day_slot(readings: DataFrame, slot_minutes: int = 10) -> DataFrame:
    """Every reading with its day and slot: reading_id, sensor, day, slot, value. A narrow projection."""
    return readings.select(
        "reading_id",
        "sensor",
        F.to_date("ts").alias("day"),
        slot_of("ts", slot_minutes).alias("slot"),
        "value",
    )


def latest_reading(
    readings: DataFrame, slot_minutes: int = 10, order_by: str | list[str] = "reading_id"
) -> DataFrame:
    """One row per sensor, day and slot: the non-NULL value latest by ``order_by``.

    Returns sensor, day, slot, value and the winning ``order_by`` columns.  The
    winner is an ordinary aggregate (``max_by`` for one ordering column).  Most slots have
    one reading, so readings are spread by slot first: a busy meter's slots go to
    many tasks, and none holds more slots as the feed grows.  Rows equal in
    the ordering column are copies of one delivery, so ties cannot disagree.
    """
    order_cols = [order_by] if isinstance(order_by, str) else list(order_by)
    keyed = readings.where(F.col("value").isNotNull()).select(
        "sensor",
        F.to_date("ts").alias("day"),
        slot_of("ts", slot_minutes).alias("slot"),
        *order_cols,
        "value",
    )
    grouped = spread(keyed, "sensor", "day", "slot").groupBy("sensor", "day", "slot")
    if len(order_cols) == 1:
        # Fixed-width buffers (value, ordering) keep this a hash aggregate, with
        # no sort of the raw readings on either side of the shuffle.
        key = order_cols[0]
        return grouped.agg(F.max_by("value", key).alias("value"), F.max(key).alias(key)).select(
            "sensor", "day", "slot", "value", key
        )
    winner = F.max(F.struct(*[F.col(c) for c in order_cols], F.col("value")))
    return grouped.agg(winner.alias("w")).select(
        "sensor", "day", "slot", F.col("w.value").alias("value"), *[F.col(f"w.{c}").alias(c) for c in order_cols]
    )


def hourly_cells(readings: DataFrame) -> DataFrame:
    """Latest reading per sensor, day and hour: sensor, day, slot (the hour), value, reading_id."""
    return latest_reading(readings, slot_minutes=60)


def slot_grid(spark: SparkSession, slot_minutes: int = 10) -> DataFrame:
    """The day's slots as a small dimension: slot and its ``HH:mm`` label, 1440 / slot_minutes rows."""
    return spark.range(slots_per_day(slot_minutes)).select(
        F.col("id").cast("int").alias("slot"), slot_label(F.col("id").cast("int"), slot_minutes).alias("label")
    )
