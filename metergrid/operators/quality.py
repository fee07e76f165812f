"""Audits of the reading feed: repeats, corrections, lateness, bad values, deliveries.

A delivery can repeat a row byte for byte (same reading_id), re-send a reading
with a new id, or correct it with a new id and another value.  These
operators count and separate such rows by plain aggregates.  Those keyed by single
readings or slots spread the rows first, so that no task holds more groups as the feed grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metergrid.functions.slots import slot_of
from metergrid.operators.spread import spread

FEED_COLUMNS = ["reading_id", "sensor", "ts", "value", "source_file", "received_at"]
# A well-formed meter id: DG followed by exactly seven digits.
SENSOR_ID_RE = r"^DG[0-9]{7}\z"


def dedup_readings(readings: DataFrame) -> DataFrame:
    """One row per reading_id with its columns and ``copies``.

    Repeats are equal in every column, so grouping by all of them is grouping
    by reading_id; with every column a key, the aggregate keeps a fixed-width
    buffer and stays a hash aggregate.
    """
    return spread(readings, "reading_id", "sensor", "ts").groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Each reading_id once: repeats are equal in every column, so a plain ``distinct``."""
    return readings.distinct()


def correction_audit(readings: DataFrame) -> DataFrame:
    """Sensor-instants sent under at least two reading_ids.

    Returns sensor, ts, versions, first_value, final_value, changed (NULL equals
    NULL) and last_received.  Copies of one reading are first combined by a
    hash aggregate keyed by reading_id, map-side, so even a reading delivered
    a great many times moves one row per task; the per-instant aggregate then
    sees one row per reading_id.  Every buffer is fixed-width.
    """
    per_id = readings.groupBy("sensor", "ts", "reading_id").agg(
        F.max("value").alias("value"), F.max("received_at").alias("received_at")
    )
    grouped = per_id.groupBy("sensor", "ts").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by("value", "reading_id").alias("first_value"),
        F.max_by("value", "reading_id").alias("final_value"),
        F.max_by("received_at", "reading_id").alias("last_received"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
        F.max(F.col("value").isNull()).alias("some_null"),
        F.max(F.col("value").isNotNull()).alias("some_value"),
    )
    changed = (F.col("some_null") & F.col("some_value")) | (F.col("lo") != F.col("hi"))
    return grouped.where(F.col("versions") >= 2).select(
        "sensor",
        "ts",
        "versions",
        "first_value",
        "final_value",
        F.coalesce(changed, F.lit(False)).alias("changed"),
        "last_received",
    )


def _is_late(received_at: F.Column, ts: F.Column) -> F.Column:
    return F.to_date(received_at) > F.date_add(F.to_date(ts), 1)


def late_arrivals(readings: DataFrame) -> DataFrame:
    """Per measurement day: readings, late, max_lateness_s, late_days_max.

    A reading is late when it arrives on a later date than the day after it was
    measured.  Each reading_id counts once.
    """
    rows = distinct_readings(readings.select("reading_id", "ts", "received_at"))
    lateness = F.timestamp_diff("SECOND", F.col("ts"), F.col("received_at"))
    return rows.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(_is_late(F.col("received_at"), F.col("ts")), 1)).alias("late"),
        F.max(lateness).cast("bigint").alias("max_lateness_s"),
        F.max(F.datediff(F.to_date("received_at"), F.to_date("ts"))).cast("int").alias("late_days_max"),
    )


def value_quarantine(readings: DataFrame, lo: float = 0.0, hi: float = 1000.0) -> DataFrame:
    """Each reading_id once with a ``reason``: bad_sensor, null_value, out_of_range, or NULL when clean."""
    reason = (
        F.when(F.col("sensor").isNull() | ~F.col("sensor").rlike(SENSOR_ID_RE), F.lit("bad_sensor"))
        .when(F.col("value").isNull(), F.lit("null_value"))
        .when((F.col("value") < lo) | (F.col("value") > hi), F.lit("out_of_range"))
    )
    return distinct_readings(readings).withColumn("reason", reason)


def quarantined(checked: DataFrame) -> DataFrame:
    """The quarantine: reading_id, sensor, value, reason."""
    return checked.where(F.col("reason").isNotNull()).select("reading_id", "sensor", "value", "reason")


def clean_readings(checked: DataFrame) -> DataFrame:
    """Readings that passed every check, in the feed's columns."""
    return checked.where(F.col("reason").isNull()).select(*FEED_COLUMNS)


def source_file_summary(readings: DataFrame) -> DataFrame:
    """Per delivery file: rows, distinct_ids, sensors, null_values, first_ts, last_ts, repeated, late.

    Rows are first combined per (file, reading_id); copies of one reading are
    equal, so the sensor is part of that key.  The per-file roll-up then
    combines map-side, so a file holding a large share of rows adds one
    partial row per task.
    """
    per_id = spread(readings, "source_file", "reading_id", "sensor").groupBy("source_file", "reading_id", "sensor").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"),
        F.min("ts").alias("ts"),
        F.max("ts").alias("ts_hi"),
        F.max(_is_late(F.col("received_at"), F.col("ts")).cast("int")).alias("late"),
    )
    return per_id.groupBy("source_file").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count_distinct("sensor").alias("sensors"),
        F.sum("nulls").cast("bigint").alias("null_values"),
        F.min("ts").alias("first_ts"),
        F.max("ts_hi").alias("last_ts"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeated"),
        F.sum("late").cast("bigint").alias("late"),
    )


def hot_slot_load(readings: DataFrame, slot_minutes: int = 10) -> DataFrame:
    """Per sensor and day: readings (distinct ids), slots with any row, max_per_slot.

    Counted per slot first, a group keyed down to the slot, so one hot meter
    spreads over many keys before the per-day roll-up.
    """
    slots = readings.select("sensor", F.to_date("ts").alias("day"), slot_of("ts", slot_minutes).alias("slot"), "reading_id")
    per_slot = (
        spread(slots, "sensor", "day", "slot")
        .groupBy("sensor", "day", "slot")
        .agg(F.count_distinct("reading_id").alias("n"))
    )
    return per_slot.groupBy("sensor", "day").agg(
        F.sum("n").cast("bigint").alias("readings"),
        F.count(F.lit(1)).cast("int").alias("slots"),
        F.max("n").cast("bigint").alias("max_per_slot"),
    )


def filter_sensor(readings: DataFrame, sensor: str, prefix: bool = False) -> DataFrame:
    """All rows of one meter, matched exactly (or every id starting with ``sensor`` when ``prefix``).

    Either test reaches the Parquet scan as a pushed filter.
    """
    cond = F.col("sensor").startswith(sensor) if prefix else F.col("sensor") == F.lit(sensor)
    return readings.where(cond).select(*FEED_COLUMNS)


def sensor_id_variants(readings: DataFrame) -> DataFrame:
    """Ids that are not well formed but become a meter id once trimmed and upper-cased.

    Such variants split one meter's data into separate sensors.  Returns
    raw_id, canonical_id, readings (distinct ids), first_ts and last_ts; a
    plain aggregate keyed by the raw id.
    """
    canonical = F.upper(F.trim(F.col("sensor")))
    return (
        readings.where(~F.col("sensor").rlike(SENSOR_ID_RE) & canonical.rlike(SENSOR_ID_RE))
        .groupBy(F.col("sensor").alias("raw_id"))
        .agg(
            F.count_distinct("reading_id").alias("readings"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .select("raw_id", F.upper(F.trim(F.col("raw_id"))).alias("canonical_id"), "readings", "first_ts", "last_ts")
    )


def gateway_delivery_lag(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Delivery lag per gateway and arrival day, to size lateness allowances from data.

    The gateway is the file name of ``source_file`` without its extension
    (``in/20250106/g08.csv`` gives ``g08``).  Each reading_id counts once.
    Returns gateway, arrival_day, readings, p50_lag_s and p95_lag_s
    (approximate percentiles of whole seconds from measurement to arrival,
    rank error at most readings / ``accuracy``), max_lag_s and late (arrived
    after the day following the measurement).  One aggregate whose sketches
    combine map-side, so a busy gateway adds one partial row per task.
    """
    rows = distinct_readings(readings.select("reading_id", "source_file", "ts", "received_at"))
    lag = F.timestamp_diff("SECOND", F.col("ts"), F.col("received_at"))
    gateway = F.regexp_extract(F.col("source_file"), r"([^/]+?)(\.[^./]*)?$", 1)
    q = F.percentile_approx(lag, [0.5, 0.95], accuracy)
    return (
        rows.groupBy(gateway.alias("gateway"), F.to_date("received_at").alias("arrival_day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            q.alias("q"),
            F.max(lag).alias("max_lag_s"),
            F.count(F.when(_is_late(F.col("received_at"), F.col("ts")), 1)).alias("late"),
        )
        .select(
            "gateway",
            "arrival_day",
            "readings",
            F.col("q")[0].cast("bigint").alias("p50_lag_s"),
            F.col("q")[1].cast("bigint").alias("p95_lag_s"),
            F.col("max_lag_s").cast("bigint").alias("max_lag_s"),
            "late",
        )
    )
