"""Jobs over the typed reading feed (``readings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metergrid.operators import cells as C
from metergrid.operators import profiles as P
from metergrid.operators import quality as Q
from metergrid.operators import store as S
from metergrid.sources.tables import readings
from metergrid.workspace import run_dir

HOT_METER = "DG2093511"


def split_day_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its calendar day and ten-minute slot."""
    return C.split_day_slot(readings(spark, tables_dir))


def latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One value per sensor, day and slot; the latest arrival wins."""
    return C.latest_reading(readings(spark, tables_dir)).select("sensor", "day", "slot", "value", "reading_id")


def daily_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """144-slot day profiles, NULL where a slot has no reading."""
    return P.profiles_from_readings(readings(spark, tables_dir))


def daily_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slots present, their sum and mean per sensor-day."""
    return P.daily_mean(C.latest_reading(readings(spark, tables_dir)))


def daily_next_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor-day's mean and the mean of the sensor's next observed day."""
    means = P.daily_mean(C.latest_reading(readings(spark, tables_dir)))
    return P.next_day_label(means).select("sensor", "day", "n", "day_mean", "next_mean")


def next_day_label_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor-day's mean and the next calendar day's mean, NULL across a gap."""
    means = P.daily_mean(C.latest_reading(readings(spark, tables_dir)))
    return P.next_day_label(means, calendar=True).select("sensor", "day", "day_mean", "next_mean")


def sort_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day profiles in export order: sensor, then day."""
    return P.sort_profiles(P.profiles_from_readings(readings(spark, tables_dir)))


def first_n_days(spark: SparkSession, tables_dir: str, n: int = 30) -> DataFrame:
    """Each sensor's first n observed days with their rank."""
    return P.first_n_days(P.profiles_from_readings(readings(spark, tables_dir)), n)


def unlabelled_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's last observed day, the day to forecast from."""
    return P.unlabelled_tail(P.profiles_from_readings(readings(spark, tables_dir)))


def hourly_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """24-slot day profiles from the latest reading per hour."""
    return P.hourly_profiles(readings(spark, tables_dir))


def complete_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor-days with all 144 slots filled, with mean, minimum and maximum."""
    return P.complete_days(P.profiles_from_readings(readings(spark, tables_dir)))


def date_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing days inside each sensor's observed span."""
    return P.date_gaps(readings(spark, tables_dir))


def dedup_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per reading_id with its copy count."""
    return Q.dedup_readings(readings(spark, tables_dir))


def correction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor-instants sent under several reading_ids, and whether the value changed."""
    return Q.correction_audit(readings(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late readings per measurement day and how late they were."""
    return Q.late_arrivals(readings(spark, tables_dir))


def value_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine of readings with a malformed id, no value or an out-of-range value.

    Writes the clean readings and the quarantine under ``out_dir`` (a fresh run
    folder by default) and returns the quarantine as written.
    """
    out_dir = out_dir or run_dir(spark, "value_quarantine")
    checked = Q.value_quarantine(readings(spark, tables_dir))
    checked.write.partitionBy("reason").parquet(f"{out_dir}/checked")
    written = spark.read.schema(checked.schema).parquet(f"{out_dir}/checked")
    Q.clean_readings(written.where(F.col("reason").isNull())).write.parquet(f"{out_dir}/clean")
    written.groupBy("reason").count().write.parquet(f"{out_dir}/report")
    return Q.quarantined(written.where(F.col("reason").isNotNull()))


def source_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery file: rows, repeats, meters, time range and late readings."""
    return Q.source_file_summary(readings(spark, tables_dir))


def hot_slot_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, filled slots and the busiest slot per sensor-day."""
    return Q.hot_slot_load(readings(spark, tables_dir))


def filter_sensor(spark: SparkSession, tables_dir: str, sensor: str = HOT_METER) -> DataFrame:
    """All readings of one meter, matched exactly."""
    return Q.filter_sensor(readings(spark, tables_dir), sensor)


def replicate_rows(spark: SparkSession, tables_dir: str, factor: int = 5) -> DataFrame:
    """Each reading copied into F replicas with replica-prefixed ids."""
    return S.replicate_rows(readings(spark, tables_dir), factor)


def replicate_channels(spark: SparkSession, tables_dir: str, factor: int = 5) -> DataFrame:
    """Each day profile copied into C channel columns."""
    return S.replicate_channels(P.profiles_from_readings(readings(spark, tables_dir)), factor)


def slot_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor: observed and complete days, filled slots, and coverage of its span."""
    return P.slot_coverage(C.latest_reading(readings(spark, tables_dir)))


def sensor_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ids that are case or space variants of a well-formed meter id."""
    return Q.sensor_id_variants(readings(spark, tables_dir))


def gateway_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gateway and arrival day: readings, median, 95th percentile and maximum delivery lag, late readings."""
    return Q.gateway_delivery_lag(readings(spark, tables_dir))


def fill_short_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily profiles in which gaps of up to an hour are filled on the line between their neighbours."""
    return P.fill_short_gaps(C.latest_reading(readings(spark, tables_dir)))


def unusual_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a meter departs from its own usual weekday shape."""
    return P.unusual_days(C.latest_reading(readings(spark, tables_dir)))
