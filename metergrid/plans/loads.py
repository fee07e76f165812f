"""Jobs that analyse meters' loads and compare the places that hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metergrid.operators import cells as C
from metergrid.operators import loads as L
from metergrid.operators import store as S
from metergrid.sources import profile_lines as PL
from metergrid.sources import reading_lines as RL
from metergrid.sources.tables import profile_lines, reading_lines, readings, stored_days


def level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day from which each meter stays at another level, as after a change of tenant or a wrong scale factor."""
    return L.level_shifts(C.latest_reading(readings(spark, tables_dir)))


def peak_load_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When all meters together draw most on each day, and each meter's share of it."""
    return L.peak_load_shares(readings(spark, tables_dir))


def daily_mean_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each day's mean changes while late and corrected readings arrive."""
    return L.daily_mean_revisions(readings(spark, tables_dir))


def reconcile_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed, the raw lines, the store and the legacy extracts, compared wherever two of them cover a sensor-day."""
    checked = RL.check_reading_lines(reading_lines(spark, tables_dir), trim=True, check_sensor=False)
    stored = stored_days(spark, tables_dir).where("replica = 1 AND sensor IS NOT NULL")
    stored = stored.select(F.expr("substring(sensor, 2)").alias("sensor"), "day", F.explode("measure1").alias("time", "value")).where(F.col("time").rlike(S.ON_GRID_KEY_RE))
    slot = F.substring("time", 1, 2).cast("int") * 6 + F.substring("time", 4, 1).cast("int")
    wide = PL.read_profile_csv(profile_lines(spark, tables_dir)).where("n_fields = 146 AND day IS NOT NULL")
    return L.reconcile_sources({
        "feed": C.latest_reading(readings(spark, tables_dir)),
        "lines": C.latest_reading(RL.valid_readings(checked), order_by=["file_name", "line_no"]),
        "store": stored.select("sensor", "day", slot.alias("slot"), "value"),
        "extracts": PL.latest_line_per_day(wide).select("sensor", "day", F.posexplode("values").alias("slot", "value")),
    })
