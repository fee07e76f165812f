"""Daily profiles and the statistics built on them.

A profile is one row per sensor-day holding the day's slot values as an array
in time order, NULL where a slot has no value, so a missing slot never shifts
later values.  Cells are gathered per sensor-day, a group of at most one row
per slot, so no group grows with the volume of readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metergrid.functions.arrays import fold_mean, fold_sum, median_of, present_count, values_from_entries
from metergrid.functions.slots import slots_per_day
from metergrid.operators.cells import latest_reading


def by_sensor(cells: DataFrame) -> DataFrame:
    """Cluster cells by sensor.

    One exchange then serves both the per-day gathering and any later
    per-sensor window (hash partitioning on sensor satisfies both).  It comes
    after the readings have collapsed to at most one cell per slot, so a
    sensor's share is bounded by its days, however many readings it sent.
    """
    return cells.repartition("sensor")


def daily_profile(cells: DataFrame, slot_minutes: int = 10) -> DataFrame:
    """One row per sensor-day with at least one cell: sensor, day, values (one element per slot)."""
    entries = F.collect_list(F.struct("slot", "value"))
    return by_sensor(cells).groupBy("sensor", "day").agg(
        values_from_entries(entries, slots_per_day(slot_minutes)).alias("values")
    )


def profiles_from_readings(readings: DataFrame, slot_minutes: int = 10) -> DataFrame:
    """Readings to profiles: latest reading per slot, then gathered per sensor-day."""
    return daily_profile(latest_reading(readings, slot_minutes), slot_minutes)


def daily_mean(cells: DataFrame) -> DataFrame:
    """Count, sum and mean of each sensor-day's cells: sensor, day, n, total, day_mean.

    The sum is a left fold in slot order, so it does not depend on partitioning.
    """
    ordered = F.sort_array(F.collect_list(F.struct("slot", "value")))["value"]
    return (
        by_sensor(cells).groupBy("sensor", "day")
        .agg(ordered.alias("v"))
        .select(
            "sensor",
            "day",
            F.size("v").cast("int").alias("n"),
            fold_sum(F.col("v")).alias("total"),
        )
        .withColumn("day_mean", F.col("total") / F.col("n"))
    )


def with_day_stats(profiles: DataFrame) -> DataFrame:
    """Add n (present slots) and day_mean to profiles."""
    return profiles.withColumn("n", present_count(F.col("values"))).withColumn("day_mean", fold_mean(F.col("values")))


def next_day_label(day_means: DataFrame, calendar: bool = False) -> DataFrame:
    """Add next_mean: the same sensor's day_mean on its next observed day.

    Gaps in dates are skipped; with ``calendar`` the label is NULL unless the
    next observed day is the following calendar day.  Each window partition is
    one sensor's days, bounded by the calendar, not by reading volume.
    """
    w = Window.partitionBy("sensor").orderBy("day")
    nxt = F.lead("day_mean").over(w)
    if calendar:
        nxt = F.when(F.lead("day").over(w) == F.date_add("day", 1), nxt)
    return day_means.withColumn("next_mean", nxt)


def sort_profiles(profiles: DataFrame) -> DataFrame:
    """Export order: sensor ascending (binary string order), then day."""
    return profiles.orderBy("sensor", "day")


def first_n_days(profiles: DataFrame, n: int = 30) -> DataFrame:
    """Each sensor's ``n`` earliest days with rank 1..n: sensor, day, rank, values.

    ``row_number`` over a per-sensor window; Spark's window group limit keeps
    only the top ``n`` per partition before sorting the rest.
    """
    w = Window.partitionBy("sensor").orderBy("day")
    return (
        profiles.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("sensor", "day", "rank", "values")
    )


def unlabelled_tail(profiles: DataFrame) -> DataFrame:
    """Each sensor's last day with data, its profile and day_mean: the input for forecasting tomorrow.

    A grouped ``max_by`` keeps one candidate per sensor and task, so no sort is needed.
    """
    last = F.max_by(F.struct("day", "values"), "day")
    return (
        profiles.groupBy("sensor")
        .agg(last.alias("t"))
        .select("sensor", F.col("t.day").alias("day"), F.col("t.values").alias("values"))
        .withColumn("day_mean", fold_mean(F.col("values")))
    )


def complete_days(profiles: DataFrame) -> DataFrame:
    """Sensor-days whose slots are all filled: sensor, day, day_mean, min_value, max_value."""
    full = profiles.where(F.forall("values", lambda x: x.isNotNull()))
    return full.select(
        "sensor",
        "day",
        (fold_sum(F.col("values")) / F.size("values")).alias("day_mean"),
        F.array_min("values").alias("min_value"),
        F.array_max("values").alias("max_value"),
    )


def hourly_profiles(readings: DataFrame) -> DataFrame:
    """24-element profiles from the latest reading per hour: sensor, day, values, n."""
    profiles = profiles_from_readings(readings, slot_minutes=60)
    return profiles.withColumn("n", present_count(F.col("values")))


def date_gaps(readings: DataFrame) -> DataFrame:
    """Runs of unobserved days strictly between two observed days of a sensor.

    A day is observed when the sensor has a non-NULL value on it.  Returns
    sensor, gap_start, gap_end, missing_days.  Observed days are deduplicated
    map-side first, so the window sorts one row per sensor-day.
    """
    days = readings.where(F.col("value").isNotNull()).select("sensor", F.to_date("ts").alias("day")).distinct()
    w = Window.partitionBy("sensor").orderBy("day")
    nxt = F.lead("day").over(w)
    return (
        days.select("sensor", "day", nxt.alias("next_day"))
        .where(F.datediff("next_day", "day") > 1)
        .select(
            "sensor",
            F.date_add("day", 1).alias("gap_start"),
            F.date_sub("next_day", 1).alias("gap_end"),
            (F.datediff("next_day", "day") - 1).cast("int").alias("missing_days"),
        )
    )


def slot_coverage(cells: DataFrame, slot_minutes: int = 10) -> DataFrame:
    """How completely each sensor reports over its observed span.

    From cells (one per sensor, day and slot with a value): first_day,
    last_day, observed_days, span_days (first to last day inclusive),
    complete_days (every slot filled), filled_slots and coverage =
    filled_slots / (span_days * slots per day).  Cells are counted per
    sensor-day first, so the per-sensor roll-up sees one row per day.
    """
    n = slots_per_day(slot_minutes)
    per_day = cells.groupBy("sensor", "day").agg(F.count(F.lit(1)).alias("filled"))
    rolled = per_day.groupBy("sensor").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("observed_days"),
        F.count(F.when(F.col("filled") == n, 1)).alias("complete_days"),
        F.sum("filled").alias("filled_slots"),
    )
    span = (F.datediff("last_day", "first_day") + 1).cast("int")
    return rolled.select(
        "sensor",
        "first_day",
        "last_day",
        "observed_days",
        span.alias("span_days"),
        "complete_days",
        F.col("filled_slots").cast("bigint").alias("filled_slots"),
        (F.col("filled_slots") / (span * F.lit(n))).alias("coverage"),
    )


def fill_short_gaps(cells: DataFrame, longest: int = 6, slot_minutes: int = 10) -> DataFrame:
    """Profiles whose short gaps are filled: sensor, day, values, observed and filled.

    A run of up to ``longest`` empty slots between two values takes the straight
    line between them, also across midnight; longer gaps stay NULL.  observed and filled count
    the slots with a reading and the slots filled.  One exchange by sensor
    serves the search for gaps and the gathering of days.
    """
    per_day = slots_per_day(slot_minutes)
    start = F.lit("1970-01-01").cast("date")
    place = F.datediff("day", start) * per_day + F.col("slot")
    w = Window.partitionBy("sensor").orderBy("place")
    placed = by_sensor(cells).select("sensor", place.alias("place"), "value").select(
        "*", (F.lead("place").over(w) - F.col("place")).alias("step"), (F.lead("value").over(w) - F.col("value")).alias("rise")
    )
    gap = F.when(F.col("step").between(2, longest + 1), F.sequence(F.lit(1), F.col("step") - 1)).otherwise(F.array().cast("array<int>"))
    line = F.transform(gap, lambda i: F.struct((F.col("place") + i).alias("place"), (F.col("value") + F.col("rise") * i / F.col("step")).alias("value"), F.lit(1).alias("filled")))
    own = F.array(F.struct("place", "value", F.lit(0).alias("filled")))
    every = placed.select("sensor", F.inline(F.concat(own, line)))
    days = every.select("sensor", F.date_add(start, F.floor(F.col("place") / per_day).cast("int")).alias("day"), F.pmod("place", F.lit(per_day)).alias("slot"), "value", "filled")
    return days.groupBy("sensor", "day").agg(
        values_from_entries(F.collect_list(F.struct("slot", "value")), per_day).alias("values"),
        F.sum(1 - F.col("filled")).cast("int").alias("observed"),
        F.sum("filled").cast("int").alias("filled"),
    )


def unusual_days(cells: DataFrame, times: float = 3.0) -> DataFrame:
    """How far each day lies from its meter's usual shape: sensor, day, n, deviation, usual and unusual.

    A slot's typical value is the median over the meter's days of the same weekday.  deviation is the
    mean distance of a day's values from it; usual is the median deviation
    of the meter's days, and a day is unusual beyond ``times`` that.  All groups are
    within one sensor and bounded by the calendar, so one exchange serves them.
    """
    week = by_sensor(cells).groupBy("sensor", F.dayofweek("day").alias("weekday"), "slot").agg(F.collect_list(F.struct("day", "value")).alias("days"))
    typical = median_of(F.transform("days", lambda d: d["value"]))
    apart = week.select("sensor", "slot", typical.alias("typical"), F.explode("days").alias("d"))
    apart = apart.select("sensor", "slot", F.col("d.day").alias("day"), F.abs(F.col("d.value") - F.col("typical")).alias("distance"))
    distances = F.transform(F.array_sort(F.collect_list(F.struct("slot", "distance"))), lambda e: e["distance"])
    days = apart.groupBy("sensor", "day").agg(distances.alias("v")).select("sensor", "day", F.size("v").alias("n"), fold_mean(F.col("v")).alias("deviation"))
    sensors = days.groupBy("sensor").agg(F.collect_list(F.struct("day", "n", "deviation")).alias("days"))
    usual = median_of(F.transform("days", lambda d: d["deviation"])).alias("usual")
    return sensors.select("sensor", usual, F.inline("days")).select("sensor", "day", "n", "deviation", "usual", (F.col("deviation") > times * F.col("usual")).alias("unusual"))
