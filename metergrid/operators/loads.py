"""Analysis of meters' loads: lasting shifts, shares of the common peak, and how day means settle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metergrid.functions.arrays import filled_with, fold_mean, median_of
from metergrid.functions.slots import slot_label, slot_of
from metergrid.operators.profiles import by_sensor, profiles_from_readings

LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def level_shifts(cells: DataFrame, shortest: int = 7) -> DataFrame:
    """The day from which each sensor stays at another level: sensor, shift_day, before, after, explained.

    A day's level is the median of its values.  The split into two parts of at least
    ``shortest`` days leaves the least squared distance from the parts' means; explained is the share of
    the levels' variance that it removes, 0 if all levels are equal.  The earliest
    split wins ties.  Running sums judge all splits in one pass over a sensor's days.
    """
    levels = by_sensor(cells).groupBy("sensor", "day").agg(median_of(F.collect_list("value")).alias("level"))
    whole, so_far = Window.partitionBy("sensor"), Window.partitionBy("sensor").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    flat = F.min("level").over(whole) == F.max("level").over(whole)
    mean = F.when(flat, F.col("level")).otherwise(F.avg("level").over(whole))
    centred = levels.withColumn("mean", mean).withColumn("off", F.col("level") - F.col("mean"))
    splits = centred.select(
        "sensor", "day", "mean",
        F.count("*").over(so_far).alias("n1"), F.sum("off").over(so_far).alias("s1"),
        F.count("*").over(whole).alias("n"), F.sum("off").over(whole).alias("s"), F.sum(F.col("off") ** 2).over(whole).alias("squares"),
    ).withColumn("n2", F.col("n") - F.col("n1")).withColumn("s2", F.col("s") - F.col("s1"))
    explained = F.coalesce(F.try_divide(F.col("s1") ** 2 / F.col("n1") + F.col("s2") ** 2 / F.col("n2"), F.col("squares")), F.lit(0.0))
    judged = splits.where((F.col("n1") >= shortest) & (F.col("n2") >= shortest)).select(
        "sensor", F.col("day").alias("shift_day"), (F.col("mean") + F.col("s1") / F.col("n1")).alias("before"), (F.col("mean") + F.col("s2") / F.col("n2")).alias("after"), explained.alias("explained")
    )
    # Rounded, so that equal splits tie whatever the order of their sums.
    rank = F.struct(F.round("explained", 12), -F.unix_date("shift_day"))
    return judged.groupBy("sensor").agg(F.max_by(F.struct("shift_day", "before", "after", "explained"), rank).alias("best")).select("sensor", "best.*")


def peak_load_shares(readings: DataFrame, highest: float = 1000.0) -> DataFrame:
    """Each sensor's part in the slot in which all sensors together draw most: sensor, day, peak_time, load, share, own_peak.

    Values outside 0 to ``highest`` don't count, and ids that differ in case or outer spaces are one sensor.
    An empty slot takes the sensor's mean of the day.  share is NULL if nothing is drawn all day.
    """
    plausible = readings.where(F.col("value").between(0, highest)).withColumn("sensor", F.translate(F.trim("sensor"), LOWER, UPPER))
    days = profiles_from_readings(plausible).select("sensor", "day", filled_with(F.col("values"), fold_mean(F.col("values"))).alias("loads"))
    # Both the peaks and the shares need the days, and building them from readings is the costly part.
    days = days.checkpoint()
    totals = days.select("day", F.posexplode("loads").alias("slot", "load")).groupBy("day", "slot").agg(F.round(F.sum("load"), 6).alias("total"))
    peaks = totals.groupBy("day").agg(F.max_by("slot", F.struct("total", -F.col("slot"))).alias("slot"), F.max("total").alias("total"))
    load = F.element_at("loads", F.col("slot") + 1)
    # One row per calendar day, so the peaks fit any task.
    return days.join(F.broadcast(peaks), "day").select(
        "sensor", "day", slot_label("slot").alias("peak_time"), load.alias("load"), F.try_divide(load, F.col("total")).alias("share"), F.array_max("loads").alias("own_peak")
    )


def daily_mean_revisions(readings: DataFrame, longest: int = 7) -> DataFrame:
    """Each day's mean as known after 0 to ``longest`` days of waiting: sensor, day, wait, n, day_mean, settled.

    settled tells whether later arrivals leave every slot of the day as it is.  Readings are first reduced to
    the latest per slot and day of arrival, so a slot has few versions however often it is sent.
    """
    delay = F.greatest(F.lit(0), F.least(F.lit(longest + 1), F.datediff(F.to_date("received_at"), F.to_date("ts"))))
    sent = readings.where(F.col("value").isNotNull()).select("sensor", F.to_date("ts").alias("day"), slot_of("ts").alias("slot"), delay.alias("delay"), "reading_id", "value")
    versions = sent.groupBy("sensor", "day", "slot", "delay").agg(F.max("reading_id").alias("reading_id"), F.max_by("value", "reading_id").alias("value"))
    cells = versions.groupBy("sensor", "day", "slot").agg(F.collect_list(F.struct("reading_id", "value", "delay")).alias("versions"))
    known = lambda wait: F.array_max(F.filter("versions", lambda v: v["delay"] <= wait))["value"]
    waits = F.transform(F.sequence(F.lit(0), F.lit(longest)), lambda w: F.struct(w.alias("wait"), known(w).alias("value")))
    seen = cells.select("sensor", "day", known(F.lit(longest + 1)).alias("final"), F.inline(waits))
    return seen.groupBy("sensor", "day", "wait").agg(
        F.count("value").cast("int").alias("n"), F.avg("value").alias("day_mean"), F.min(F.col("value").eqNullSafe(F.col("final"))).alias("settled")
    ).where("n > 0")


def reconcile_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """Where sources of sensor, day, slot and value agree, for every sensor-day that two or more of them cover.

    Returns sensor, day, per source its number of slots, then shared (slots with values in at least two),
    differing (those whose values aren't all equal) and spread (the greatest difference within a slot).
    """
    names = list(sources)
    rows = [cells.where(F.col("value").isNotNull()).select("sensor", "day", "slot", *[(F.col("value") if n == name else F.lit(None).cast("double")).alias(n) for n in names]) for name, cells in sources.items()]
    slots = reduce(DataFrame.unionByName, rows).groupBy("sensor", "day", "slot").agg(*[F.max(n).alias(n) for n in names])
    held = lambda columns: sum((F.when(c, 1).otherwise(0) for c in columns), F.lit(0))
    apart = F.when(held(F.col(n).isNotNull() for n in names) >= 2, F.greatest(*names) - F.least(*names))
    days = slots.withColumn("apart", apart).groupBy("sensor", "day").agg(
        *[F.count(n).cast("int").alias(n) for n in names],
        F.count("apart").cast("int").alias("shared"), F.count_if(F.col("apart") > 0).cast("int").alias("differing"), F.max("apart").alias("spread"),
    )
    return days.where(held(F.col(n) > 0 for n in names) >= 2)
