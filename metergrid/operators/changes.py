"""Changes of the sensor-day store, folded into one row per row key.

A change sets, per channel, the slots its map holds.  For every slot the change with the greatest
id counts.  Tagged rows keep that id beside each value, so folding rows that were folded before,
in any order and with any repeats, gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANNELS = tuple(f"measure{i}" for i in range(1, 6))
HEAD = ("replica", "bucket", "sensor", "day")


def tagged(changes: DataFrame) -> DataFrame:
    """Changes as rows that can be folded: each value with its change's id."""
    tag = lambda c: F.transform_values(c, lambda _, v: F.struct(F.col("change_id").alias("change"), v.alias("value"))).alias(c)
    return changes.select("row_key", *HEAD, *(tag(c) for c in CHANNELS), F.col("change_id").alias("last_change"))


def folded(rows: DataFrame) -> DataFrame:
    """One tagged row per row key.

    Values meet as single cells, which combine before the shuffle, so a row key with very many
    changes is no burden.  A channel is NULL only if all its maps are.
    """
    known = [F.max(F.col(c).isNotNull()).alias(f"has_{c}") for c in CHANNELS]
    heads = rows.groupBy("row_key").agg(F.max_by(F.struct(*HEAD), "last_change").alias("head"), F.max("last_change").alias("last_change"), *known)
    cell = lambda i, c: F.transform(F.map_entries(c), lambda e: F.struct(F.lit(i).alias("channel"), e["key"].alias("slot"), e["value"]["change"].alias("change"), e["value"]["value"].alias("value")))
    every = F.flatten(F.array_compact(F.array(*(cell(i, c) for i, c in enumerate(CHANNELS)))))
    cells = rows.select("row_key", F.inline(every)).groupBy("row_key", "channel", "slot")
    cells = cells.agg(F.max("change").alias("change"), F.max_by(F.struct("value"), "change").alias("v"))
    entry = F.struct("slot", F.struct("change", F.col("v.value").alias("value")))
    maps = cells.groupBy("row_key").agg(*(F.map_from_entries(F.collect_list(F.when(F.col("channel") == i, entry))).alias(c) for i, c in enumerate(CHANNELS)))
    none = F.map_from_entries(F.array().cast(f"array<struct<slot:string,v:{dict(maps.dtypes)[CHANNELS[0]].removeprefix('map<string,')[:-1]}>>"))
    channels = [F.when(F.col(f"has_{c}"), F.coalesce(c, none)).alias(c) for c in CHANNELS]
    return heads.join(maps, "row_key", "left").select("row_key", "head.*", *channels, "last_change")


def untagged(rows: DataFrame) -> DataFrame:
    """Folded rows as readers see them, with plain values."""
    return rows.select("row_key", *HEAD, *(F.transform_values(c, lambda _, v: v["value"]).alias(c) for c in CHANNELS), "last_change")
