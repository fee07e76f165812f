"""Model selection by bootstrap resampling.

Each resample draws n rows with replacement from the n training rows, so it
has exactly n draws; a row's number of draws becomes its weight, and the rows
never drawn are the resample's out-of-bag set.  Draws are made by Spark from
``spark.range``: draw j of resample r picks the row at dense index
``floor(u(seed, r, j) * n)``, with u a hash-based uniform number, so the
resamples depend only on the seed and the rows.  The same resamples serve
every candidate setting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metergrid.operators.splits import unit_hash


def dense_index(rows: DataFrame, seed: int, keys: tuple[str, ...] = ("sensor", "day"), out: str = "idx") -> DataFrame:
    """Number the rows 0..n-1 in (hash of seed and key, key) order.

    A range exchange sorts the rows; each partition's count gives its offset, and
    the offsets reach the executors as a literal map.  Rows are written with
    their partition and place before they are counted, so that offsets and
    rows come from one execution.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in keys])
    ordered = rows.withColumn("_h", h).repartitionByRange("_h", *keys).sortWithinPartitions("_h", *keys)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    counts = sorted((r["_pid"], r["count"]) for r in tagged.groupBy("_pid").count().collect())
    offsets, total = {}, 0
    for pid, c in counts:
        offsets[pid] = total
        total += c
    offset_map = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))]) if offsets else None
    if offset_map is None:
        return tagged.withColumn(out, F.lit(0).cast("bigint")).drop("_h", "_pid", "_mid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return tagged.withColumn(out, (F.element_at(offset_map, F.col("_pid")) + local).cast("bigint")).drop("_h", "_pid", "_mid")


def bootstrap_draws(spark: SparkSession, n: int, resamples: int, seed: int) -> DataFrame:
    """Draw counts: resample, idx, w (times row idx was drawn in the resample), for drawn rows only."""
    draws = spark.range(0, resamples * n)
    r = F.floor(F.col("id") / n).cast("int")
    j = F.pmod(F.col("id"), F.lit(n))
    idx = F.floor(unit_hash(seed, "r", "j") * n).cast("bigint")
    return (
        draws.select(r.alias("r"), j.alias("j"))
        .select(F.col("r").alias("resample"), idx.alias("idx"))
        .groupBy("resample", "idx")
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


@dataclass
class Resamples:
    """Training rows with a dense index, the draws of every resample, and their sizes."""

    rows: DataFrame
    draws: DataFrame
    n: int
    count: int

    def out_of_bag(self, r: int) -> DataFrame:
        """Rows never drawn in resample ``r``."""
        return self.rows.join(self.draws.where(F.col("resample") == r).select("idx"), "idx", "left_anti")

    def left_out(self) -> DataFrame:
        """Every resample's rows that it never drew, with ``resample``."""
        drawn = self.draws.groupBy("idx").agg(F.collect_set("resample").alias("_in"))
        every = F.sequence(F.lit(0), F.lit(self.count - 1))
        missed = F.array_except(every, F.coalesce("_in", F.array().cast("array<int>")))
        return self.rows.join(drawn, "idx", "left").withColumn("resample", F.explode(missed)).drop("_in")


def make_resamples(rows: DataFrame, resamples: int = 25, seed: int = 10, keys: tuple[str, ...] = ("sensor", "day"), cache: bool = True) -> Resamples:
    """Index the rows and draw ``resamples`` bootstrap samples of the same size.

    The indexed rows are checkpointed (written to the shared checkpoint
    folder), so every resample and candidate sees the same numbering even if
    an executor is lost.
    """
    spark = rows.sparkSession
    indexed = dense_index(rows, seed, keys)
    indexed = indexed.checkpoint(eager=True) if cache else indexed
    n = indexed.count()
    draws = bootstrap_draws(spark, n, resamples, seed).checkpoint(eager=True) if cache else bootstrap_draws(spark, n, resamples, seed)
    return Resamples(indexed, draws, n, resamples)


def resample_means(scored: DataFrame, candidate: str) -> DataFrame:
    """Per candidate: rmse, mae and rsquared (squared correlation) of its predictions, as means over the resamples."""
    err = F.col("prediction") - F.col("label")
    corr = F.corr("prediction", "label")
    each = scored.groupBy(candidate, "resample").agg(
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.coalesce(F.nanvl(corr * corr, F.lit(0.0)), F.lit(0.0)).alias("rsquared"),
    )
    return each.groupBy(candidate).agg(*[F.avg(c).alias(c) for c in ("rmse", "mae", "rsquared")])
