"""Samples a corpus so that its sources, languages and topics reach target shares.

Iterative proportional fitting scales the token counts of all combinations of
source, language and topic until they add up to the targets in every one of
the three.  The ratio of fitted to present tokens, scaled to at most one, is the
probability with which a document of that combination is kept.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metergrid.workspace import run_dir

NONE = "(none)"
#: Without given targets, values and combinations below this share of the tokens do not set how much of the rest is kept.
SMALL = 0.01


def text_form(text: Column) -> Column:
    """A coarse topic for corpora without topics: tables and markup, notes, or prose."""
    signs = F.regexp_count(text, F.lit(r"[|#$%&*<>={}\[\]]"))
    return F.when(signs * 40 > F.length(text), "markup").when(F.length(text) < 600, "note").otherwise("prose")


def tempered(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Target shares that raise small values: present shares to a power below one, scaled to sum to one.

    Values below the share `SMALL` are raised by the same factor as one of that
    share, however rare they are.
    """
    share = F.try_divide(F.sum("tokens").cast("double"), F.lit(cells.agg(F.sum("tokens").cast("double")).first()[0]))
    shares = cells.groupBy(dimension).agg(share.alias("present"))
    parts = shares.select(dimension, (F.col("present") * F.pow(F.greatest("present", F.lit(SMALL)), F.lit(power - 1))).alias("part"))
    return parts.select(dimension, F.try_divide("part", F.lit(parts.agg(F.sum("part")).first()[0])).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-3, sweeps: int = 50) -> DataFrame:
    """`cells` with the column `fitted`: shares that add up to the targets of every dimension.

    `cells` has a row per combination with its `tokens`; each target has the
    dimension's values and their `share`.  Values without a target get nothing.  It ends when
    no sum is off by more than `tolerance` of its target, or after `sweeps`.

    Each sweep reads the table that the last one wrote, with the targets as columns, so plans stay small.
    """
    path = run_dir(cells.sparkSession, "raking")
    state = cells.withColumn("fitted", F.col("tokens").cast("double"))
    for d, target in targets.items():
        state = state.join(target.select(d, F.col("share").alias(f"for_{d}")), d, "left")
    for sweep in range(sweeps):
        off = []
        for d in targets:
            factor = F.try_divide(f"for_{d}", F.sum("fitted").over(Window.partitionBy(d)))
            state = state.withColumn(f"by_{d}", F.coalesce(factor, F.lit(0.0))).withColumn("fitted", F.col("fitted") * F.col(f"by_{d}"))
            off.append(F.when(F.col("fitted") > 0, F.abs(F.col(f"by_{d}") - 1)))
        state = written(state.withColumn("off", F.greatest(*off)).drop(*(f"by_{d}" for d in targets)), f"{path}/{sweep}")
        worst = state.agg(F.max("off")).first()[0]
        state = state.drop("off")
        if worst is None or worst < tolerance:
            break
    return state.select(*cells.columns, "fitted")


def written(rows: DataFrame, path: str) -> DataFrame:
    """The rows from a table, whose size Spark knows when it picks a join."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def common_ratio(cells: DataFrame) -> float | None:
    """The ratio, to a hundredth of itself, that all but the share SMALL of the tokens do not exceed."""
    counts = cells.where("ratio > 0").groupBy(F.ceil(F.log("ratio") * 100).alias("step")).agg(F.sum("tokens").alias("tokens"))
    steps = sorted(counts.collect(), reverse=True)
    above, total = 0, sum(r.tokens for r in steps)
    for r in steps:
        above += r.tokens
        if above > SMALL * total:
            return math.exp(r.step / 100)
    return None


def mix(
    docs: DataFrame,
    source: str = "source",
    language: str = "lang",
    topic: str | Column | None = None,
    targets: dict[str, DataFrame] | None = None,
    power: float = 0.9,
    seed: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document as `row`, with source, lang, topic, tokens, probability, sampled and kept_share.

    `targets` gives the shares of tokens wanted per value of source, lang and
    topic, as rows of value and `share`; by default they are the present
    shares to `power`, which raises what is rare.  Given targets are met exactly, so the
    combination that is most in demand sets how much of the others is kept.  By default the
    rarest combinations, a hundredth of the tokens together, are kept whole and set nothing.
    `kept_share`, the same in every row, is the share of all tokens that the mix is
    expected to keep.  Without a topic the form of the text
    stands in for it.  Nulls form a group of their own, "(none)".  Tokens are runs
    of non-blanks.  A document without any costs nothing and is always sampled.
    The draw depends on id, text and seed alone: reruns agree, and repeated
    rows go together.
    """
    spark = docs.sparkSession
    text = F.coalesce(text_col, F.lit(""))
    name = lambda c: F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NONE))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), text), F.lit(1 << 30)) / (1 << 30)
    rows = docs.select(
        F.struct("*").alias("row"),
        name(source).alias("source"),
        name(language).alias("lang"),
        name(text_form(text) if topic is None else topic).alias("topic"),
        F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens"),
        draw.alias("draw"),
    )
    dimensions = ["source", "lang", "topic"]
    path = run_dir(spark, "mixing")
    cells = written(rows.groupBy(dimensions).agg(F.sum("tokens").alias("tokens")), f"{path}/cells")
    wanted = {d: written((targets[d] if targets else tempered(cells, d, power)).select(d, "share"), f"{path}/targets/{d}") for d in dimensions}
    ratio = written(rake(cells, wanted).withColumn("ratio", F.try_divide("fitted", F.col("tokens").cast("double"))), f"{path}/ratios")
    most = ratio.agg(F.max("ratio")).first()[0] if targets else common_ratio(ratio)
    chance = F.least(F.lit(1.0), F.coalesce(F.try_divide("ratio", F.lit(most or 0.0)), F.lit(1.0)))
    chances = ratio.select(*dimensions, "tokens", chance.alias("probability"))
    kept = chances.agg(F.try_divide(F.sum(F.col("tokens") * F.col("probability")), F.sum("tokens"))).first()[0]
    chances = chances.drop("tokens")
    found = rows.join(written(chances, f"{path}/chances"), dimensions)
    return found.select("row", *dimensions, "tokens", "probability", (F.col("draw") < F.col("probability")).alias("sampled"), F.lit(kept).cast("double").alias("kept_share"))
