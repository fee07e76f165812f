"""Min-max scaling by the training range.

The range of every feature position and of the label comes from one
aggregate over the training rows; it is model-sized (two doubles per
position), so it is brought to the driver and applied to any rows as literal
arrays, with no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_ranges(rows: DataFrame, features: str = "values", label: str = "label") -> DataFrame:
    """One row per position (1..width for features, width + 1 for the label): position, lo, hi.

    ``posexplode`` feeds a partial aggregate keyed by position, so each task
    keeps one running minimum and maximum per position before the shuffle.
    """
    exploded = rows.select(F.posexplode(F.concat(F.col(features), F.array(F.col(label)))).alias("pos", "x"))
    return exploded.groupBy((F.col("pos") + 1).cast("int").alias("position")).agg(
        F.min("x").alias("lo"), F.max("x").alias("hi")
    )


def collect_ranges(ranges: DataFrame) -> tuple[list[float], list[float]]:
    """Minima and maxima in position order (the last position is the label)."""
    rows = sorted(ranges.collect(), key=lambda r: r["position"])
    return [float(r["lo"]) for r in rows], [float(r["hi"]) for r in rows]


def _scale(x: F.Column, lo: F.Column, hi: F.Column) -> F.Column:
    return F.when(hi == lo, F.lit(0.5)).otherwise((x - lo) / (hi - lo))


def minmax_scale(
    rows: DataFrame,
    ranges: tuple[list[float], list[float]],
    features: str = "values",
    label: str | None = "label",
) -> DataFrame:
    """Add ``features`` scaled to the training range and, with a label, ``label_scaled``.

    x' = (x - lo) / (hi - lo), or 0.5 for a constant column; values outside the
    range are not clipped.
    """
    lo, hi = ranges
    width = len(lo) - 1
    lo_arr = F.array(*[F.lit(v) for v in lo[:width]])
    hi_arr = F.array(*[F.lit(v) for v in hi[:width]])
    out = rows.withColumn(
        "features",
        F.transform(F.col(features), lambda x, i: _scale(x, F.element_at(lo_arr, i + 1), F.element_at(hi_arr, i + 1))),
    )
    if label is not None:
        out = out.withColumn("label_scaled", _scale(F.col(label), F.lit(lo[width]), F.lit(hi[width])))
    return out


def minmax_inverse(scaled: F.Column, lo: float, hi: float) -> F.Column:
    """Back to original units: x * (hi - lo) + lo."""
    return scaled * F.lit(hi - lo) + F.lit(lo)
