"""Day-shape clustering: k-means over day profiles, and scoring with given centres.

Centres are model-sized (k x width doubles), so they travel to the executors
as literals inside the expression; assigning and costing a profile is then a
narrow projection with no join and no Python.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def squared_distances(points: F.Column, centres: list[list[float]]) -> F.Column:
    """Array of squared Euclidean distances from ``points`` to each centre."""
    out = []
    for centre in centres:
        c = F.array(*[F.lit(float(x)) for x in centre])
        diffs = F.zip_with(points, c, lambda x, y: (x - y) * (x - y))
        out.append(F.aggregate(diffs, F.lit(0.0), lambda acc, d: acc + d))
    return F.array(*out)


def assign_to_centres(points: DataFrame, centres: list[list[float]], features: str = "values") -> DataFrame:
    """Add cluster (nearest centre, lowest number on ties) and distance (Euclidean) to each point; no rows without centres."""
    if not centres:
        return points.limit(0).select("*", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    d2 = squared_distances(F.col(features), centres)
    with_d = points.withColumn("_d2", d2)
    best = F.array_min("_d2")
    return with_d.select(
        *points.columns,
        (F.array_position("_d2", best) - 1).cast("int").alias("cluster"),
        F.sqrt(best).alias("distance"),
    )


def clustering_cost(assigned: DataFrame) -> DataFrame:
    """One row: points and cost, the summed squared distance to the nearest centre."""
    return assigned.agg(F.count(F.lit(1)).alias("points"), F.sum(F.col("distance") * F.col("distance")).alias("cost"))


def cluster_distribution(assigned: DataFrame) -> DataFrame:
    """Per cluster with points: n and pct, 100 * n / all points rounded half up.

    The rounding is integer arithmetic, so halves are exact.  The total comes
    from a window over the per-cluster rows, at most k of them.
    """
    counts = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    pct = F.floor((F.col("n") * 200 + total) / (total * 2)).cast("int")
    return counts.select("cluster", "n", pct.alias("pct"))


def kmeans_fit(points: DataFrame, k: int = 5, max_iter: int = 10, seed: int = 10, features: str = "values"):
    """Fit k-means (Euclidean, k-means|| initialisation) to array features; returns the model, or None without points."""
    if points.isEmpty():
        return None
    data = points.select(array_to_vector(F.col(features)).alias("features"))
    return KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features", distanceMeasure="euclidean").fit(data)


def model_centres(model) -> list[list[float]]:
    return [list(map(float, c)) for c in model.clusterCenters()] if model else []


def centre_table(assigned: DataFrame, centres: list[list[float]]) -> DataFrame:
    """One row per centre: cluster, centre, size and cost of the points nearest to it."""
    spark = assigned.sparkSession
    per = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), F.sum(F.col("distance") * F.col("distance")).alias("cost")
    )
    table = spark.createDataFrame([(i, c) for i, c in enumerate(centres)], "cluster int, centre array<double>")
    return (
        table.join(per, "cluster", "left")
        .select("cluster", "centre", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"), F.coalesce("cost", F.lit(0.0)).alias("cost"))
    )


def mean_silhouette(assigned: DataFrame, features: str = "values") -> float | None:
    """Mean silhouette of points with their ``cluster``, by squared Euclidean distance; None without points.

    A point's mean squared distance to a cluster's points follows from the
    cluster's size, mean and spread, so no two points are compared.
    """
    norm = F.aggregate(features, F.lit(0.0), lambda acc, x: acc + x * x)
    sums = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), Summarizer.mean(array_to_vector(F.col(features))).alias("mean"), F.avg(norm).alias("norm"))
    clusters = sums.collect()
    if not clusters:
        return None
    means = [list(map(float, r["mean"])) for r in clusters]
    spreads = F.array(*[F.lit(max(0.0, float(r["norm"]) - sum(x * x for x in m))) for r, m in zip(clusters, means)])
    sizes = F.array(*[F.lit(float(r["n"])) for r in clusters])
    own = F.array_position(F.array(*[F.lit(r["cluster"]) for r in clusters]), F.col("cluster")).cast("int")
    far = assigned.select(own.alias("own"), F.zip_with(squared_distances(F.col(features), means), spreads, lambda d, s: d + s).alias("far"))
    n = F.element_at(sizes, F.col("own"))
    a = F.when(n > 1, F.element_at("far", F.col("own")) * n / (n - 1))
    b = F.array_min(F.filter("far", lambda x, i: i + 1 != F.col("own")))
    score = F.coalesce(F.try_divide(b - a, F.when(a.isNotNull() & b.isNotNull(), F.greatest(a, b))), F.lit(0.0))
    return far.agg(F.avg(score)).first()[0]


__all__ = [
    "assign_to_centres",
    "centre_table",
    "cluster_distribution",
    "clustering_cost",
    "kmeans_fit",
    "mean_silhouette",
    "model_centres",
    "squared_distances",
]
