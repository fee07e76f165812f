"""Jobs over legacy wide profile extracts (``profile_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metergrid.functions.arrays import fold_mean, present_count
from metergrid.operators import clustering as K
from metergrid.sources import profile_lines as PL
from metergrid.sources.csv_out import write_cluster_assignments, write_labelled_csv
from metergrid.sources.tables import profile_lines
from metergrid.workspace import run_dir

# Given centres for scoring: centre j has every coordinate equal to the j-th level.
FIXED_CENTRE_LEVELS = [5.0, 15.0, 30.0, 60.0, 100.0]


def fixed_centres(width: int = 144) -> list[list[float]]:
    return [[level] * width for level in FIXED_CENTRE_LEVELS]


def drop_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every extract line that is not a header, unchanged."""
    return PL.drop_header_rows(profile_lines(spark, tables_dir)).select("file_name", "line_no", "line")


def read_profile_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per data line with sensor, day, values and field count."""
    return PL.read_profile_csv(profile_lines(spark, tables_dir))


def profile_line_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines too short, too long or with empty values."""
    return PL.profile_line_defects(profile_lines(spark, tables_dir))


def label_next_day(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label each extracted sensor-day with the mean of the sensor's next extracted day.

    Writes the labelled rows once as Parquet, exports them from that copy as
    headerless CSV, one folder per sensor, the last row of each sensor without
    a label field, and returns the rows as written.
    """
    parsed = PL.read_profile_csv(profile_lines(spark, tables_dir)).where(F.col("day").isNotNull())
    days = PL.latest_line_per_day(parsed.select("file_name", "line_no", "sensor", "day", "values"))
    w = Window.partitionBy("sensor").orderBy("day")
    labelled = days.select("sensor", "day", "values", F.lead(fold_mean(F.col("values"))).over(w).alias("next_mean"))
    out_dir = out_dir or run_dir(spark, "label_next_day")
    labelled.write.parquet(f"{out_dir}/rows")
    labelled = spark.read.parquet(f"{out_dir}/rows")
    write_labelled_csv(labelled, f"{out_dir}/labelled")
    return labelled


def label_one_sensor(spark: SparkSession, tables_dir: str, sensor: str | None = None, out_dir: str | None = None) -> DataFrame:
    """One meter's extracted days labelled with the next line's mean; written as headerless CSV."""
    labelled = PL.label_one_sensor(profile_lines(spark, tables_dir), sensor)
    out_dir = out_dir or run_dir(spark, "label_one_sensor")
    labelled.write.parquet(f"{out_dir}/rows")
    labelled = spark.read.parquet(f"{out_dir}/rows")
    write_labelled_csv(labelled, f"{out_dir}/labelled", by_sensor=False)
    return labelled


def assemble_features(spark: SparkSession, tables_dir: str, width: int = 144) -> DataFrame:
    """Fixed-width feature rows; a missing value becomes the mean of the line's present values."""
    parsed = PL.read_profile_csv(profile_lines(spark, tables_dir)).where(
        (F.col("n_fields") == width + 2) & F.col("day").isNotNull()
    )
    days = PL.latest_line_per_day(parsed.select("file_name", "line_no", "sensor", "day", "values"))
    mean = fold_mean(F.col("values"))
    return days.where(present_count(F.col("values")) > 0).select(
        "sensor",
        "day",
        F.transform("values", lambda x: F.coalesce(x, mean)).alias("features"),
        (F.lit(width) - present_count(F.col("values"))).cast("int").alias("n_missing"),
    )


def kmeans_assign_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each complete profile's nearest given centre and its distance."""
    points = PL.complete_profile_points(profile_lines(spark, tables_dir))
    return K.assign_to_centres(points, fixed_centres()).select("sensor", "day", "cluster", "distance")


def kmeans_cost_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points and their summed squared distance to the nearest given centre."""
    points = PL.complete_profile_points(profile_lines(spark, tables_dir))
    return K.clustering_cost(K.assign_to_centres(points, fixed_centres()))


def cluster_distribution_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points and whole-number share per given centre."""
    points = PL.complete_profile_points(profile_lines(spark, tables_dir))
    return K.cluster_distribution(K.assign_to_centres(points, fixed_centres()))


def kmeans_fit(spark: SparkSession, tables_dir: str, k: int = 5, max_iter: int = 10, seed: int = 10) -> DataFrame:
    """Five k-means centres of the complete profiles, with size and cost of each."""
    points = PL.complete_profile_points(profile_lines(spark, tables_dir)).checkpoint(eager=True)
    model = K.kmeans_fit(points, k, max_iter, seed)
    centres = K.model_centres(model)
    assigned = K.assign_to_centres(points, centres)
    return K.centre_table(assigned, centres)


def cluster_day_shapes(
    spark: SparkSession, tables_dir: str, k: int = 5, max_iter: int = 10, seed: int = 10, out_dir: str | None = None
) -> DataFrame:
    """Cluster every complete extracted profile into k shapes and write each sensor-day's cluster.

    Writes the assignments as headerless CSV, the cost from the final centres
    and rows and share per cluster under ``out_dir``; returns the assignments.
    """
    out_dir = out_dir or run_dir(spark, "cluster_day_shapes")
    points = PL.complete_profile_points(profile_lines(spark, tables_dir)).cache()
    model = K.kmeans_fit(points, k, max_iter, seed)
    centres = K.model_centres(model)
    assigned = K.assign_to_centres(points, centres)
    assigned.select("sensor", "day", "cluster", "distance").write.parquet(f"{out_dir}/assigned")
    assigned = spark.read.parquet(f"{out_dir}/assigned")
    write_cluster_assignments(assigned, f"{out_dir}/assignments_csv")
    K.clustering_cost(assigned).write.parquet(f"{out_dir}/cost")
    K.cluster_distribution(assigned).write.parquet(f"{out_dir}/distribution")
    points.unpersist()
    return assigned.select("sensor", "day", "cluster")


def choose_cluster_count(spark: SparkSession, tables_dir: str, counts: range = range(2, 11), max_iter: int = 10, seed: int = 10) -> DataFrame:
    """k-means results for several numbers of clusters; the one with the greatest mean silhouette is chosen.

    One row per k: centres, cost (summed squared distance to the nearest centre), silhouette and
    chosen, true for the smallest k on ties.  Without points there are no rows.
    """
    points = PL.complete_profile_points(profile_lines(spark, tables_dir)).checkpoint()
    found = []
    for k in counts if not points.isEmpty() else ():
        centres = K.model_centres(K.kmeans_fit(points, k, max_iter, seed))
        assigned = K.assign_to_centres(points, centres)
        found.append((k, centres, K.clustering_cost(assigned).first()["cost"], K.mean_silhouette(assigned)))
    best = max(found, key=lambda r: (r[3], -r[0]), default=None)
    return spark.createDataFrame([(*r, r is best) for r in found], "k int, centres array<array<double>>, cost double, silhouette double, chosen boolean")
