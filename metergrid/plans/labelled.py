"""Jobs over legacy labelled files (``labelled_lines``) that prepare training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metergrid.operators import scaling as M
from metergrid.operators import splits as SP
from metergrid.sources import labelled_lines as LL
from metergrid.sources.tables import labelled_lines

SEED = 10


def read_labelled_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled line as day, values and label (NULL when absent)."""
    return LL.read_labelled_csv(labelled_lines(spark, tables_dir))


def drop_unlabelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that carry a next-day label."""
    return LL.drop_unlabelled(LL.read_labelled_csv(labelled_lines(spark, tables_dir))).select(
        "sensor", "day", "values", "next_mean"
    )


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LL.training_rows(labelled_lines(spark, tables_dir))


def column_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum and maximum of every feature position and of the label."""
    return M.column_ranges(training_rows(spark, tables_dir))


def minmax_scale(spark: SparkSession, tables_dir: str, train_max_line: int = 21) -> DataFrame:
    """Every training row scaled by the range of the rows with line_no up to ``train_max_line``."""
    rows = training_rows(spark, tables_dir)
    ranges = M.collect_ranges(M.column_ranges(rows.where(F.col("line_no") <= train_max_line)))
    if not ranges[0]:
        return rows.limit(0).select("sensor", "day", F.col("values").alias("features"), F.col("label").alias("label_scaled"))
    return M.minmax_scale(rows, ranges).select("sensor", "day", "features", "label_scaled")


def approx_target_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, exact label range and approximate label quartiles."""
    return SP.approx_quartiles(training_rows(spark, tables_dir), "label")


def random_split(spark: SparkSession, tables_dir: str, fraction: float = 0.7, seed: int = SEED) -> DataFrame:
    """Repeatable 70/30 split by seed, sensor and day."""
    return SP.random_split(training_rows(spark, tables_dir), fraction, seed).select("sensor", "day", "part")


def stratified_split(spark: SparkSession, tables_dir: str, fraction: float = 0.7, seed: int = SEED) -> DataFrame:
    """70/30 split within label quartile bins."""
    return SP.stratified_split(training_rows(spark, tables_dir), "label", fraction, seed).select(
        "sensor", "day", "bin", "part"
    )
