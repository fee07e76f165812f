"""Forecasting and clustering jobs: forests and k-means over day profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metergrid.functions.arrays import fold_mean
from metergrid.operators import cells as C
from metergrid.operators import clustering as K
from metergrid.operators import forest as RF
from metergrid.operators import profiles as P
from metergrid.operators import splits as SP
from metergrid.operators import store as S
from metergrid.sources import labelled_lines as LL
from metergrid.sources.csv_out import write_prediction_lines
from metergrid.sources.profile_lines import latest_line_per_day
from metergrid.sources.tables import labelled_lines, readings, stored_days
from metergrid.workspace import run_dir

SEED = 10


def _score(train: DataFrame, test: DataFrame, **forest) -> tuple[DataFrame, object]:
    """Fit a forest on ``train`` and add ``prediction`` to ``test``; with no training rows there is
    no model and the prediction is NULL."""
    if train.isEmpty():
        return test.withColumn("prediction", F.lit(None).cast("double")), None
    model = RF.forest_fit(train, **forest)
    return model.transform(test), model


def _write_text(spark: SparkSession, text: str, path: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)


def forest_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forest on 70% of the labelled days, scored on the held-out 30%.

    Writes the last tree as text and each prediction beside its label with four decimals.
    """
    out_dir = out_dir or run_dir(spark, "forest_forecast")
    rows = SP.random_split(LL.training_rows(labelled_lines(spark, tables_dir)), 0.7, SEED)
    rows = RF.as_training(rows).cache()
    scored, model = _score(rows.where(F.col("part") == "train"), rows.where(F.col("part") == "test"), trees=100, depth=10, bins=32, seed=SEED)
    if model is not None:
        _write_text(spark, RF.tree_text(model), f"{out_dir}/last_tree")
    scored = scored.select("sensor", "day", F.col("label").alias("actual"), "prediction")
    scored.write.parquet(f"{out_dir}/predictions")
    scored = spark.read.parquet(f"{out_dir}/predictions")
    write_prediction_lines(scored, f"{out_dir}/predictions_txt", ["actual", "prediction"])
    rows.unpersist()
    return scored


def forest_tree_nodes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The last tree of the forecasting forest as a node table; its indented text is written too."""
    out_dir = out_dir or run_dir(spark, "forest_tree_nodes")
    rows = SP.random_split(LL.training_rows(labelled_lines(spark, tables_dir)), 0.7, SEED)
    train = RF.as_training(rows.where(F.col("part") == "train"))
    if train.isEmpty():
        return spark.createDataFrame([], "node int, feature int, threshold double, left_child int, right_child int, prediction double")
    model = RF.forest_fit(train, trees=100, depth=10, bins=32, seed=SEED)
    _write_text(spark, RF.tree_text(model), f"{out_dir}/tree_text")
    return RF.tree_nodes(spark, model, f"{out_dir}/model")


def forecast_tomorrow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest trained on every labelled day; forecasts each meter's last, unlabelled day."""
    lines = labelled_lines(spark, tables_dir)
    last = RF.as_training(LL.last_unlabelled_lines(lines), label="none")
    scored, _ = _score(RF.as_training(LL.training_rows(lines)), last, trees=100, depth=10, bins=32, seed=SEED)
    return scored.select("sensor", "day", F.col("prediction").alias("forecast"))


def hourly_labelled_days(feed: DataFrame) -> DataFrame:
    """Complete hourly days whose next calendar day is complete too: sensor, day, values, label."""
    profiles = P.profiles_from_readings(feed, slot_minutes=60)
    full = profiles.where(F.forall("values", lambda x: x.isNotNull())).withColumn("day_mean", fold_mean(F.col("values")))
    labelled = P.next_day_label(full, calendar=True)
    return labelled.where(F.col("next_mean").isNotNull()).select("sensor", "day", "values", F.col("next_mean").alias("label"))


def forest_from_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end from the feed: hourly profiles, next-day labels, a forest on a 70/30 split."""
    rows = SP.random_split(hourly_labelled_days(readings(spark, tables_dir)), 0.7, SEED)
    rows = RF.as_training(rows).checkpoint(eager=True)
    scored, _ = _score(rows.where(F.col("part") == "train"), rows.where(F.col("part") == "test"), trees=100, depth=10, bins=32, seed=SEED)
    return scored.select("sensor", "day", F.col("label").alias("actual"), "prediction")


def cluster_from_readings(
    spark: SparkSession, tables_dir: str, k: int = 5, max_iter: int = 10, out_dir: str | None = None
) -> DataFrame:
    """Complete hourly day profiles from the feed grouped into k shapes; shares are written too."""
    out_dir = out_dir or run_dir(spark, "cluster_from_readings")
    profiles = P.profiles_from_readings(readings(spark, tables_dir), slot_minutes=60)
    points = profiles.where(F.forall("values", lambda x: x.isNotNull())).cache()
    model = K.kmeans_fit(points, k, max_iter, SEED)
    assigned = K.assign_to_centres(points, K.model_centres(model))
    assigned.select("sensor", "day", "cluster", "distance").write.parquet(f"{out_dir}/assigned")
    assigned = spark.read.parquet(f"{out_dir}/assigned")
    K.cluster_distribution(assigned).write.parquet(f"{out_dir}/distribution")
    points.unpersist()
    return assigned.select("sensor", "day", "cluster")


def store_to_forecast(spark: SparkSession, tables_dir: str, replica: int = 1, channel: int = 1) -> DataFrame:
    """From the store: extract one replica and channel, label each day with the next day's mean, train a forest.

    Missing slots are filled with the day's mean; days without a next day are
    not trained on.  Returns the held-out 30% with actual and predicted labels.
    """
    profiles = S.extract_profiles(stored_days(spark, tables_dir), replica, channel)
    profiles = profiles.where(F.exists("values", lambda x: x.isNotNull()))
    mean = fold_mean(F.col("values"))
    w = Window.partitionBy("sensor").orderBy("day")
    labelled = profiles.select(
        "sensor",
        "day",
        F.transform("values", lambda x: F.coalesce(x, mean)).alias("values"),
        F.lead(mean).over(w).alias("label"),
    ).where(F.col("label").isNotNull())
    rows = RF.as_training(SP.random_split(labelled, 0.7, SEED)).checkpoint(eager=True)
    scored, _ = _score(rows.where(F.col("part") == "train"), rows.where(F.col("part") == "test"), trees=100, depth=10, bins=32, seed=SEED)
    return scored.select("sensor", "day", F.col("label").alias("actual"), "prediction")


def backtest_forecast(spark: SparkSession, tables_dir: str, folds: int = 3, out_dir: str | None = None) -> DataFrame:
    """Forecasts of the last weeks, each from a forest that knew only earlier days, beside the day's own mean.

    Fold 1 is the latest week with labelled days.  Returns sensor, day, fold, actual, same_as_today and
    forecast.  The errors of both per fold are written to ``<out_dir>/errors``.  A
    fold without earlier days gives no rows.
    """
    out_dir = out_dir or run_dir(spark, "backtest_forecast")
    rows = RF.as_training(latest_line_per_day(LL.training_rows(labelled_lines(spark, tables_dir)))).checkpoint()
    last = rows.agg(F.max("day")).first()[0]
    tested = rows.withColumn("fold", F.lit(0)).withColumn("prediction", F.lit(0.0)).limit(0)
    for fold in range(1, folds + 1) if last else ():
        start = last - dt.timedelta(days=7 * fold - 1)
        week = rows.where(F.col("day").between(start, start + dt.timedelta(days=6))).withColumn("fold", F.lit(fold))
        scored, model = _score(rows.where(F.col("day") < start), week, trees=100, depth=10, bins=32, seed=SEED)
        if model is not None:
            tested = tested.unionByName(scored)
    tested.select("sensor", "day", "fold", F.col("label").alias("actual"), fold_mean(F.col("values")).alias("same_as_today"), F.col("prediction").alias("forecast")).write.parquet(f"{out_dir}/forecasts")
    found = spark.read.parquet(f"{out_dir}/forecasts")
    error = lambda c: F.sqrt(F.avg((F.col(c) - F.col("actual")) ** 2)).alias(f"{c}_rmse")
    found.groupBy("fold").agg(F.count("*").alias("days"), error("forecast"), error("same_as_today")).write.parquet(f"{out_dir}/errors")
    return found
