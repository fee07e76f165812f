"""Model comparison jobs: tuned forests and neural nets, raw and min-max scaled.

All of them learn from the labelled lines with exactly 146 numeric fields.
Rows are split 70/30 within label quartile bins (seed 10); scaling uses the
training rows' range, and scaled predictions return to original units.  Each
model picks its setting by mean out-of-bag RMSE over 25 bootstrap resamples
and is then refitted on all training rows.  Splits and resamples are
checkpointed, so every model sees the same rows even after a lost executor.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metergrid.operators import bagging as B
from metergrid.operators import forest as RF
from metergrid.operators import neural as NN
from metergrid.operators import scaling as M
from metergrid.operators import splits as SP
from metergrid.operators import tuning as T
from metergrid.sources import labelled_lines as LL
from metergrid.sources.tables import labelled_lines

SEED = 10
WIDTH = 144
FOREST_TREES = 500
FOREST_MTRY = [2, 73, 144]
NET_SIZES = [1, 3, 5]
NET_DECAYS = [0.0, 1e-4, 0.1]
RESAMPLES = 25
#: Fewest rows of a leaf, and about how many leaves a refitted tree may have.
MIN_LEAF, MOST_LEAVES = 5, 10_000
#: Most rows from which single tasks grow the trees of a refitted forest; beyond it Spark ML grows them from all rows.
TASK_ROWS = 100_000


@dataclass
class SplitData:
    train: DataFrame
    test: DataFrame
    ranges: tuple[list[float], list[float]]


def split_training_rows(spark: SparkSession, tables_dir: str, seed: int = SEED) -> SplitData:
    """Stratified 70/30 split of the training rows and the training range of every position."""
    rows = LL.training_rows(labelled_lines(spark, tables_dir)).select("sensor", "day", "values", "label")
    split = SP.stratified_split(rows, "label", 0.7, seed).checkpoint(eager=True)
    train = split.where(F.col("part") == "train")
    test = split.where(F.col("part") == "test")
    return SplitData(train, test, M.collect_ranges(M.column_ranges(train)))


def _scaled(rows: DataFrame, ranges) -> DataFrame:
    """Rows with values and label replaced by their min-max scaled versions."""
    out = M.minmax_scale(rows, ranges)
    return out.withColumn("values", F.col("features")).withColumn("label", F.col("label_scaled")).drop("features", "label_scaled")


def _restore(col: F.Column, ranges) -> F.Column:
    lo, hi = ranges
    return M.minmax_inverse(col, lo[-1], hi[-1])


def tune_forest(
    train: DataFrame, trees: int = FOREST_TREES, mtry: list[int] = FOREST_MTRY, resamples: int = RESAMPLES, seed: int = SEED
) -> tuple[list[dict], RandomForestRegressionModel | B.GrownForest]:
    """Bootstrap-tune the features tried per split of a forest; returns (table, refitted forest).

    The table has one dict per candidate: means over the resamples of the errors on
    the rows left out.  An undefined correlation counts as 0.  Without a single
    row left out the metrics are None and the first candidate is chosen.
    """
    res = T.make_resamples(train.select("sensor", "day", "values", "label"), resamples, seed)
    forests = B.grow_forests(res.rows, res.draws, res.n, mtry, trees, seed)
    left_out = res.left_out().select("resample", "idx", "values", "label")
    scored = B.score(forests, left_out, res.n, ["idx", "label"])
    means = {r["mtry"]: r.asDict() for r in T.resample_means(scored, "mtry").collect()}
    nothing = {"rmse": None, "mae": None, "rsquared": None}
    table = [{"candidate": m, **{k: means.get(m, nothing)[k] for k in nothing}} for m in mtry]
    best = min(table, key=lambda t: (t["rmse"] is None, t["rmse"] or 0.0, t["candidate"]))
    for t in table:
        t["chosen"] = t is best
    # Leaves grow with the rows, so that the forest stays of bounded size.
    leaf = max(MIN_LEAF, res.n // MOST_LEAVES)
    if res.n <= TASK_ROWS:
        return table, B.fit_forest(res.rows, res.n, best["candidate"], trees, seed, leaf)
    forest = RF.forest_fit(RF.as_training(train), trees=trees, depth=30, bins=128, seed=seed, feature_subset=str(best["candidate"]), min_instances=leaf)
    return table, forest


def tuned_forest_predictions(data: SplitData, scaled: bool) -> DataFrame:
    """sensor, day, prediction of the tuned forest on the test rows, in original units."""
    train, test = (_scaled(data.train, data.ranges), _scaled(data.test, data.ranges)) if scaled else (data.train, data.test)
    _, forest = tune_forest(train)
    pred = RF.forest_predict(forest, RF.as_training(test)).select("sensor", "day", "prediction")
    if scaled:
        pred = pred.withColumn("prediction", _restore(F.col("prediction"), data.ranges))
    return pred


def _net_rows(rows: DataFrame) -> DataFrame:
    return rows.withColumn("inputs", F.col("values"))


def tune_net(
    train: DataFrame, sizes=NET_SIZES, decays=NET_DECAYS, resamples: int = RESAMPLES, seed: int = SEED, max_steps: int = 100
):
    """Bootstrap-tune hidden size and decay of a net; returns (table, (hidden, weights)) of the refitted net.

    Every candidate on every resample trains in the same Spark passes, each
    with the resample's draw counts as row weights; the chosen setting is then
    refitted on all training rows with weight 1.
    """
    res = T.make_resamples(_net_rows(train).select("sensor", "day", "inputs", "label"), resamples, seed)
    weights = res.draws.groupBy("idx").pivot("resample", list(range(resamples))).agg(F.first("w"))
    wcols = [f"w{r}" for r in range(resamples)]
    weights = weights.select("idx", *[F.coalesce(F.col(str(r)), F.lit(0.0)).alias(f"w{r}") for r in range(resamples)])
    wide = res.rows.join(weights, "idx", "left").fillna(0.0, subset=wcols).withColumn("w_all", F.lit(1.0))
    wide = wide.repartition(train.sparkSession.sparkContext.defaultParallelism).cache()
    grid = [(h, d) for h in sizes for d in decays]
    specs = [NN.NetSpec(h, d, f"w{r}") for h, d in grid for r in range(resamples)]
    thetas = NN.train_nets(wide, specs, WIDTH, max_steps=max_steps, seed=seed)
    metrics = NN.oob_metrics_pass(wide, specs, thetas, WIDTH)
    table = []
    for h, d in grid:
        ms = [m for s, m in zip(specs, metrics) if (s.hidden, s.decay) == (h, d) and m["n"]]
        table.append({
            "candidate": (h, d),
            "rmse": sum(m["rmse"] for m in ms) / len(ms),
            "mae": sum(m["mae"] for m in ms) / len(ms),
            "rsquared": sum(m["rsquared"] for m in ms) / len(ms),
        })
    best = min(range(len(table)), key=lambda i: (table[i]["rmse"], i))
    for i, t in enumerate(table):
        t["chosen"] = i == best
    h, d = table[best]["candidate"]
    final = NN.train_nets(wide, [NN.NetSpec(h, d, "w_all")], WIDTH, max_steps=max_steps, seed=seed)[0]
    wide.unpersist()
    return table, (h, final)


def tuned_net_predictions(data: SplitData, scaled: bool) -> DataFrame:
    """sensor, day, prediction of the tuned net on the test rows, in original units."""
    train, test = (_scaled(data.train, data.ranges), _scaled(data.test, data.ranges)) if scaled else (data.train, data.test)
    _, (hidden, theta) = tune_net(train)
    pred = NN.predict_nets(_net_rows(test).select("sensor", "day", "inputs"), {"prediction": (hidden, theta)}, WIDTH)
    pred = pred.select("sensor", "day", "prediction")
    if scaled:
        pred = pred.withColumn("prediction", _restore(F.col("prediction"), data.ranges))
    return pred


def compare_predictions(actual: DataFrame, predictions: dict[str, DataFrame], with_errors: bool = True) -> DataFrame:
    """Line up each day's actual value with every model's prediction, and optionally its error.

    ``actual`` holds sensor, day, actual; each prediction table sensor, day,
    prediction.  Equi-joins on (sensor, day); every side has one row per key.
    """
    out = actual
    for name, pred in predictions.items():
        out = out.join(pred.select("sensor", "day", F.col("prediction").alias(name)), ["sensor", "day"], "left")
    if with_errors:
        for name in predictions:
            out = out.withColumn(f"{name}_error", F.col(name) - F.col("actual"))
    return out


def _actual(data: SplitData) -> DataFrame:
    return data.test.select("sensor", "day", F.col("label").alias("actual"))


def _unscored(data: SplitData, *models: str) -> DataFrame:
    """What a comparison returns when there is nothing to learn from: no prediction for any test day."""
    return _actual(data).select("*", *(F.lit(None).cast("double").alias(m) for m in models))


def forest_tuned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tuned 500-tree forests on raw and on scaled profiles: sensor, day, actual, forest_raw, forest_scaled."""
    data = split_training_rows(spark, tables_dir)
    if not data.ranges[0]:
        return _unscored(data, "forest_raw", "forest_scaled")
    preds = {"forest_raw": tuned_forest_predictions(data, False), "forest_scaled": tuned_forest_predictions(data, True)}
    return compare_predictions(_actual(data), preds, with_errors=False)


def neural_net_regress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tuned nets on raw and on scaled profiles: sensor, day, actual, net_raw, net_scaled."""
    data = split_training_rows(spark, tables_dir)
    if not data.ranges[0]:
        return _unscored(data, "net_raw", "net_scaled")
    preds = {"net_raw": tuned_net_predictions(data, False), "net_scaled": tuned_net_predictions(data, True)}
    return compare_predictions(_actual(data), preds, with_errors=False)


def compare_forecast_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net and forest, raw and scaled, side by side on the test days."""
    data = split_training_rows(spark, tables_dir)
    if not data.ranges[0]:
        return _unscored(data, "net_raw", "net_scaled", "forest_raw", "forest_scaled")
    preds = {
        "net_raw": tuned_net_predictions(data, False),
        "net_scaled": tuned_net_predictions(data, True),
        "forest_raw": tuned_forest_predictions(data, False),
        "forest_scaled": tuned_forest_predictions(data, True),
    }
    return compare_predictions(_actual(data), preds, with_errors=False)


def bootstrap_tune(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bootstrap scores of the 500-tree forest for each features-per-split candidate; the best is refitted.

    The refitted forest is saved under ``out_dir`` (a fresh run folder by default).
    """
    from metergrid.workspace import run_dir

    out_dir = out_dir or run_dir(spark, "bootstrap_tune")
    rows = LL.training_rows(labelled_lines(spark, tables_dir)).select("sensor", "day", "values", "label")
    table, forest = tune_forest(rows)
    forest.save(f"{out_dir}/chosen_forest")
    return spark.createDataFrame(
        [(t["candidate"], t["rmse"], t["mae"], t["rsquared"], t["chosen"]) for t in table],
        "mtry int, rmse double, mae double, rsquared double, chosen boolean",
    )


def compare_models_quick(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test days with the training-mean baseline, a 100-tree forest and a small scaled net, each with its error."""
    data = split_training_rows(spark, tables_dir)
    if not data.ranges[0]:
        return _unscored(data, "training_mean", "forest", "net_scaled", "training_mean_error", "forest_error", "net_scaled_error")
    mean_label = data.train.agg(F.avg("label")).first()[0]
    baseline = data.test.select("sensor", "day", F.lit(mean_label).alias("prediction"))
    forest = RF.forest_fit(RF.as_training(data.train), trees=100, depth=10, bins=32, seed=SEED)
    forest_pred = forest.transform(RF.as_training(data.test)).select("sensor", "day", "prediction")
    scaled_train = _net_rows(_scaled(data.train, data.ranges)).withColumn("w_all", F.lit(1.0)).cache()
    theta = NN.train_nets(scaled_train, [NN.NetSpec(3, 0.1, "w_all")], WIDTH, seed=SEED)[0]
    scaled_train.unpersist()
    net_pred = NN.predict_nets(_net_rows(_scaled(data.test, data.ranges)).select("sensor", "day", "inputs"), {"prediction": (3, theta)}, WIDTH)
    net_pred = net_pred.select("sensor", "day", _restore(F.col("prediction"), data.ranges).alias("prediction"))
    return compare_predictions(_actual(data), {"training_mean": baseline, "forest": forest_pred, "net_scaled": net_pred})
