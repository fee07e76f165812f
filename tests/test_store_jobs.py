"""Store jobs end to end on the sf0.01 dataset: reports, rejects, reruns."""

import tempfile

from pyspark.sql import functions as F

from metergrid.plans import models


def test_tuning_scores_every_candidate_and_marks_the_best(spark, sf001):
    data = models.split_training_rows(spark, sf001)
    table, forest = models.tune_forest(data.train, trees=5, mtry=[2, 144], resamples=3)
    assert [t["candidate"] for t in table] == [2, 144]
    assert sum(t["chosen"] for t in table) == 1
    best = min(table, key=lambda t: t["rmse"])
    assert best["chosen"]
    assert all(t["rmse"] >= 0 and 0 <= t["rsquared"] <= 1 and t["mae"] >= 0 for t in table)
    assert forest.getNumTrees == 5 and forest.getFeatureSubsetStrategy() == str(best["candidate"])
    assert data.train.join(data.test, ["sensor", "day"]).count() == 0
    assert data.train.count() + data.test.count() == data.train.unionByName(data.test).select("sensor", "day").distinct().count()
    assert data.test.where(F.col("bin").isNull()).count() == 0
