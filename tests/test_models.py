"""Model operators on planted signal built here: nets, forests, tree export."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from metergrid.operators import neural as NN


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up profiles: 20 sensors x 31 days of 24 values, a level per sensor times a daily curve, plus noise.

    The label is the next day's mean, which tracks the sensor's level.
    """
    rng = np.random.default_rng(7)
    curve = 1.0 + 0.5 * np.sin(np.arange(24) / 24 * 2 * np.pi)
    rows = []
    for s in range(20):
        level = 5.0 + 4.0 * s
        days = [level * curve * (1.0 + 0.1 * ((d % 7) in (5, 6))) + rng.normal(0, 0.5, 24) for d in range(31)]
        for d in range(30):
            rows.append((f"DG{s:07d}", d, [float(x) for x in days[d]], float(np.mean(days[d + 1]))))
    df = spark.createDataFrame(rows, "sensor string, k int, values array<double>, label double")
    return df.withColumn("day", F.date_add(F.lit("2024-01-01").cast("date"), F.col("k"))).drop("k")


def rmse(rows, col):
    return float(np.sqrt(np.mean([(r[col] - r["label"]) ** 2 for r in rows])))


def test_net_gradient_matches_finite_differences(spark):
    rng = np.random.default_rng(3)
    rows = [([float(x) for x in rng.normal(size=4)], float(rng.normal()), float(rng.integers(0, 3))) for _ in range(40)]
    df = spark.createDataFrame(rows, "inputs array<double>, label double, w double").repartition(3)
    spec = NN.NetSpec(hidden=3, decay=0.0, weight_col="w")
    theta = rng.normal(size=NN.n_params(3, 4))
    got = NN._loss_grad_pass(df, [spec], [theta], 4)[0]

    def loss(t):
        total = 0.0
        for x, y, w in rows:
            p = NN.predict_array(np.array([x]), t, 3)[0]
            total += w * (p - y) ** 2
        return total

    assert got[0] == pytest.approx(loss(theta), rel=1e-9)
    eps = 1e-6
    numeric = [(loss(theta + eps * e) - loss(theta - eps * e)) / (2 * eps) for e in np.eye(len(theta))]
    assert got[1:] == pytest.approx(numeric, rel=1e-5, abs=1e-6)


def test_nets_trained_within_tasks_match_those_trained_by_passes(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [([float(v) for v in x], float(x.sum()), float(rng.integers(0, 3)), 1.0) for x in rng.normal(size=(60, 3))]
    df = spark.createDataFrame(rows, "inputs array<double>, label double, a double, b double").repartition(2).cache()
    specs = [NN.NetSpec(2, 0.1, "b"), NN.NetSpec(1, 0.1, "a")]
    passes = []
    count_pass = NN._loss_grad_pass
    monkeypatch.setattr(NN, "_loss_grad_pass", lambda *args: passes.append(1) or count_pass(*args))
    within = NN.train_nets(df, specs, 3, max_steps=4)
    assert not passes
    monkeypatch.setattr(NN, "TASK_ROWS", 0)
    for one, other in zip(within, NN.train_nets(df, specs, 3, max_steps=4), strict=True):
        assert one == pytest.approx(other, rel=1e-6)
    assert passes
