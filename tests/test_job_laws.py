"""Jobs without a fixed output, checked against their laws on the sf0.01 dataset."""

import math

import numpy as np
from pyspark.sql import functions as F

from metergrid.plans import extracts, forecast, labelled
from metergrid.sources import labelled_lines as LL
from metergrid.sources.tables import labelled_lines


def test_forecasts_stay_in_the_training_range(spark, sf001):
    rows = LL.training_rows(labelled_lines(spark, sf001))
    lo, hi = rows.agg(F.min("label"), F.max("label")).first()
    got = forecast.forecast_tomorrow(spark, sf001).collect()
    files = labelled_lines(spark, sf001).select("file_name").distinct().count()
    assert 0 < len(got) <= files
    assert all(math.isfinite(r.forecast) and lo <= r.forecast <= hi for r in got)


def test_forest_forecast_beats_the_training_mean(spark, sf001):
    scored = forecast.forest_forecast(spark, sf001).collect()
    split = labelled.random_split(spark, sf001)
    train = split.where(F.col("part") == "train").join(LL.training_rows(labelled_lines(spark, sf001)), ["sensor", "day"])
    mean = train.agg(F.avg("label")).first()[0]
    rmse = np.sqrt(np.mean([(r.prediction - r.actual) ** 2 for r in scored]))
    base = np.sqrt(np.mean([(mean - r.actual) ** 2 for r in scored]))
    assert rmse < base


def test_approximate_quartiles_are_close_data_values(spark, sf001):
    r = labelled.approx_target_quartiles(spark, sf001).first()
    labels = sorted(x.label for x in LL.training_rows(labelled_lines(spark, sf001)).collect())
    n = len(labels)
    assert r.n == n and r.lo == labels[0] and r.hi == labels[-1]
    for k, q in ((1, r.q1), (2, r.q2), (3, r.q3)):
        ranks = [i + 1 for i, v in enumerate(labels) if v == q]
        assert ranks and min(abs(i - k * n / 4) for i in ranks) <= max(0.01 * n, 1)


def test_kmeans_fit_laws(spark, sf001):
    centres = extracts.kmeans_fit(spark, sf001).collect()
    points = extracts.kmeans_assign_fixed(spark, sf001).count()
    assert sum(c.size for c in centres) == points
    assert sorted(c.cluster for c in centres) == list(range(len(centres)))


def test_quick_comparison_lines_up_models_and_beats_the_mean(spark, sf001):
    from metergrid.plans import models

    rows = models.compare_models_quick(spark, sf001).collect()
    assert rows and all(math.isfinite(r[c]) for r in rows for c in ("training_mean", "forest", "net_scaled"))
    assert all(abs(r.forest_error - (r.forest - r.actual)) < 1e-9 for r in rows)

    def rmse(c):
        return math.sqrt(sum(r[c + "_error"] ** 2 for r in rows) / len(rows))

    assert rmse("forest") < rmse("training_mean") and rmse("net_scaled") < rmse("training_mean")


def test_exported_tree_is_one_bounded_tree(spark, sf001):
    nodes = {r.node: r for r in forecast.forest_tree_nodes(spark, sf001).collect()}
    lo, hi = LL.training_rows(labelled_lines(spark, sf001)).agg(F.min("label"), F.max("label")).first()
    depth = {0: 0}
    stack = [0]
    while stack:
        n = nodes[stack.pop()]
        if n.feature is None:
            assert n.left_child is None and n.right_child is None and lo <= n.prediction <= hi
            continue
        for child in (n.left_child, n.right_child):
            assert child in nodes and child not in depth
            depth[child] = depth[n.node] + 1
            stack.append(child)
    assert set(depth) == set(nodes) and max(depth.values()) <= 10
