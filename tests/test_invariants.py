"""Splits, scaling, clustering and resampling laws on small frames built here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from metergrid.operators import clustering as K
from metergrid.operators import scaling as M
from metergrid.operators import tuning as T


@pytest.fixture
def targets(spark):
    rows = [(f"DG{i % 3}", i, float(i)) for i in range(1, 31)]
    return spark.createDataFrame(rows, "sensor string, k int, label double").withColumn("day", F.date_add(F.lit("2024-01-01").cast("date"), F.col("k")))


def test_scaling_round_trip(spark):
    rows = spark.createDataFrame([([10.0, 7.0], 1.0), ([30.0, 7.0], 3.0)], "values array<double>, label double")
    ranges = M.collect_ranges(M.column_ranges(rows))
    test = spark.createDataFrame([([40.0, 7.0], 5.0), ([0.0, 9.0], 2.0)], "values array<double>, label double")
    got = [(r.features, r.label_scaled) for r in M.minmax_scale(test, ranges).collect()]
    assert got == [([1.5, 0.5], 2.0), ([-0.5, 0.5], 0.5)]
    back = M.minmax_scale(test, ranges).select(M.minmax_inverse(F.col("label_scaled"), ranges[0][-1], ranges[1][-1]).alias("y"))
    assert [r.y for r in back.collect()] == [5.0, 2.0]


def test_kmeans_recovers_two_groups(spark):
    points = spark.createDataFrame([([0.0, 0.0],), ([0.0, 2.0],), ([10.0, 0.0],), ([10.0, 2.0],), ([10.0, 1.0],)], "values array<double>")
    model = K.kmeans_fit(points, k=2, max_iter=10, seed=10)
    centres = sorted(K.model_centres(model))
    assert centres == [pytest.approx([0.0, 1.0]), pytest.approx([10.0, 1.0])]
    assigned = K.assign_to_centres(points, centres)
    assert K.clustering_cost(assigned).first().cost == pytest.approx(4.0)
    assert sorted((r.n, r.pct) for r in K.cluster_distribution(assigned).collect()) == [(2, 40), (3, 60)]


def test_bootstrap_draws_are_exact_size_and_repeatable(spark):
    rows = spark.range(0, 137).select(F.col("id").cast("string").alias("sensor"), F.current_date().alias("day"))
    res = T.make_resamples(rows, resamples=5, seed=10, cache=False)
    per = {r.resample: r.total for r in res.draws.groupBy("resample").agg(F.sum("w").alias("total")).collect()}
    assert per == {r: 137.0 for r in range(5)}
    idx = sorted(r.idx for r in res.rows.collect())
    assert idx == list(range(137))
    oob = res.out_of_bag(0).count()
    drawn = res.draws.where(F.col("resample") == 0).count()
    assert oob + drawn == 137
    assert 0.25 < oob / 137 < 0.5
    again = T.make_resamples(rows.repartition(3), resamples=5, seed=10, cache=False)
    a = sorted(map(tuple, res.rows.join(res.draws, "idx").select("sensor", "resample", "w").collect()))
    b = sorted(map(tuple, again.rows.join(again.draws, "idx").select("sensor", "resample", "w").collect()))
    assert a == b


def test_half_up_percentages(spark):
    assigned = spark.createDataFrame([(0,)] * 1 + [(1,)] * 7, "cluster int")
    got = sorted((r.cluster, r.pct) for r in K.cluster_distribution(assigned).collect())
    assert got == [(0, 13), (1, 88)]
    assert math.floor(100 * 1 / 8 + 0.5) == 13


def test_gateway_lag_against_brute_force(spark, sf001):
    import os

    import pandas as pd

    from metergrid.operators import quality as Q

    feed = spark.read.parquet(os.path.join(sf001, "readings.parquet"))
    got = {(r.gateway, r.arrival_day): r for r in Q.gateway_delivery_lag(feed).collect()}
    pdf = feed.select("reading_id", "source_file", "ts", "received_at").distinct().toPandas()
    pdf["gateway"] = pdf["source_file"].str.extract(r"([^/]+?)(?:\.[^./]*)?$")[0]
    pdf["arrival_day"] = pdf["received_at"].dt.date
    pdf["lag"] = (pdf["received_at"] - pdf["ts"]) // pd.Timedelta(seconds=1)
    for (g, day), part in pdf.groupby(["gateway", "arrival_day"]):
        r = got[(g, day)]
        lags = sorted(part["lag"])
        n = len(lags)
        assert r.readings == n and r.max_lag_s == lags[-1]
        for p, value in ((0.5, r.p50_lag_s), (0.95, r.p95_lag_s)):
            ranks = [i for i, v in enumerate(lags) if v == value]
            assert ranks and min(abs(i + 1 - p * n) for i in ranks) <= n / 10000 + 1
