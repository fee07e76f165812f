"""Gap filling, unusual days, backtests and cluster counts against hand-made and brute-force results."""

import datetime as dt
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from metergrid.operators import clustering as K
from metergrid.operators import profiles as P
from metergrid.plans import extracts, forecast

DAY = dt.date(2025, 1, 6)
CELLS = "sensor string, day date, slot int, value double"


def test_gaps_up_to_an_hour_are_filled(spark):
    slots = {0: 10.0, 2: 20.0, 9: 90.0, 17: 0.0, 141: 1.0, 147: 7.0}  # gaps of 1, 6, 7, long, and 5 across midnight
    cells = spark.createDataFrame([("a", DAY + dt.timedelta(p // 144), p % 144, v) for p, v in slots.items()], CELLS)
    first, second = P.fill_short_gaps(cells).orderBy("day").collect()
    assert first.values[:10] == pytest.approx([10, 15, 20, 30, 40, 50, 60, 70, 80, 90])
    assert first.values[10:17] == [None] * 7 and first.values[17] == 0 and set(first.values[18:141]) == {None}
    assert first.values[141:] + second.values[:4] == pytest.approx([1, 2, 3, 4, 5, 6, 7])
    assert (first.observed, first.filled, second.observed, second.filled) == (5, 9, 1, 3)


def test_a_planted_odd_day_is_found(spark):
    rng = np.random.default_rng(3)
    cells = [("a", DAY + dt.timedelta(d), s, float(s % 50 + rng.normal() + 40 * (d == 17))) for d in range(35) for s in range(144) if rng.random() < 0.9]
    found = {r.day: r for r in P.unusual_days(spark.createDataFrame(cells, CELLS)).collect()}
    assert [d for d, r in found.items() if r.unusual] == [DAY + dt.timedelta(17)]
    week = {}
    for _, d, s, v in cells:
        week.setdefault((d.weekday(), s), []).append(v)
    apart = {}
    for _, d, s, v in cells:
        apart.setdefault(d, []).append(abs(v - statistics.median(week[d.weekday(), s])))
    means = {d: statistics.mean(x) for d, x in apart.items()}
    assert {d: r.deviation for d, r in found.items()} == pytest.approx(means)
    assert found[DAY].usual == pytest.approx(statistics.median(means.values()))


def test_silhouette_matches_all_pairs(spark):
    rng = np.random.default_rng(5)
    points = np.concatenate([rng.normal(c, 1, (n, 4)) for c, n in ((0, 20), (5, 15), (9, 1))])
    clusters = np.repeat([0, 1, 4], [20, 15, 1])
    scores = []
    for i, c in enumerate(clusters):
        far = {k: ((points[(clusters == k) & (np.arange(36) != i)] - points[i]) ** 2).sum(1) for k in (0, 1, 4)}
        b = min(x.mean() for k, x in far.items() if k != c)
        scores.append((b - far[c].mean()) / max(b, far[c].mean()) if len(far[c]) else 0)
    rows = spark.createDataFrame([(int(c), p.tolist()) for c, p in zip(clusters, points)], "cluster int, values array<double>")
    assert K.mean_silhouette(rows) == pytest.approx(np.mean(scores))
    assert K.mean_silhouette(rows.where("cluster = 0")) == 0
    assert K.mean_silhouette(rows.limit(0)) is None


def test_cluster_count_of_separate_shapes(spark, tmp_path):
    rng = np.random.default_rng(6)
    shapes = [np.full(144, 5.0), np.arange(144.0), np.arange(144.0)[::-1]]
    lines = [("f", i, f"DG{i},2025-01-06," + ",".join(f"{x:.3f}" for x in shapes[i % 3] + rng.normal(size=144))) for i in range(60)]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(str(tmp_path / "profile_lines.parquet"))
    found = extracts.choose_cluster_count(spark, str(tmp_path), range(2, 5)).collect()
    assert [r.k for r in found if r.chosen] == [3] and [r.k for r in found] == [2, 3, 4]
    assert found[0].cost > found[1].cost


def labelled(spark, path, change_from: dt.date | None = None):
    rng = np.random.default_rng(7)
    rows = []
    for sensor in range(12):
        level = rng.uniform(5, 50, 40)
        for d in range(39):
            day = DAY + dt.timedelta(d)
            shift = 100 if change_from and day >= change_from else 0
            values = ",".join(f"{x + shift:.2f}" for x in level[d] + rng.normal(size=144))
            rows.append((f"labels/DG{sensor}/part-00000", d + 1, f"{day},{values},{0.8 * level[d] + 5 + shift}"))
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(f"{path}/labelled_lines.parquet")
    return str(path)


def test_later_data_never_changes_an_earlier_forecast(spark, tmp_path):
    last_week = DAY + dt.timedelta(32)
    before = forecast.backtest_forecast(spark, labelled(spark, tmp_path / "a"), out_dir=str(tmp_path / "out"))
    after = forecast.backtest_forecast(spark, labelled(spark, tmp_path / "b", last_week))
    early = lambda rows: {(r.sensor, r.day): r.forecast for r in rows.where(F.col("day") < last_week).collect()}
    assert before.count() == 12 * 21 and early(before) == early(after) and len(early(before)) == 12 * 14
    errors = spark.read.parquet(str(tmp_path / "out" / "errors")).collect()
    assert {r.fold for r in errors} == {1, 2, 3} and all(r.forecast_rmse < r.same_as_today_rmse for r in errors)
