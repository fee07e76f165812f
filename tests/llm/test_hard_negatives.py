"""Hard negatives against all scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from metergrid.llm import hard_negatives as mining
from metergrid.llm.hard_negatives import hard_negatives, products


def plain(rows, anchors):
    exact = {i: (label, np.floor(256 * np.array(v)).astype(int)) for i, v, label in rows if i is not None and label is not None and v is not None and None not in v and np.isfinite(v).all()}
    found = []
    for a in anchors:
        if a not in exact:
            continue
        label, v = exact[a]
        scored = sorted((-int(v @ w), i, other == label) for i, (other, w) in exact.items() if i != a and len(w) == len(v))
        for falling, p, _ in [x for x in scored if x[2]][:5]:
            near = [(i, -s) for s, i, same in scored if not same and 50 * -falling <= 100 * -s <= 95 * -falling]
            found += [(a, p, k + 1, i, -falling, s) for k, (i, s) in enumerate(near[:3])]
    return sorted(found)


@pytest.mark.parametrize("block", [7, 4096])
def test_against_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(mining, "BLOCK", block)
    monkeypatch.setattr(mining, "ANCHORS", 3)
    rng = np.random.default_rng(4)
    vectors = [[float(x) for x in v] for v in rng.normal(0, 0.2, (150, 4)).round(1)]
    rows = [(i, v, int(rng.integers(3))) for i, v in enumerate(vectors)]
    rows += [rows[7], (150, None, 1), (151, [1.0, None, 0.0, 0.0], 1), (152, [float("nan")] * 4, 1), (153, [0.0] * 4, 1), (154, [], 2), (155, [0.5], 1), (156, [0.4], 2), (157, vectors[0], None), (None, vectors[0], 1)]
    table = spark.createDataFrame([(*r, 1.0) for r in rows], "vec_id long, embedding array<double>, label int, score double")
    anchors = [0, 10, 20, 30, 7, 150, 152, 153, 154, 155, 157]
    found = hard_negatives(table, table.where(table["vec_id"].isin(anchors)))
    assert sorted(map(tuple, found.collect())) == plain(rows, anchors)


def test_anchors_are_not_broadcast_to_blocks(spark, monkeypatch):
    monkeypatch.setattr(mining, "BLOCK", 10)
    table = spark.createDataFrame([(i, [i % 7, 1], i % 2) for i in range(100)], "vec_id long, v array<long>, label int").withColumn("size", F.lit(2))
    blocks, count = mining.packed(table, mining.BLOCK, "block")
    met = mining.meet(blocks, count, table.where("vec_id % 5 = 0"), lambda ids, scores, same, own, _: np.flatnonzero(own))
    assert len(met.collect()) == 20
    assert "Broadcast" not in met._jdf.queryExecution().executedPlan().toString()


def test_without_rows(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives(none, none).count() == 0


def test_products_of_large_numbers():
    rng = np.random.default_rng(5)
    a, b = rng.integers(-(1 << 29), 1 << 29, (2, 5, 3))
    assert products(a, b).tolist() == [[sum(int(x) * int(y) for x, y in zip(p, q, strict=True)) for q in b] for p in a]
