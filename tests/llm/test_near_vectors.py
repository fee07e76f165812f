"""Near-duplicate vectors against all cosines."""

import numpy as np
import pytest

from metergrid.llm import near_vectors
from metergrid.llm.near_vectors import near_duplicates
from metergrid.llm.small_world import SmallWorld


def plain(vectors: dict[int, np.ndarray], least: float) -> dict[int, tuple[int, int]]:
    ids = list(vectors)
    unit = np.array([vectors[i] / np.abs(vectors[i]).max() for i in ids])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    root = np.array(ids)
    while (now := np.minimum(root, np.where(linked, root[None, :], max(ids)).min(1))).tolist() != root.tolist():
        root = now
    return {i: (int(n), int(r)) for i, n, r in zip(ids, linked.sum(1), root, strict=True)}


def groups(seed: int, *spreads: float) -> np.ndarray:
    """Groups of vectors around centres, with each spread in turn, and some that stand alone."""
    rng = np.random.default_rng(seed)
    near = [rng.normal(size=12) + rng.normal(0, s, (60, 12)) for s in spreads]
    return np.concatenate([*near, rng.normal(size=(400, 12))])[rng.permutation(400 + 60 * len(spreads))]


@pytest.mark.parametrize("shard", [100, 1 << 16])
def test_against_all_cosines(spark, monkeypatch, shard):
    monkeypatch.setattr(near_vectors, "SHARD", shard)
    monkeypatch.setattr(near_vectors, "FEWEST", 2)
    vectors = groups(1, 0.02, 0.1, 0.2, 0.3, 0.4)
    vectors[5] = vectors[3]
    known = dict(enumerate(vectors))
    known |= {1000: vectors[7] * 1e200, 1001: vectors[7] * 1e-200}
    rows = [(i, v.tolist(), "x") for i, v in known.items()]
    odd = [(2000, None), (2001, []), (2002, [0.0] * 12), (2003, [None, 1.0] * 6), (2004, [float("inf")] * 12), (2005, [1.0]), (2006, [2.0]), (None, vectors[0].tolist())]
    table = spark.createDataFrame([*rows, rows[9], *((*r, "x") for r in odd)], "vec_id long, embedding array<double>, links string")
    found = near_duplicates(table).collect()
    assert len(found) == len(rows) + 1 + len(odd)
    got = {r.vec_id: (r.n_links, r.component_id) for r in found}
    want = plain(known, 0.95)
    assert {i: x for i, x in got.items() if i is not None and i >= 2000} == {i: (0, i) for i in range(2000, 2005)} | {2005: (1, 2005), 2006: (1, 2005)}
    assert got[None] == (0, None)
    assert sum(got[i][0] for i in want) >= 0.99 * sum(n for n, _ in want.values())
    assert all(got[i][0] <= n for i, (n, _) in want.items())
    assert np.mean([got[i] == want[i] for i in want]) >= 0.98
    assert all(r.kept == (r.vec_id == r.component_id or r.vec_id is None) for r in found)


def test_without_vectors(spark):
    assert near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_graph_finds_its_own_vectors():
    vectors = groups(2, 0.01, 0.5)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    world = SmallWorld(vectors, 0.98)
    assert world.size < len(vectors) - 50
    assert (np.einsum("ij,ij->i", vectors, vectors[world.centres[world.ball]]) >= 0.98 - 1e-9).all()
    found, _ = world.nearest(vectors.astype(np.float32), 16)
    assert (found == world.ball[:, None]).any(1).mean() > 0.98
