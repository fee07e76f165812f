"""One-hidden-layer regression nets trained by full-batch quasi-Newton steps on Spark.

The net has logistic hidden units and a linear output; training minimises the
weighted squared error plus ``decay`` times the sum of squared weights.  Each
Spark pass evaluates the loss and gradient of many nets at once: every
partition computes its share with NumPy inside ``mapInPandas`` and Spark sums
the per-partition vectors with ``Summarizer.sum``.  Only the weight vectors
(model-sized) live on the driver, where limited-memory BFGS (Liu and Nocedal,
1989) with backtracking picks each net's next step.  Row weights let one
pass train a net per bootstrap resample.

Few rows need no sums across partitions: there each weight column's nets take all their steps
in one task that holds the rows.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The NumPy kernels below run in Python workers; shipping this module by value
# with the task means executors need no copy of the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


#: Most rows that one task holds to train nets.
TASK_ROWS = 10_000


@dataclass(frozen=True)
class NetSpec:
    """A net to train: hidden units, weight decay and the row-weight column it learns from."""

    hidden: int
    decay: float
    weight_col: str


def n_params(hidden: int, inputs: int) -> int:
    return hidden * (inputs + 2) + 1


def _unpack(theta: np.ndarray, hidden: int, inputs: int):
    k = hidden * inputs
    w1 = theta[:k].reshape(hidden, inputs)
    b1 = theta[k : k + hidden]
    v = theta[k + hidden : k + 2 * hidden]
    return w1, b1, v, theta[-1]


def _forward(x: np.ndarray, theta: np.ndarray, hidden: int):
    w1, b1, v, b2 = _unpack(theta, hidden, x.shape[1])
    # Unlike products by BLAS, einsum starts no threads, which would contend between the tasks of a machine.
    s = 1.0 / (1.0 + np.exp(-np.clip(np.einsum("rf,hf->rh", x, w1) + b1, -500, 500)))
    return s, np.einsum("rh,h->r", s, v) + b2


def predict_array(x: np.ndarray, theta: np.ndarray, hidden: int) -> np.ndarray:
    return _forward(x, theta, hidden)[1]


def _features(pdf: pd.DataFrame, inputs: int) -> np.ndarray:
    if len(pdf) == 0:
        return np.zeros((0, inputs))
    return np.stack(pdf["inputs"].to_numpy()).astype(float)


def _loss_grad(x: np.ndarray, y: np.ndarray, w: np.ndarray, theta: np.ndarray, hidden: int) -> np.ndarray:
    """Weighted squared error of the rows and its gradient, as one vector."""
    s, yhat = _forward(x, theta, hidden)
    e = yhat - y
    g_out = 2.0 * w * e
    _, _, v, _ = _unpack(theta, hidden, x.shape[1])
    d_a = np.outer(g_out, v) * s * (1.0 - s)
    return np.concatenate([[float((w * e * e).sum())], np.einsum("rh,rf->hf", d_a, x).ravel(), d_a.sum(axis=0), np.einsum("rh,r->h", s, g_out), [g_out.sum()]])


def _loss_grad_pass(rows: DataFrame, specs: list[NetSpec], thetas: list[np.ndarray], inputs: int) -> list[np.ndarray]:
    """Summed weighted squared error and its gradient for every net: [loss, grad...] per net."""
    weight_cols = sorted({s.weight_col for s in specs})
    payload = [(i, s.hidden, s.weight_col, t) for i, (s, t) in enumerate(zip(specs, thetas))]

    def per_partition(batches):
        acc = {i: np.zeros(len(t) + 1) for i, _, _, t in payload}
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = _features(pdf, inputs)
            y = pdf["label"].to_numpy(dtype=float)
            for i, hidden, wcol, theta in payload:
                w = pdf[wcol].to_numpy(dtype=float)
                if not w.any():
                    continue
                acc[i] += _loss_grad(x, y, w, theta, hidden)
        yield pd.DataFrame({"net": list(acc.keys()), "vec": [a.tolist() for a in acc.values()]})

    parts = rows.select("inputs", "label", *weight_cols).mapInPandas(per_partition, "net int, vec array<double>")
    summed = parts.groupBy("net").agg(Summarizer.sum(array_to_vector("vec")).alias("s"))
    got = {r["net"]: np.asarray(r["s"].toArray()) for r in summed.collect()}
    return [got.get(i, np.zeros(len(t) + 1)) for i, t in enumerate(thetas)]


@dataclass
class _Track:
    theta: np.ndarray
    f: float = 0.0
    g: np.ndarray | None = None
    s: list = field(default_factory=list)
    y: list = field(default_factory=list)
    direction: np.ndarray | None = None
    step: float = 1.0
    steps: int = 0
    done: bool = False


def _two_loop(g: np.ndarray, s_list: list, y_list: list) -> np.ndarray:
    q = g.copy()
    alphas = []
    for s, y in reversed(list(zip(s_list, y_list))):
        rho = 1.0 / float(y @ s)
        a = rho * float(s @ q)
        alphas.append((rho, a, s, y))
        q -= a * y
    if s_list:
        s, y = s_list[-1], y_list[-1]
        q *= float(s @ y) / float(y @ y)
    for rho, a, s, y in reversed(alphas):
        b = rho * float(y @ q)
        q += (a - b) * s
    return -q


def train_nets(
    rows: DataFrame,
    specs: list[NetSpec],
    inputs: int,
    max_steps: int = 100,
    seed: int = 10,
    init_range: float = 0.7,
    memory: int = 10,
    rel_tol: float = 1e-8,
) -> list[np.ndarray]:
    """Train every net in ``specs`` on ``rows`` (inputs, label, weight columns); returns weight vectors.

    A net stops after ``max_steps`` accepted steps or when
    a step improves its objective by less than ``rel_tol`` relatively.
    """
    rng = np.random.default_rng(seed)
    starts = [rng.uniform(-init_range, init_range, n_params(s.hidden, inputs)) for s in specs]
    if not 0 < rows.count() <= TASK_ROWS:
        return _minimise(specs, starts, lambda some, thetas: _loss_grad_pass(rows, some, thetas, inputs), max_steps, memory, rel_tol)
    columns = sorted({s.weight_col for s in specs})

    def train(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        x, y, w = _features(pdf, inputs), pdf["label"].to_numpy(dtype=float), pdf["w"].to_numpy(dtype=float)
        mine = [i for i, s in enumerate(specs) if s.weight_col == columns[key[0]]]
        evaluate = lambda some, thetas: [_loss_grad(x, y, w, t, s.hidden) for s, t in zip(some, thetas)]
        found = _minimise([specs[i] for i in mine], [starts[i] for i in mine], evaluate, max_steps, memory, rel_tol)
        return pd.DataFrame({"net": mine, "theta": [t.tolist() for t in found]})

    # The count is given because training costs far more than the size of its input suggests.
    copies = rows.select("inputs", "label", F.posexplode(F.array(*columns)).alias("column", "w")).repartition(len(columns), "column")
    trained = {r["net"]: np.asarray(r["theta"]) for r in copies.groupBy("column").applyInPandas(train, "net int, theta array<double>").collect()}
    return [trained[i] for i in range(len(specs))]


def _minimise(specs: list[NetSpec], starts: list[np.ndarray], evaluate, max_steps: int, memory: int, rel_tol: float) -> list[np.ndarray]:
    """Weights of every net after its quasi-Newton steps from ``starts``.

    All nets advance together: each call of ``evaluate`` gives loss and gradient of every unfinished net
    at its trial point.
    """
    tracks = [_Track(t) for t in starts]

    def objective(i: int, raw: np.ndarray, theta: np.ndarray):
        decay = specs[i].decay
        return raw[0] + decay * float(theta @ theta), raw[1:] + 2.0 * decay * theta

    first = evaluate(specs, starts)
    for i, t in enumerate(tracks):
        t.f, t.g = objective(i, first[i], t.theta)
    for _ in range(4 * max_steps):
        active = [i for i, t in enumerate(tracks) if not t.done]
        if not active:
            break
        for i in active:
            t = tracks[i]
            if t.direction is None:
                t.direction = _two_loop(t.g, t.s, t.y)
                if float(t.direction @ t.g) >= 0:
                    t.direction = -t.g
                t.step = 1.0 if t.s else min(1.0, 1.0 / max(np.abs(t.g).sum(), 1e-12))
        trials = [t.theta + (t.step * t.direction if i in active else 0.0) for i, t in enumerate(tracks)]
        sub_specs = [specs[i] for i in active]
        raws = evaluate(sub_specs, [trials[i] for i in active])
        for raw, i in zip(raws, active):
            t = tracks[i]
            f_new, g_new = objective(i, raw, trials[i])
            if np.isfinite(f_new) and f_new <= t.f + 1e-4 * t.step * float(t.g @ t.direction):
                s_vec, y_vec = trials[i] - t.theta, g_new - t.g
                if float(s_vec @ y_vec) > 1e-12:
                    t.s.append(s_vec)
                    t.y.append(y_vec)
                    if len(t.s) > memory:
                        t.s.pop(0)
                        t.y.pop(0)
                improvement = t.f - f_new
                t.theta, t.f, t.g = trials[i], f_new, g_new
                t.steps += 1
                t.direction = None
                if t.steps >= max_steps or improvement <= rel_tol * (abs(t.f) + rel_tol):
                    t.done = True
            else:
                t.step *= 0.5
                if t.step < 1e-12:
                    t.done = True
    return [t.theta for t in tracks]


def predict_nets(rows: DataFrame, nets: dict[str, tuple[int, np.ndarray]], inputs: int) -> DataFrame:
    """Add one prediction column per named net: ``{name: (hidden, weights)}``."""
    names = list(nets)
    schema_extra = ", ".join(f"{n} double" for n in names)
    base = rows.schema.simpleString()[len("struct<") : -1]

    def per_partition(batches):
        for pdf in batches:
            x = _features(pdf, inputs)
            out = pdf.copy()
            for name in names:
                hidden, theta = nets[name]
                out[name] = predict_array(x, theta, hidden) if len(pdf) else np.zeros(0)
            yield out

    return rows.mapInPandas(per_partition, f"{base}, {schema_extra}" if base else schema_extra)


def oob_metrics_pass(rows: DataFrame, specs: list[NetSpec], thetas: list[np.ndarray], inputs: int) -> list[dict]:
    """rmse, mae and squared correlation of each net on the rows its weight column leaves out (weight 0)."""
    weight_cols = sorted({s.weight_col for s in specs})
    payload = [(i, s.hidden, s.weight_col, t) for i, (s, t) in enumerate(zip(specs, thetas))]

    def per_partition(batches):
        acc = {i: np.zeros(8) for i, _, _, _ in payload}
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = _features(pdf, inputs)
            y = pdf["label"].to_numpy(dtype=float)
            for i, hidden, wcol, theta in payload:
                held = pdf[wcol].to_numpy(dtype=float) == 0
                if not held.any():
                    continue
                p = predict_array(x[held], theta, hidden)
                yy = y[held]
                e = p - yy
                acc[i] += np.array([held.sum(), (e * e).sum(), np.abs(e).sum(), p.sum(), yy.sum(), (p * p).sum(), (yy * yy).sum(), (p * yy).sum()])
        yield pd.DataFrame({"net": list(acc.keys()), "vec": [a.tolist() for a in acc.values()]})

    parts = rows.select("inputs", "label", *weight_cols).mapInPandas(per_partition, "net int, vec array<double>")
    summed = parts.groupBy("net").agg(Summarizer.sum(array_to_vector("vec")).alias("s"))
    got = {r["net"]: np.asarray(r["s"].toArray()) for r in summed.collect()}
    out = []
    for i in range(len(specs)):
        n, sse, sae, sp, sy, spp, syy, spy = got.get(i, np.zeros(8))
        if n == 0:
            out.append({"n": 0, "rmse": None, "mae": None, "rsquared": None})
            continue
        cov = spy / n - (sp / n) * (sy / n)
        var_p, var_y = spp / n - (sp / n) ** 2, syy / n - (sy / n) ** 2
        r2 = (cov * cov) / (var_p * var_y) if var_p > 1e-300 and var_y > 1e-300 else 0.0
        out.append({"n": int(n), "rmse": float(np.sqrt(sse / n)), "mae": float(sae / n), "rsquared": float(min(max(r2, 0.0), 1.0))})
    return out


__all__ = ["NetSpec", "oob_metrics_pass", "predict_nets", "train_nets"]
