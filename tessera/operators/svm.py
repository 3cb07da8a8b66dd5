"""Binary linear SVM trained by full-batch subgradient descent.

Hinge loss, L2 penalty, no intercept, zero initial weights and labels in
{0, 1} mapped to y = 2*label - 1. For t = 1..T:

    g   = mean over rows of (-y*x if y*(w.x) < 1 else 0)
    eta = step / sqrt(t)
    w   = w*(1 - eta*reg) - eta*g
    stop after t > 1 when |w - w_prev| < tol * max(|w|, 1)

Each iteration is one pass over the cached training rows in Arrow batches, whose
sums are combined per slot before they reach the driver: one number per feature
and path, however many tasks there are. Runs with the same step
and reg share a path (a run of 3 iterations is a prefix of a run of 25), so a
grid of (iterations, step, reg) trials is a few paths, and one aggregate
advances every path at once: 25 passes serve a 60-trial grid.
"""

from __future__ import annotations

import logging
import math
import sys
import time
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

@dataclass
class SvmPath:
    """Weights after each iteration of one (step, reg) run."""

    step: float
    reg: float
    history: list[np.ndarray] = field(default_factory=list)
    # Wall time from the start of training to the end of each iteration.
    seconds: list[float] = field(default_factory=list)
    stopped_at: int | None = None

    def weights_at(self, iterations: int) -> tuple[np.ndarray, int]:
        """Weights a run of ``iterations`` ends with, and the last t it performs."""
        t = min(iterations, len(self.history))
        return self.history[t - 1], t


def diverges(step: float, reg: float) -> bool:
    """The factor 1 - eta*reg drops below -1 at t = 1 when step*reg > 2."""
    return step * reg > 2


def _num(v: float) -> str:
    v = float(v)
    if math.isfinite(v):
        return f"{v!r}D"
    return "CAST('NaN' AS DOUBLE)" if math.isnan(v) else (
        "CAST('Infinity' AS DOUBLE)" if v > 0 else "CAST('-Infinity' AS DOUBLE)")


def margin_sql(weights, x_cols: list[str]) -> str:
    terms = [f"{_num(w)} * {c}" for w, c in zip(weights, x_cols) if w != 0.0]
    return " + ".join(terms) if terms else "0.0D"


def margin_expr(weights, x_cols: list[str]) -> Column:
    """w.x as one Column with the weights as literals (parsed once in the JVM)."""
    return F.expr(margin_sql(weights, x_cols))


def _gradient_sums(weights: np.ndarray, x_cols: list[str], y_col: str):
    """Per-partition hinge subgradient sums for every path, as (slot, total) rows.

    Slot k*d + i holds sum over rows of c_k * x_i with c_k = -y where
    y*(w_k.x) < 1, else 0; slot -1 holds the row count. The function only
    uses NumPy and pandas, so executors need nothing else.
    """
    w = np.array(weights, dtype=float)

    def run(batches):
        import numpy as np_
        import pandas as pd_
        total = np_.zeros(w.shape)
        n = 0
        for pdf in batches:
            x = pdf[x_cols].to_numpy(dtype=float)
            y = pdf[y_col].to_numpy(dtype=float)
            c = np_.where(y[:, None] * (x @ w.T) < 1.0, -y[:, None], 0.0)
            total += c.T @ x
            n += len(y)
        yield pd_.DataFrame({"slot": np_.arange(-1, total.size, dtype="int32"),
                             "total": np_.concatenate([[float(n)], total.ravel()])})
    return run


def _slot_sums(data: DataFrame, per_task) -> dict[int, float]:
    """Run ``per_task`` over Arrow batches and add its (slot, total) rows up by slot."""
    totals = data.mapInPandas(per_task, "slot int, total double").groupBy("slot").agg(
        F.sum("total").alias("total"))
    return {r["slot"]: r["total"] for r in totals.collect()}


def train_paths(rows: DataFrame, x_cols: list[str], settings: list[tuple[float, float]],
                iterations: int, tol: float = 0.001, early_stop: bool = True,
                y_col: str = "y") -> list[SvmPath]:
    """Run one path per (step, reg) for up to ``iterations`` steps.

    ``rows`` holds ``y`` in {-1, 1} and the feature columns, and should be
    cached. Each iteration is one pass over it with the same plan, so nothing is
    compiled per step. A path that converges drops out.
    """
    d = len(x_cols)
    data = rows.select(y_col, *x_cols)

    def gradients(current: np.ndarray, active: list[int]) -> np.ndarray:
        sums = _slot_sums(data, _gradient_sums(current, x_cols, y_col))
        n = sums.get(-1, 0.0)
        total = np.array([sums.get(i, 0.0) for i in range(len(active) * d)])
        return total.reshape(-1, d) / n if n else np.zeros((len(active), d))
    return _descend([SvmPath(float(s), float(r)) for s, r in settings], d, gradients, iterations,
                    tol, early_stop)


def _descend(paths: list[SvmPath], d: int, gradients, iterations: int, tol: float,
             early_stop: bool) -> list[SvmPath]:
    """Advance all paths together; ``gradients(weights, active)`` gives one mean
    subgradient for each path that has not converged."""
    for step, reg in dict.fromkeys((p.step, p.reg) for p in paths):
        if diverges(step, reg):
            log.warning("SVM step %s with reg %s diverges: step*reg > 2, weights grow and "
                        "flip sign every iteration", step, reg)
    weights = [np.zeros(d) for _ in paths]
    active = list(range(len(paths)))
    start = time.perf_counter()
    for t in range(1, iterations + 1):
        if not active:
            break
        found = gradients(np.stack([weights[k] for k in active]), active)
        still = []
        for g, k in zip(found, active):
            p = paths[k]
            eta = p.step / math.sqrt(t)
            w_new = weights[k] * (1.0 - eta * p.reg) - eta * g
            p.history.append(w_new)
            p.seconds.append(time.perf_counter() - start)
            done = (early_stop and t > 1 and
                    np.linalg.norm(w_new - weights[k]) < tol * max(np.linalg.norm(w_new), 1.0))
            weights[k] = w_new
            if done:
                p.stopped_at = t
            else:
                still.append(k)
        active = still
    return paths


@dataclass
class Scale:
    """How one fold's models see a row: (x - mean) / deviation, and 0 where the
    deviation is 0 or undefined. A missing value takes the mean."""

    means: list[float]
    stddevs: list[float | None]

    def arrays(self) -> tuple[np.ndarray, np.ndarray]:
        return (np.array(self.means, dtype=float),
                np.array([1.0 / s if s else 0.0 for s in self.stddevs], dtype=float))


def _scaled(x: np.ndarray, mean: np.ndarray, factor: np.ndarray) -> np.ndarray:
    out = (x - mean) * factor
    out[np.isnan(out)] = 0.0
    return out


# Task functions call this helper; ship it by value so executors need only NumPy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def train_folds(rows: DataFrame, x_cols: list[str], fold_col: str, scales: list[Scale],
                settings: list[tuple[float, float]], iterations: int, tol: float = 0.001,
                y_col: str = "y") -> list[list[SvmPath]]:
    """One path per fold and (step, reg), trained on the rows outside the fold.

    ``rows`` holds unscaled features (null where a value is missing), ``y`` in
    {-1, 1} and the fold, a number below ``len(scales)``; it should be cached.
    Every iteration is one pass over it for all folds and settings together.
    """
    d, n_folds = len(x_cols), len(scales)
    paths = [SvmPath(float(s), float(r)) for _ in scales for s, r in settings]
    fold_of = np.repeat(np.arange(n_folds), len(settings))
    shapes = [s.arrays() for s in scales]
    data = rows.select(y_col, fold_col, *x_cols)

    def gradients(current: np.ndarray, active: list[int]) -> np.ndarray:
        mine = fold_of[active]

        def run(batches):
            total = np.zeros(current.shape)
            n = np.zeros(n_folds)
            for pdf in batches:
                x, y = pdf[x_cols].to_numpy(dtype=float), pdf[y_col].to_numpy(dtype=float)
                fold = pdf[fold_col].to_numpy()
                for f, (mean, factor) in enumerate(shapes):
                    use, own = fold != f, mine == f
                    z, label = _scaled(x[use], mean, factor), y[use]
                    n[f] += len(label)
                    c = np.where(label[:, None] * (z @ current[own].T) < 1.0, -label[:, None], 0.0)
                    total[own] += c.T @ z
            yield pd.DataFrame({"slot": np.arange(-n_folds, total.size, dtype="int32"),
                                "total": np.concatenate([n, total.ravel()])})
        sums = _slot_sums(data, run)
        n = np.array([sums.get(f - n_folds, 0.0) for f in range(n_folds)])
        total = np.array([sums.get(i, 0.0) for i in range(current.size)]).reshape(current.shape)
        return total / np.maximum(n[mine], 1.0)[:, None]
    _descend(paths, d, gradients, iterations, tol, early_stop=True)
    return [paths[f * len(settings):(f + 1) * len(settings)] for f in range(n_folds)]


def fold_aucs(rows: DataFrame, x_cols: list[str], fold_col: str, scales: list[Scale],
              weights: list[list[np.ndarray]], y_col: str = "y") -> list[list[float | None]]:
    """(TPR + TNR) / 2 of each fold's weight vectors on the rows of that fold, in one pass."""
    shapes = [s.arrays() for s in scales]
    stacked = [np.stack(w) for w in weights]
    k = len(weights[0])

    def run(batches):
        hits = np.zeros((len(shapes), 2, k + 1))  # by fold and label: correct ones by model, rows
        for pdf in batches:
            x, y = pdf[x_cols].to_numpy(dtype=float), pdf[y_col].to_numpy(dtype=float)
            fold = pdf[fold_col].to_numpy()
            for f, (mean, factor) in enumerate(shapes):
                for label in (0, 1):
                    use = (fold == f) & ((y > 0) == bool(label))
                    right = ((_scaled(x[use], mean, factor) @ stacked[f].T) > 0) == bool(label)
                    hits[f, label, :k] += right.sum(axis=0)
                    hits[f, label, k] += use.sum()
        yield pd.DataFrame({"slot": np.arange(hits.size, dtype="int32"), "total": hits.ravel()})
    sums = _slot_sums(rows.select(y_col, fold_col, *x_cols), run)
    hits = np.array([sums.get(i, 0.0) for i in range(len(shapes) * 2 * (k + 1))])
    hits = hits.reshape(len(shapes), 2, k + 1)
    return [[float((h[0, i] / h[0, k] + h[1, i] / h[1, k]) / 2) if h[0, k] and h[1, k] else None
             for i in range(k)] for h in hits]


def _hit_counts(weights: np.ndarray, x_cols: list[str], y_col: str):
    """Per-task counts of positives, negatives and, per weight vector, true
    positives and true negatives of the predictions (margin > 0)."""
    w = np.array(weights, dtype=float)

    def run(batches):
        import numpy as np_
        import pandas as pd_
        pos = neg = 0
        tp = np_.zeros(len(w))
        tn = np_.zeros(len(w))
        for pdf in batches:
            x = pdf[x_cols].to_numpy(dtype=float)
            y = pdf[y_col].to_numpy(dtype=float)
            hit = (x @ w.T) > 0
            is_pos = y > 0
            pos += int(is_pos.sum())
            neg += int((~is_pos).sum())
            tp += (hit & is_pos[:, None]).sum(axis=0)
            tn += (~hit & ~is_pos[:, None]).sum(axis=0)
        yield pd_.DataFrame({"slot": np_.arange(-2, 2 * len(w), dtype="int32"),
                             "total": np_.concatenate([[pos, neg], tp, tn]).astype(float)})
    return run


def hard_aucs(rows: DataFrame, weights: list[np.ndarray], x_cols: list[str],
              y_col: str = "y") -> list[float | None]:
    """(TPR + TNR) / 2 of the 0/1 predictions of each weight vector, in one pass."""
    k = len(weights)
    sums = _slot_sums(rows.select(y_col, *x_cols), _hit_counts(np.stack(weights), x_cols, y_col))
    pos, neg = sums.get(-2, 0.0), sums.get(-1, 0.0)
    if not pos or not neg:
        return [None] * k
    return [(sums[i] / pos + sums[k + i] / neg) / 2 for i in range(k)]


def train(rows: DataFrame, x_cols: list[str], iterations: int = 3, step: float = 50.0,
          reg: float = 1.0, tol: float = 0.001, y_col: str = "y") -> tuple[np.ndarray, int]:
    """Weights of one run and the number of iterations it performed."""
    path = train_paths(rows, x_cols, [(step, reg)], iterations, tol, y_col=y_col)[0]
    return path.weights_at(iterations)


def predict_expr(weights, x_cols: list[str]) -> tuple[Column, Column]:
    """(margin, prediction): prediction is 1 when the margin is above 0, else 0."""
    m = margin_expr(weights, x_cols)
    return m, F.when(m > 0, F.lit(1)).otherwise(F.lit(0))
