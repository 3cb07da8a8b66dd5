"""A small dense network (ReLU hidden layers, sigmoid output) trained on Spark.

Training is data-parallel model averaging: the rows are hash-partitioned
into shards once and cached; every epoch is one Spark pass in which each
shard, visited in a per-epoch hashed order, runs mini-batch Adam in NumPy over
its Arrow batches, starting from the current parameters and Adam moments.
The shard results are averaged, weighted by shard size, before they reach the
driver. One shard is
plain sequential mini-batch Adam; more shards scale out and learn a little
slower per epoch. Partial batches are carried across Arrow batch
boundaries, so every update uses ``batch_size`` rows except the last of a
shard.

The same pass also measures loss and accuracy of the parameters it starts
from, so the history after epoch e is read during pass e + 1, and only one
extra pass is needed at the end.

Several networks can learn from the same passes, so a search over their
parameters reads the rows once per epoch, not once per network.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

EPS_LOSS = 1e-7
# A table with more rows than this per shard is cut into more shards.
ROWS_PER_SHARD = 50_000

# Task functions call the NumPy helpers below; ship them by value so
# executors need only NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class MlpConfig:
    hidden: tuple[int, ...] = (40, 30)
    epochs: int = 15
    batch_size: int = 30
    learning_rate: float = 0.001
    beta1: float = 0.9
    beta2: float = 0.999
    epsilon: float = 1e-7
    init_range: float = 0.05
    # Chance that a hidden unit is switched off in a training step; never while measuring.
    dropout: float = 0.0
    seed: int = 42
    # Parts that train side by side and are averaged after each epoch; large tables get more.
    shards: int = 4


def layer_sizes(n_in: int, hidden: tuple[int, ...]) -> list[tuple[int, int]]:
    dims = [n_in, *hidden, 1]
    return list(zip(dims[:-1], dims[1:]))


def init_params(n_in: int, cfg: MlpConfig) -> np.ndarray:
    """Weights uniform in [-init_range, init_range], biases 0, as one flat vector."""
    rng = np.random.default_rng(cfg.seed)
    parts = []
    for a, b in layer_sizes(n_in, cfg.hidden):
        parts.append(rng.uniform(-cfg.init_range, cfg.init_range, size=(a, b)).ravel())
        parts.append(np.zeros(b))
    return np.concatenate(parts)


def unpack(flat: np.ndarray, sizes: list[tuple[int, int]]):
    out, pos = [], 0
    for a, b in sizes:
        w = flat[pos:pos + a * b].reshape(a, b)
        pos += a * b
        bias = flat[pos:pos + b]
        pos += b
        out.append((w, bias))
    return out


def forward(flat: np.ndarray, sizes, x: np.ndarray) -> np.ndarray:
    """Output probabilities for the rows of ``x``."""
    h = x
    layers = unpack(flat, sizes)
    for i, (w, b) in enumerate(layers):
        z = h @ w + b
        h = np.maximum(z, 0.0) if i < len(layers) - 1 else 1.0 / (1.0 + np.exp(-z))
    return h[:, 0]


def unit_gains(rng: np.random.Generator, sizes, n: int, dropout: float) -> list[np.ndarray]:
    """A factor for every row and hidden unit: 0 if it is switched off, else such
    that the expected output stays the same."""
    return [(rng.random((n, width)) >= dropout) / (1.0 - dropout) for _, width in sizes[:-1]]


def gradient(flat: np.ndarray, sizes, x: np.ndarray, y: np.ndarray,
             gains: list[np.ndarray] | None = None) -> np.ndarray:
    """Gradient of the mean binary cross-entropy over the batch, with the hidden
    units' outputs multiplied by ``gains``."""
    layers = unpack(flat, sizes)
    acts, zs = [x], []
    h = x
    for i, (w, b) in enumerate(layers):
        z = h @ w + b
        zs.append(z)
        h = np.maximum(z, 0.0) if i < len(layers) - 1 else 1.0 / (1.0 + np.exp(-z))
        if gains is not None and i < len(layers) - 1:
            h = h * gains[i]
        acts.append(h)
    delta = (acts[-1][:, 0] - y)[:, None] / len(y)
    grads = []
    for i in range(len(layers) - 1, -1, -1):
        w, _ = layers[i]
        grads.append((acts[i].T @ delta, delta.sum(axis=0)))
        if i > 0:
            delta = (delta @ w.T) * (zs[i - 1] > 0)
            if gains is not None:
                delta = delta * gains[i - 1]
    parts = []
    for gw, gb in reversed(grads):
        parts += [gw.ravel(), gb]
    return np.concatenate(parts)


def batch_loss(p: np.ndarray, y: np.ndarray) -> np.ndarray:
    q = np.clip(p, EPS_LOSS, 1 - EPS_LOSS)
    return -(y * np.log(q) + (1 - y) * np.log(1 - q))


@dataclass
class AdamState:
    params: np.ndarray
    m: np.ndarray
    v: np.ndarray
    steps: int = 0
    history: list[dict] = field(default_factory=list)


class _Learner:
    """One network in one shard during one pass."""

    def __init__(self, state: AdamState, sizes, cfg: MlpConfig, part: int):
        self.start, self.sizes, self.cfg, self.part = state.params, sizes, cfg, part
        self.p, self.m, self.v, self.t = state.params, state.m, state.v, state.steps
        self.sums = {"fit": [0.0, 0.0, 0], "validation": [0.0, 0.0, 0]}
        self.carried: tuple[np.ndarray, np.ndarray] | None = None
        self.n_fit = self.steps = 0

    def measure(self, x: np.ndarray, y: np.ndarray, role: np.ndarray) -> None:
        """Add up loss and hits of the parameters that the pass starts from."""
        prob = forward(self.start, self.sizes, x)
        loss, hit = batch_loss(prob, y), (prob > 0.5).astype(float) == y
        for r, total in self.sums.items():
            sel = role == r
            total[0] += float(loss[sel].sum())
            total[1] += float(hit[sel].sum())
            total[2] += int(sel.sum())

    def learn(self, x: np.ndarray, y: np.ndarray) -> None:
        """Step through all full batches; the remaining rows wait for the next call."""
        self.n_fit += len(y)
        if self.carried is not None:
            x, y = np.concatenate([self.carried[0], x]), np.concatenate([self.carried[1], y])
        size = self.cfg.batch_size
        full = (len(y) // size) * size
        for i in range(0, full, size):
            self.step(x[i:i + size], y[i:i + size])
        self.carried = x[full:], y[full:]

    def step(self, x: np.ndarray, y: np.ndarray) -> None:
        """One Adam update."""
        cfg, gains = self.cfg, None
        if cfg.dropout:
            # Seeded by place, so that a task that runs again repeats its choices.
            rng = np.random.default_rng([cfg.seed, self.part, self.t])
            gains = unit_gains(rng, self.sizes, len(y), cfg.dropout)
        g = gradient(self.p, self.sizes, x, y, gains)
        self.t += 1
        self.steps += 1
        self.m = cfg.beta1 * self.m + (1 - cfg.beta1) * g
        self.v = cfg.beta2 * self.v + (1 - cfg.beta2) * g * g
        rate = cfg.learning_rate * math.sqrt(1 - cfg.beta2 ** self.t) / (1 - cfg.beta1 ** self.t)
        self.p = self.p - rate * self.m / (np.sqrt(self.v) + cfg.epsilon)

    def result(self) -> tuple:
        if self.carried is not None and len(self.carried[1]):
            self.step(*self.carried)
        return (self.n_fit, self.steps, self.p.tolist(), self.m.tolist(), self.v.tolist(),
                *self.sums["fit"], *self.sums["validation"])


PASS_SCHEMA = ("net int, part int, n_fit long, steps long, params array<double>, m array<double>, "
               "v array<double>, fit_loss double, fit_hit double, fit_n long, "
               "val_loss double, val_hit double, val_n long")
PASS_COLUMNS = [c.split()[0] for c in PASS_SCHEMA.split(", ")]


def _epoch_task(states: list[AdamState], sizes: list, cfgs: list[MlpConfig], train: bool):
    """The per-shard function of one pass over the rows, for all networks."""
    def run(batches):
        part = TaskContext.get().partitionId()
        learners = [_Learner(*net, part) for net in zip(states, sizes, cfgs)]
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["features"].to_numpy()).astype(float)
            y, role = pdf["label"].to_numpy(dtype=float), pdf["role"].to_numpy()
            fit = role == "fit"
            for learner in learners:
                learner.measure(x, y, role)
                if train:
                    learner.learn(x[fit], y[fit])
        yield pd.DataFrame([(i, part, *learner.result()) for i, learner in enumerate(learners)], columns=PASS_COLUMNS)
    return run


def shard(rows: DataFrame, key: str, cfg: MlpConfig, rows_per_shard: int = ROWS_PER_SHARD) -> DataFrame:
    """Hash-partition the rows into ``cfg.shards`` parts, or more if these would hold
    over ``rows_per_shard`` rows each.

    The number depends on the table only, so every cluster trains the same network.
    """
    shards = max(cfg.shards, math.ceil(rows.count() / rows_per_shard)) if cfg.shards > 1 else 1
    return rows.repartition(shards, key)


def _averaged(shards: pd.DataFrame) -> pd.DataFrame:
    """One network after an epoch: the shards' results, weighted by their rows."""
    shards = shards.sort_values("part")
    active = shards[shards["n_fit"] > 0]
    total = int(active["n_fit"].sum())
    weights = [int(n) / total for n in active["n_fit"]]
    row = shards.iloc[:1].copy()
    for c in ("params", "m", "v"):
        if total:
            row[c] = [sum(w * np.asarray(a) for w, a in zip(weights, active[c]))]
    row["steps"] = int(round(sum(w * int(n) for w, n in zip(weights, active["steps"]))))
    for c in PASS_COLUMNS[PASS_COLUMNS.index("fit_loss"):]:
        row[c] = sum(shards[c].tolist())
    row["n_fit"] = total
    return row[PASS_COLUMNS]


def _metrics(r) -> dict:
    def mean(total: str, n: str) -> float | None:
        return r[total] / r[n] if r[n] else None
    return {"loss": mean("fit_loss", "fit_n"), "accuracy": mean("fit_hit", "fit_n"),
            "val_loss": mean("val_loss", "val_n"), "val_accuracy": mean("val_hit", "val_n")}


def train(rows: DataFrame, n_in: int, cfg: MlpConfig, key: str = "urlid") -> AdamState:
    """Train on rows with ``features`` (array<double>), ``label`` and ``role``
    ('fit' rows train, 'validation' rows are only measured)."""
    return train_many(rows, n_in, [cfg], key)[0]


def train_many(rows: DataFrame, n_in: int, cfgs: list[MlpConfig], key: str = "urlid") -> list[AdamState]:
    """Train several networks in the same passes, each as ``train`` would.

    They must agree in epochs, seed and shards, which decide the order of the rows.
    """
    first = cfgs[0]
    if any((c.epochs, c.seed, c.shards) != (first.epochs, first.seed, first.shards) for c in cfgs):
        raise ValueError("networks trained together need the same epochs, seed and shards")
    sizes = [layer_sizes(n_in, c.hidden) for c in cfgs]
    starts = [init_params(n_in, c) for c in cfgs]
    states = [AdamState(p, np.zeros_like(p), np.zeros_like(p)) for p in starts]
    sharded = shard(rows, key, first).persist()
    try:
        for epoch in range(1, first.epochs + 2):
            train_now = epoch <= first.epochs
            order = F.xxhash64(F.lit(first.seed), F.lit(epoch), F.col(key))
            # One row per network, as large as the network: a fixed, small amount.
            out = (sharded.sortWithinPartitions(order).select("features", "label", "role")
                   .mapInPandas(_epoch_task(states, sizes, cfgs, train_now), PASS_SCHEMA)
                   .groupBy("net").applyInPandas(_averaged, PASS_SCHEMA).collect())
            for r in out:
                state = states[r["net"]]
                if epoch > 1:
                    state.history.append({"epoch": epoch - 1, **_metrics(r)})
                if train_now and r["n_fit"]:
                    states[r["net"]] = AdamState(*(np.array(r[c]) for c in ("params", "m", "v")),
                                                 state.steps + r["steps"], state.history)
    finally:
        sharded.unpersist()
    return states


def probability_udf(params: np.ndarray, n_in: int, cfg: MlpConfig):
    """A vectorised UDF giving the network output for an array<double> column."""
    sizes = layer_sizes(n_in, cfg.hidden)
    flat = np.array(params, dtype=float)

    @pandas_udf("double")
    def prob(features: pd.Series) -> pd.Series:
        import numpy as np_
        import pandas as pd_
        if len(features) == 0:
            return pd_.Series([], dtype=float)
        x = np_.stack(features.to_numpy()).astype(float)
        return pd_.Series(forward(flat, sizes, x))
    return prob
