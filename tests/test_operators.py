"""Operators against brute-force versions on rows built here."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators import metrics, mlp, ordered, svm


def brute_auc(rows):
    pos = [m for m, y in rows if y == 1]
    neg = [m for m, y in rows if y == 0]
    if not pos or not neg:
        return None
    s = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return s / (len(pos) * len(neg))


def test_auc_examples(spark):
    # Positive margins 2, 0.5, -0.2 and negative margins 0.3, -1, -2.
    rows = [(2.0, 1), (0.5, 1), (-0.2, 1), (0.3, 0), (-1.0, 0), (-2.0, 0)]
    df = spark.createDataFrame(rows, "margin double, label int").withColumn(
        "prediction", F.when(F.col("margin") > 0, 1).otherwise(0))
    assert metrics.margin_auc(df, []).first()["auc_margin"] == pytest.approx(8 / 9)
    assert metrics.hard_auc(df, []).first()["auc_hard"] == pytest.approx(2 / 3)


def test_auc_single_class_is_null(spark):
    df = spark.createDataFrame([(1.0, 1, 1), (2.0, 1, 1)], "margin double, label int, prediction int")
    assert metrics.margin_auc(df, []).first()["auc_margin"] is None
    assert metrics.hard_auc(df, []).first()["auc_hard"] is None


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 7])
def test_margin_auc_matches_brute_force_with_ties(spark, monkeypatch, rows_per_bucket):
    monkeypatch.setattr(ordered, "ROWS_PER_BUCKET", rows_per_bucket)
    monkeypatch.setattr(metrics, "sums_before",
                        lambda d, g, o, c: ordered.sums_before(d, g, o, c, rows_per_bucket))
    rng = random.Random(3)
    data = []
    for g in ("a", "b"):
        for _ in range(150):
            data.append((g, float(rng.randint(-20, 20)), rng.randint(0, 1)))
    df = spark.createDataFrame(data, "g string, margin double, label int")
    got = {r["g"]: r["auc_margin"] for r in metrics.margin_auc(df, ["g"]).collect()}
    for g in ("a", "b"):
        want = brute_auc([(m, y) for gg, m, y in data if gg == g])
        assert got[g] == pytest.approx(want, abs=1e-12)


def test_approx_auc_within_its_error(spark):
    rng = np.random.default_rng(0)
    y = rng.integers(0, 2, 3000)
    m = rng.normal(size=3000) + y
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(m, y)],
                               "margin double, label int")
    exact = brute_auc(list(zip(m.tolist(), y.tolist())))
    row = metrics.approx_margin_auc(df, []).first()
    assert abs(row["auc_margin_approx"] - exact) <= max(row["max_error"], 1e-12)
    assert abs(row["auc_margin_approx"] - exact) < 0.005


def test_sums_before_across_buckets(spark):
    keys = list(range(0, 500, 3))
    df = spark.createDataFrame([(k, 1) for k in keys], "k long, one int")
    out = {r["k"]: r["one_before"] for r in
           ordered.sums_before(df, [], "k", ["one"], rows_per_bucket=10).collect()}
    assert out == {k: i for i, k in enumerate(keys)}


def numpy_svm(x, label, iterations, step, reg, tol=0.001, early=True):
    y = 2 * label - 1
    w = np.zeros(x.shape[1])
    ran = 0
    for t in range(1, iterations + 1):
        c = np.where(y * (x @ w) < 1, -y, 0.0)
        g = (c[:, None] * x).mean(axis=0)
        eta = step / math.sqrt(t)
        new = w * (1 - eta * reg) - eta * g
        ran = t
        stop = early and t > 1 and np.linalg.norm(new - w) < tol * max(np.linalg.norm(new), 1)
        w = new
        if stop:
            break
    return w, ran


def svm_rows(spark, n=400, d=4, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d))
    label = (x @ rng.normal(size=d) + 0.3 * rng.normal(size=n) > 0).astype(float)
    df = spark.createDataFrame([(float(2 * lab - 1), *map(float, row)) for row, lab in zip(x, label)],
                               "y double, " + ", ".join(f"x{i} double" for i in range(d)))
    return x, label, df.repartition(5).cache()


@pytest.mark.parametrize("setting", [(3, 50.0, 1.0), (25, 1.0, 0.01), (10, 0.1, 0.1)])
def test_svm_matches_recurrence(spark, setting):
    x, label, df = svm_rows(spark)
    cols = [f"x{i}" for i in range(x.shape[1])]
    w, ran = svm.train(df, cols, *setting)
    want, want_ran = numpy_svm(x, label, *setting)
    assert ran == want_ran
    assert np.allclose(w, want, rtol=1e-9, atol=1e-12)


def test_shared_paths_equal_independent_runs(spark):
    x, label, df = svm_rows(spark, seed=2)
    cols = [f"x{i}" for i in range(x.shape[1])]
    paths = svm.train_paths(df, cols, [(10.0, 0.01), (1.0, 1.0)], 15)
    for p in paths:
        for t in (1, 3, 15):
            w, _ = p.weights_at(t)
            want, _ = numpy_svm(x, label, t, p.step, p.reg)
            assert np.allclose(w, want, rtol=1e-9, atol=1e-12)


def test_zero_margin_predicts_class_zero(spark):
    df = spark.createDataFrame([(0.0,), (1e-300,), (-1.0,)], "x0 double")
    m, p = svm.predict_expr([1.0], ["x0"])
    assert [r[0] for r in df.select(p).collect()] == [0, 1, 0]


def test_mlp_gradient_matches_finite_differences():
    cfg = mlp.MlpConfig(hidden=(5, 4))
    sizes = mlp.layer_sizes(3, cfg.hidden)
    rng = np.random.default_rng(0)
    params = rng.normal(scale=0.5, size=mlp.init_params(3, cfg).size)
    x = rng.normal(size=(7, 3))
    y = rng.integers(0, 2, 7).astype(float)

    def loss(p):
        return mlp.batch_loss(mlp.forward(p, sizes, x), y).mean()
    g = mlp.gradient(params, sizes, x, y)
    for i in rng.choice(params.size, 12, replace=False):
        e = np.zeros_like(params)
        e[i] = 1e-6
        num = (loss(params + e) - loss(params - e)) / 2e-6
        assert g[i] == pytest.approx(num, rel=1e-4, abs=1e-7)


def numpy_adam(x, y, cfg, n_in, order):
    sizes = mlp.layer_sizes(n_in, cfg.hidden)
    p = mlp.init_params(n_in, cfg)
    m = np.zeros_like(p)
    v = np.zeros_like(p)
    t = 0
    for i in range(0, len(order), cfg.batch_size):
        idx = order[i:i + cfg.batch_size]
        g = mlp.gradient(p, sizes, x[idx], y[idx])
        t += 1
        m = cfg.beta1 * m + (1 - cfg.beta1) * g
        v = cfg.beta2 * v + (1 - cfg.beta2) * g * g
        lr = cfg.learning_rate * math.sqrt(1 - cfg.beta2 ** t) / (1 - cfg.beta1 ** t)
        p = p - lr * m / (np.sqrt(v) + cfg.epsilon)
    return p


def mlp_rows(spark, n=600, seed=4):
    rng = np.random.default_rng(seed)
    x = rng.uniform(size=(n, 3))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.5)).astype(float)
    rows = [(i, [float(a) for a in x[i]], float(y[i]), "fit" if i < 0.9 * n else "validation")
            for i in range(n)]
    return x, y, spark.createDataFrame(rows, "urlid long, features array<double>, "
                                             "label double, role string")


def test_one_shard_epoch_equals_sequential_adam(spark):
    x, y, df = mlp_rows(spark)
    cfg = mlp.MlpConfig(hidden=(6, 5), epochs=1, shards=1)
    state = mlp.train(df, 3, cfg)
    order_df = df.filter(F.col("role") == "fit").select(
        "urlid", F.xxhash64(F.lit(cfg.seed), F.lit(1), F.col("urlid")).alias("h"))
    order = [r["urlid"] for r in order_df.orderBy("h").collect()]
    want = numpy_adam(x, y, cfg, 3, np.array(order))
    assert np.allclose(state.params, want, rtol=1e-9, atol=1e-12)


@pytest.mark.parametrize("shards", [1, 4])
def test_mlp_loss_falls(spark, shards):
    _, _, df = mlp_rows(spark, n=1500)
    cfg = mlp.MlpConfig(hidden=(16, 8), epochs=6, shards=shards, learning_rate=0.01)
    state = mlp.train(df, 3, cfg)
    assert [h["epoch"] for h in state.history] == list(range(1, 7))
    assert state.history[-1]["loss"] < state.history[0]["loss"]
    assert all(0 <= h["val_accuracy"] <= 1 and h["val_loss"] > 0 for h in state.history)


def test_default_network_trains_in_several_tasks(spark):
    _, _, df = mlp_rows(spark, n=800)
    sharded = mlp.shard(df, "urlid", mlp.MlpConfig())
    sizes = [r["count"] for r in sharded.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 1 and sum(sizes) == 800


def test_large_tables_train_in_more_shards(spark):
    _, _, df = mlp_rows(spark, n=800)
    sharded = mlp.shard(df, "urlid", mlp.MlpConfig(), rows_per_shard=100)
    assert sharded.rdd.getNumPartitions() == 8 and sharded.count() == 800


def test_an_epoch_sends_the_driver_one_averaged_network(spark):
    shards = pd.DataFrame([(0, part, n, steps, [p, 1.0], [p, 0.0], [0.0, p], 1.0, 2.0, n, 3.0, 1.0, 1)
                           for part, n, steps, p in ((1, 30, 3, 4.0), (0, 10, 1, 8.0), (2, 0, 0, 99.0))],
                          columns=mlp.PASS_COLUMNS)
    (got,) = spark.createDataFrame(shards, mlp.PASS_SCHEMA).groupBy("net").applyInPandas(
        mlp._averaged, mlp.PASS_SCHEMA).collect()
    assert (got["params"], got["m"], got["v"]) == ([5.0, 1.0], [5.0, 0.0], [0.0, 5.0])
    assert (got["n_fit"], got["steps"], got["fit_loss"], got["fit_n"], got["val_n"]) == (40, 2, 3.0, 40, 3)


def test_sums_before_text_order_across_buckets(spark):
    words = sorted({f"w{(i * 7919) % 1000:04d}" for i in range(600)})
    df = spark.createDataFrame([("g", w, 1) for w in words], "g string, w string, one int")
    out = {r["w"]: r["one_before"] for r in
           ordered.sums_before(df, ["g"], "w", ["one"], rows_per_bucket=50).collect()}
    assert out == {w: i for i, w in enumerate(words)}


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 9])
def test_kth_smallest(spark, rows_per_bucket):
    keys = [k * 3 for k in range(100)]
    df = spark.createDataFrame([(k,) for k in keys + keys[:10]], "k long")
    for k in (0, 1, 57, 99):
        assert ordered.kth_smallest(df, "k", k, rows_per_bucket) == keys[k]
    assert ordered.kth_smallest(df, "k", 100, rows_per_bucket) is None


def test_hard_aucs_match_metric(spark):
    x, label, df = svm_rows(spark, seed=9)
    cols = [f"x{i}" for i in range(x.shape[1])]
    ws = [np.array([1.0, -0.5, 0.2, 0.0]), np.array([-1.0, 0.3, 0.0, 2.0])]
    want = []
    for w in ws:
        pred = (x @ w) > 0
        tpr = (pred & (label == 1)).sum() / (label == 1).sum()
        tnr = (~pred & (label == 0)).sum() / (label == 0).sum()
        want.append((tpr + tnr) / 2)
    assert svm.hard_aucs(df, ws, cols) == pytest.approx(want)
