"""Tuning the passenger SVM by cross-validation.

A single validation split can favour a trial by luck. Here every tenth of the
passengers but the last serves once for validation while the others train, and
the last tenth stays aside for the test.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.splits import hash_unit
from tessera.operators import svm
from tessera.plans import passenger
from tessera.plans.common import join_path, output_dir, persist, releases_caches, save_report
from tessera.plans.passenger import FEATURES, GRID_TRIALS, X, PassengerRun

N_FOLDS = 9


def merged(parts: list[tuple[int, float | None, float]]) -> tuple[int, float | None, float]:
    """(count, mean, sum of squared deviations) of several sets of values taken together."""
    n = sum(p[0] for p in parts)
    if not n:
        return 0, None, 0.0
    mean = sum(p[0] * p[1] for p in parts if p[0]) / n
    return n, mean, sum(p[2] + p[0] * (p[1] - mean) ** 2 for p in parts if p[0])


def scales_without_each(rows: DataFrame, n_folds: int = N_FOLDS) -> list[svm.Scale]:
    """The scaling fitted on all folds but one, for each fold: one grouped aggregate.

    Counts, means and squared deviations of the folds are merged, so no fold is
    read again. A missing age takes the mean, which adds no deviation.
    """
    stats = {r["fold"]: r for r in rows.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"),
        *[a for x in X for a in (F.count(x).alias(f"n_{x}"), F.avg(x).alias(f"m_{x}"),
                                 F.var_pop(x).alias(f"v_{x}"))]).collect()}
    found = []
    for fold in range(n_folds):
        others = [r for f, r in stats.items() if f != fold]
        n = sum(r["n"] for r in others)
        means, stddevs = [], []
        for name, x in zip(FEATURES, X):
            _, mean, squares = merged([(r[f"n_{x}"], r[f"m_{x}"], r[f"n_{x}"] * (r[f"v_{x}"] or 0.0))
                                       for r in others])
            if mean is None:
                raise ValueError(f"{name} has no values outside fold {fold}; cannot fit its scaling")
            means.append(mean)
            # Sums of equal values leave a rounding error instead of 0.
            spread = math.sqrt(squares / (n - 1)) if n > 1 else 0.0
            stddevs.append(spread if spread > 1e-12 * max(abs(mean), 1.0) else None)
        found.append(svm.Scale(means, stddevs))
    return found


def cross_validate(rows: DataFrame, trials: list[tuple[int, float, float]],
                   n_folds: int = N_FOLDS) -> list[list[float | None]]:
    """(TPR + TNR) / 2 of every (iterations, step, reg) trial on each fold's rows.

    ``rows`` holds ``y``, ``fold`` and the unscaled features; all folds and
    trials are trained in the same passes.
    """
    scales = scales_without_each(rows, n_folds)
    settings = sorted({(float(s), float(r)) for _, s, r in trials})
    folds = svm.train_folds(rows, X, "fold", scales, settings, max(t for t, _, _ in trials))
    weights = [[paths[settings.index((float(s), float(r)))].weights_at(t)[0] for t, s, r in trials]
               for paths in folds]
    by_fold = svm.fold_aucs(rows, X, "fold", scales, weights)
    return [[fold[i] for fold in by_fold] for i in range(len(trials))]


@releases_caches
def passenger_svm_cv_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Choose the SVM's parameters by cross-validation, then refit and test the best ones.

    One row per trial with the mean and deviation of its validation results. The
    report holds the test results of the model trained on all folds.
    """
    examples = passenger.labelled_examples(spark, root) \
        .withColumn("fold", F.floor(10 * hash_unit("passenger_id")).cast("int"))
    examples = persist(examples)
    features = passenger.filled_columns(0.0)
    features[FEATURES.index("age")] = F.col("age").cast("double")
    rows = persist(examples.filter(F.col("fold") < N_FOLDS).select(
        (2 * F.col("label") - 1).alias("y"), "fold", *[c.alias(x) for c, x in zip(features, X)]))
    trials = [(t, s, r) for sweep, t, s, r in GRID_TRIALS if sweep == "grid"]
    table = []
    for no, ((t, s, r), aucs) in enumerate(zip(trials, cross_validate(rows, trials)), start=1):
        n, mean, squares = merged([(1, a, 0.0) for a in aucs if a is not None])
        table.append((no, t, float(s), float(r), n, mean, math.sqrt(squares / (n - 1)) if n > 1 else None))
    best = min(table, key=lambda row: (-round(row[5], 6) if row[5] is not None else math.inf, row[0]))

    split = F.when(F.col("fold") < N_FOLDS, F.lit("train")).otherwise(F.lit("test"))
    run = PassengerRun.of(spark, root, examples.withColumn("split", split))
    weights, _ = svm.train(run.train_rows(), X, *best[1:4])
    test = passenger.evaluate(run, weights, "test")
    save_report(spark, {"best_trial": best[0], "params": best[1:4], "mean_auc_hard": best[5],
                        "test": {k: test[k] for k in ("auc_hard", "auc_margin")}},
                join_path(output_dir(spark, "passenger_svm_cv_job", out), "report"))
    return spark.createDataFrame(
        [(*row, row is best) for row in table],
        "trial_no int, iterations int, step double, reg double, n_folds int, "
        "mean_auc_hard double, sd_auc_hard double, best boolean")
