"""Tuning the page network: layer sizes, dropout and learning rate."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import mlp
from tessera.plans import page
from tessera.plans.common import join_path, output_dir, releases_caches, save_report

LAYERS = ((40, 30), (80, 60), (160, 120))
DROPOUTS = (0.0, 0.3)
RATES = (0.001, 0.01)


@releases_caches
def page_mlp_tune_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Try 12 page networks on the validation rows, and test the best one.

    All of them learn in the same passes over the pages. The most accurate
    trial wins, and a tie goes to the earliest. The report holds its test
    loss and accuracy.
    """
    run = page.PageRun.prepare(spark, root)
    cfgs = [mlp.MlpConfig(hidden=hidden, dropout=dropout, learning_rate=rate)
            for hidden, dropout, rate in product(LAYERS, DROPOUTS, RATES)]
    states = mlp.train_many(page.network_rows(run), len(run.prep.names), cfgs)
    table = [(no, *cfg.hidden, cfg.dropout, cfg.learning_rate,
              state.history[-1]["val_loss"], state.history[-1]["val_accuracy"])
             for no, (cfg, state) in enumerate(zip(cfgs, states), start=1)]
    best = min(table, key=lambda r: (-round(r[6], 6) if r[6] is not None else math.inf, r[0]))
    test = page.test_metrics(run, states[best[0] - 1], cfgs[best[0] - 1])
    save_report(spark, {"best_trial": best[0], "test_loss": test["loss"], "test_accuracy": test["acc"]},
                join_path(output_dir(spark, "page_mlp_tune_job", out), "report"))
    return spark.createDataFrame(
        [(*row, row is best) for row in table],
        "trial_no int, units_1 int, units_2 int, dropout double, rate double, val_loss double, "
        "val_accuracy double, best boolean")
