"""Differential checks against Spark's own implementations and pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from tessera.operators import metrics, svm
from tessera.operators.features import OneHotVocabulary


def rows(spark, n=300, d=4, seed=7):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d))
    label = (x @ rng.normal(size=d) + 0.5 * rng.normal(size=n) > 0).astype(float)
    cols = [f"x{i}" for i in range(d)]
    df = spark.createDataFrame([(float(2 * lab - 1), float(lab), *map(float, r))
                                for r, lab in zip(x, label)],
                               "y double, label double, " + ", ".join(f"{c} double" for c in cols))
    return x, label, df.cache(), cols


@pytest.mark.parametrize("setting", [(3, 50.0, 1.0), (10, 1.0, 0.01)])
def test_svm_matches_spark_sgd(spark, setting):
    pytest.importorskip("pyspark.mllib")
    from pyspark.mllib.classification import SVMWithSGD
    from pyspark.mllib.regression import LabeledPoint
    x, label, df, cols = rows(spark)
    iterations, step, reg = setting
    points = spark.sparkContext.parallelize(
        [LabeledPoint(lab, r.tolist()) for r, lab in zip(x, label)], 3)
    ref = SVMWithSGD.train(points, iterations=iterations, step=step, regParam=reg,
                           miniBatchFraction=1.0, regType="l2", intercept=False)
    w, _ = svm.train(df, cols, iterations, step, reg)
    assert np.allclose(w, np.array(ref.weights), rtol=1e-9, atol=1e-9)


def test_margin_auc_matches_spark_evaluator(spark):
    rng = np.random.default_rng(1)
    data = [(float(rng.integers(-5, 6)), float(rng.integers(0, 2))) for _ in range(500)]
    df = spark.createDataFrame(data, "margin double, label double")
    ours = metrics.margin_auc(df, [], label="label", score="margin").first()["auc_margin"]
    ev = BinaryClassificationEvaluator(rawPredictionCol="margin", labelCol="label",
                                       metricName="areaUnderROC", numBins=0)
    assert ours == pytest.approx(ev.evaluate(df), abs=1e-12)


def test_one_hot_matches_pandas_get_dummies(spark):
    values = ["b", "a", None, "c", "a"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, c string")
    ours = OneHotVocabulary.fit(df, "c").transform(df).orderBy("id").toPandas().drop(columns="id")
    ref = pd.get_dummies(pd.DataFrame({"c": values}), columns=["c"]).astype(float)
    assert list(ours.columns) == list(ref.columns)
    assert (ours.to_numpy() == ref.to_numpy()).all()
