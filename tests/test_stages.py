"""The learned operators as pipeline stages: same results as the plans, and they save."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from tessera.operators import stages
from tessera.plans import passenger

FEATURES = passenger.FEATURES


def encoded(spark, sf):
    ex = passenger.labelled_examples(spark, sf)
    return ex.select("passenger_id", "split", "label",
                     *[c.alias(n) for c, n in zip(passenger.filled_columns(0.0), FEATURES)],
                     F.col("age").cast("double").alias("raw_age")) \
        .withColumn("age", F.col("raw_age")).drop("raw_age")


def test_svm_pipeline_equals_passenger_plan(spark, sf):
    df = encoded(spark, sf)
    train = df.filter(F.col("split") == "train")
    pipe = Pipeline(stages=[stages.MeanImputerStage(inputCols=["age"]),
                            stages.StandardScalerStage(inputCols=FEATURES),
                            stages.FeatureArray(inputCols=FEATURES, outputCol="features"),
                            stages.LinearSvm(maxIter=3, stepSize=50.0, regParam=1.0)])
    model = pipe.fit(train)
    got = {r["passenger_id"]: r["margin"] for r in model.transform(df).collect()}
    want = {r["passenger_id"]: r["margin"] for r in passenger.svm_predict(spark, sf).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-9)
    path = tempfile.mkdtemp(prefix="tessera-pipe-") + "/model"
    model.save(path)
    again = PipelineModel.load(path)
    row = again.transform(df).orderBy("passenger_id").first()
    assert row["margin"] == pytest.approx(got[row["passenger_id"]], rel=1e-12)


def test_minmax_and_indicator_stages(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, None)], "x double, c string")
    model = Pipeline(stages=[stages.MinMaxScalerStage(inputCols=["x"]),
                             stages.CategoryIndicators(inputCol="c")]).fit(df)
    rows = model.transform(df).orderBy("x").collect()
    assert [r["x"] for r in rows] == [0.0, 0.5, 1.0]
    assert [(r["c_a"], r["c_b"]) for r in rows] == [(0.0, 1.0), (1.0, 0.0), (0.0, 0.0)]
    assert np.isfinite(model.stages[0].getOrDefault("mins")[0])
