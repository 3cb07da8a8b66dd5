"""Learned transforms, holdouts and trial ranking on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.functions import columns
from tessera.operators.features import MeanImputer, MinMaxScaler, OneHotVocabulary, StandardScaler
from tessera.plans import digit, page, passenger


def test_standard_scaler(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    m = StandardScaler.fit(df, ["a", "b"])
    rows = m.transform(df).orderBy("a").collect()
    assert [r["a"] for r in rows] == pytest.approx([-1.0, 0.0, 1.0])
    assert [r["b"] for r in rows] == [0.0, 0.0, 0.0]


def test_minmax_scaler_constant_column_is_zero_and_no_clipping(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    m = MinMaxScaler.fit(df, ["a", "b"])
    rows = m.transform(df).orderBy("a").collect()
    assert [r["a"] for r in rows] == [0.0, 0.5, 1.0] and [r["b"] for r in rows] == [0.0] * 3
    new = spark.createDataFrame([(5.0, None)], "a double, b double")
    r = m.transform(new).first()
    assert r["a"] == 2.0 and r["b"] is None


def test_mean_imputer_integer_ages_and_all_null(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "age int")
    out = [r[0] for r in MeanImputer.fit(df, ["age"]).transform(df).collect()]
    assert out == [1.0, 2.0, 1.5]
    with pytest.raises(ValueError):
        MeanImputer.fit(spark.createDataFrame([(None,)], "age int"), ["age"])


def test_one_hot_vocabulary(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None)], "id int, c string")
    m = OneHotVocabulary.fit(df, "c")
    out = m.transform(df).orderBy("id").collect()
    assert m.names == ["c_a", "c_b"]
    assert [(r["c_a"], r["c_b"]) for r in out] == [(0.0, 1.0), (1.0, 0.0), (0.0, 0.0)]


def test_label_first_and_positions(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, 5)], "a int, b int, c int, d int, y int")
    assert columns.label_first(df).columns == ["y", "d"]
    assert columns.select_positions(df, slice(0, 2), 4).columns == ["a", "b", "y"]


def test_tail_holdout_25_rows(spark):
    df = spark.createDataFrame([(k,) for k in range(100, 125)], "urlid long")
    roles = {r["urlid"]: r["role"] for r in page.tail_holdout(df, "urlid").collect()}
    assert sorted(k for k, v in roles.items() if v == "validation") == [122, 123, 124]
    assert sum(v == "fit" for v in roles.values()) == 22


def test_best_trial_tie_goes_to_earliest():
    trials = [{"trial_no": 0, "sweep": "default", "auc_hard": 0.9},
              {"trial_no": 1, "sweep": "grid", "auc_hard": 0.8000000001},
              {"trial_no": 2, "sweep": "grid", "auc_hard": 0.8},
              {"trial_no": 3, "sweep": "grid", "auc_hard": None}]
    assert passenger.best_trial(trials)["trial_no"] == 1
    dtrials = [{"trial_no": 0, "sweep": "grid", "accuracy": 0.5},
               {"trial_no": 1, "sweep": "grid", "accuracy": 0.5}]
    assert digit.best_trial(dtrials)["trial_no"] == 0


def test_current_versions_pick_latest_submission(spark):
    import datetime
    d = datetime.datetime
    # Made-up resubmissions for the test.
    rows = [(1, d(2026, 5, 2), 30.0), (1, d(2026, 5, 1), 99.0), (2, d(2026, 5, 3), 1.0),
            (2, d(2026, 5, 3), 1.0)]
    df = spark.createDataFrame(rows, "passenger_id long, submitted_at timestamp_ntz, age double")
    out = {r["passenger_id"]: r["age"] for r in passenger.current_versions(df).collect()}
    assert out == {1: 30.0, 2: 1.0}


def test_decode_label_unknown_is_null(spark):
    df = spark.createDataFrame([(0,), (1,), (7,)], "p int")
    out = [r[0] for r in df.select(columns.decode_label(F.col("p"), {0: "died", 1: "survived"}))
           .collect()]
    assert out == ["died", "survived", None]
