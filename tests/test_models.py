"""Retraining, cross-validation, drift, text and forest models against separate or brute-force versions.

All rows and uploads built here are made up for the tests.
"""

from __future__ import annotations

import datetime
import json
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions import columns
from tessera.operators import mlp, svm
from tessera.plans import (digit, page, page_all, page_models, page_text, page_tuning, passenger,
                           passenger_companions, passenger_probability, passenger_refresh, passenger_tuning)
from tessera.sources.tables import read_table


def report(spark, out):
    return json.loads(spark.read.text(os.path.join(out, "report")).first()[0])


# ---------------------------------------------------------------- pages

def test_model_table_layout(spark, sf):
    got = page_models.page_model_table(spark, sf)
    names = read_table(spark, sf, "page_features").columns
    assert got.columns == [names[-1], *names[3:-1]]
    assert {c: t for c, t in got.dtypes if t != "double"} == {"alchemy_category": "string"}
    kept = page.kept_pages(spark, sf)
    assert got.count() == kept.count()
    total = got.agg(F.sum("label"), F.sum("is_news"), F.count("avglinksize")).first()
    assert tuple(total) == tuple(kept.agg(F.sum("label"), F.sum("is_news"), F.count("avglinksize")).first())


@pytest.mark.parametrize("bad", ["", "abc", "1.5d", "NaN", "1,5"])
def test_no_table_is_written_when_text_is_no_number(spark, sf, tmp_path, bad):
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    pages = read_table(spark, sf, "page_features").limit(50)
    first = pages.agg(F.min(F.when(F.col("alchemy_category") != "?", F.col("urlid")))).first()[0]
    complete = {c: F.lit("1") for c in ("alchemy_category_score", "is_news", "news_front_page")}
    complete["is_news"] = F.when(F.col("urlid") == first, F.lit(bad)).otherwise(F.lit("1"))
    pages.withColumns(complete).write.parquet(f"{folder}/page_features.parquet")
    with pytest.raises(ValueError, match="column is_news"):
        page_models.page_model_table(spark, folder, out=out)
    assert not os.path.exists(out)


def test_cast_numeric_keeps_values_and_nulls(spark):
    df = spark.createDataFrame([(" 1.5 ", "a", 2), (None, "b", None), ("-2e3", None, 3)], "x string, y string, z int")
    assert [tuple(r) for r in columns.cast_numeric(df, ["x", "z"]).collect()] == [
        (1.5, "a", 2.0), (None, "b", None), (-2000.0, None, 3.0)]
    assert [r["y"] for r in columns.cast_numeric(df, ["y"], strict=False).collect()] == [None] * 3


def test_words_of_a_page(spark):
    texts = ['{"title": "The CAFÉ", "body": "has 2 x3-letters\\nand caf\\u00e9"}', '{"title": null, "body": "Ω ω"}',
             '{"title": 12, "body": ["no"]}', '["title"]', "no json", None, '{"other": "x"}', '{"title": "only"}']
    got = [r["w"] for r in spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").coalesce(1)
           .orderBy("i").select(page_text.page_words(F.col("t")).alias("w")).collect()]
    assert [w or [] for w in got] == [["the", "café", "has", "2", "x3", "letters", "and", "café"], ["ω", "ω"],
                                      [], [], [], [], [], ["only"]]


@pytest.mark.parametrize("frequent", [10_000, 20])
def test_log_odds_equal_a_plain_count(spark, sf, monkeypatch, tmp_path, frequent):
    monkeypatch.setattr(page_text, "FREQUENT", frequent)
    out = str(tmp_path / "out")
    got = {r["urlid"]: r for r in page_text.page_text_job(spark, sf, out=out).collect()}
    pages, counts, n = {}, (Counter(), Counter()), [0, 0]
    rows = page.pages(spark, sf, ["urlid", "label", "boilerplate"]).withColumn("split", page.two_way_split("urlid"))
    for r in rows.collect():
        parts = json.loads(r["boilerplate"])
        words = re.findall(r"[^\W_]+", " ".join(parts[k] for k in ("title", "body") if isinstance(parts.get(k), str)).lower())
        if r["split"] == "test":
            pages[r["urlid"]] = (r["label"], words)
        else:
            counts[r["label"]].update(words)
            n[r["label"]] += 1
    known = set(counts[0]) | set(counts[1])
    total = [sum(c.values()) + len(known) for c in counts]
    assert got.keys() == pages.keys() and len(pages) > 100
    for key, (label, words) in pages.items():
        words = [w for w in words if w in known]
        want = math.log((n[1] + 1) / (n[0] + 1)) + sum(
            math.log((counts[1][w] + 1) / total[1]) - math.log((counts[0][w] + 1) / total[0]) for w in words)
        r = got[key]
        assert (r["label"], r["n_words"], r["prediction"]) == (label, len(words), int(r["log_odds"] > 0))
        assert r["log_odds"] == pytest.approx(want, abs=1e-8)
    assert report(spark, out)["test_accuracy"] == pytest.approx(np.mean([r["prediction"] == r["label"] for r in got.values()]))


def test_uploaded_pages_are_scored_by_the_saved_model(spark, sf, tmp_path):
    out = str(tmp_path / "out")
    scored = page_models.page_upload_score_job(spark, sf, out=out)
    assert scored.count() == scored.select("file_name", "line_no").distinct().count() > 0
    assert scored.filter("p <= 0 or p >= 1 or prediction != int(p > 0.5)").count() == 0
    told = report(spark, out)
    assert told["pages"] == scored.count() and 0 <= told["accuracy"] <= 1

    model = page_models.PageModel.load(spark, os.path.join(out, "model"))
    known = page.kept_pages(spark, sf)
    assert model.prep == page.PagePrep.fit(known.filter("split = 'train'"))  # uploads changed nothing
    # An unseen category counts like none at all, and a feature that is no number like no page.
    rows = known.limit(20)
    unseen = model.score(rows.withColumn("alchemy_category", F.lit("never seen")), "urlid").collect()
    none = model.score(rows.withColumn("alchemy_category", F.lit(None).cast("string")), "urlid").collect()
    assert sorted(unseen) == sorted(none) and unseen
    assert model.score(rows.withColumn("is_news", F.lit("x")), "urlid").count() == 0


# ---------------------------------------------------------------- passengers

def test_each_fold_equals_a_separate_run(spark, sf):
    """Two folds of the shared training, against fitting and training on the other folds alone."""
    examples = passenger.labelled_examples(spark, sf) \
        .withColumn("fold", F.floor(10 * passenger_tuning.hash_unit("passenger_id")).cast("int")).filter("fold < 9").cache()
    features = passenger.filled_columns(0.0)
    features[passenger.FEATURES.index("age")] = F.col("age")
    rows = examples.select((2 * F.col("label") - 1).alias("y"), "fold",
                           *[c.alias(x) for c, x in zip(features, passenger.X)]).cache()
    trials = [(3, 50.0, 1.0), (15, 10.0, 0.01), (5, 200.0, 1.0)]
    shared = passenger_tuning.cross_validate(rows, trials)
    for fold in (0, 5):
        split = F.when(F.col("fold") == fold, "validation").otherwise("train")
        run = passenger.PassengerRun.of(spark, sf, examples.withColumn("split", split))
        for (t, step, reg), aucs in zip(trials, shared):
            weights, _ = svm.train(run.train_rows(), passenger.X, t, step, reg)
            assert aucs[fold] == pytest.approx(passenger.evaluate(run, weights, "validation")["auc_hard"], abs=1e-9)


def test_best_trial_of_the_cross_validation_is_tested(spark, sf, tmp_path):
    out = str(tmp_path / "out")
    rows = passenger_tuning.passenger_svm_cv_job(spark, sf, out=out).collect()
    assert [r["trial_no"] for r in rows] == list(range(1, 61)) and all(0 <= r["n_folds"] <= 9 for r in rows)
    best = [r for r in rows if r["best"]]
    assert len(best) == 1
    assert best[0]["trial_no"] == min(rows, key=lambda r: (-round(r["mean_auc_hard"], 6), r["trial_no"]))["trial_no"]
    told = report(spark, out)
    assert told["best_trial"] == best[0]["trial_no"] and 0 <= told["test"]["auc_hard"] <= 1


def test_merge_rule_on_ties(spark):
    """The latest upload wins, then the greatest file name, then the greatest line number."""
    day = datetime.datetime(2026, 5, 1)
    stored = spark.createDataFrame([(1, 0, "old"), (2, 0, "old"), (3, 0, "old"), (4, 0, "old")],
                                   "passenger_id long, survived int, name string")
    lines = [(day, "b", 9, 1, None, "early"), (day.replace(day=2), "a", 1, 1, 1, "late"),
             (day, "a", 9, 2, 1, "a9"), (day, "b", 1, 2, 0, "b1"), (day, "b", 2, 2, None, "b2"),
             (day, "a", 1, 5, 1, "new"), (day, "a", 1, 3, 1, None)]
    lines = spark.createDataFrame(lines, "uploaded_at timestamp_ntz, file_name string, line_no int, passenger_id long, "
                                         "survived int, name string")
    got = sorted(tuple(r) for r in passenger_refresh.merge_uploads(stored, lines).collect())
    assert got == [(1, 1, "late"), (2, None, "b2"), (3, 1, None), (4, 0, "old"), (5, 1, "new")]


def test_retrained_model_is_saved_with_its_preparation(spark, sf, tmp_path):
    out = str(tmp_path / "out")
    rows = {r["model"]: r for r in passenger_refresh.passenger_retrain_job(spark, sf, out=out).collect()}
    better = round(rows["retrained"]["val_auc_hard"], 6) > round(rows["current"]["val_auc_hard"], 6)
    assert rows["retrained"]["chosen"] == better and rows["current"]["chosen"] != better
    assert rows["retrained"]["n_train"] > rows["current"]["n_train"]
    merged = spark.read.parquet(os.path.join(out, "passengers"))
    assert merged.count() == merged.select("passenger_id").distinct().count()
    held_out = passenger_refresh._examples(merged).filter("split = 'test'")
    model = passenger_refresh.PassengerModel.load(spark, os.path.join(out, "model"))
    again = passenger.auc_table(model.scored(held_out, "split", "label")).first()
    chosen = rows["retrained" if better else "current"]
    assert (again["auc_hard"], again["auc_margin"]) == (chosen["test_auc_hard"], chosen["test_auc_margin"])


def test_distribution_distance_equals_brute_force(spark):
    rng = random.Random(8)
    rows = [(g, float(rng.randint(0, 12 + 5 * new)), bool(new)) for g in (0, 1) for new in (0, 1) for _ in range(90)]
    rows += [(2, 1.0, True)]
    got = {r["g"]: r["distance"] for r in passenger_refresh.distribution_distance(
        spark.createDataFrame(rows, "g int, v double, new boolean"), "g").collect()}
    for g in (0, 1):
        old, new = ([v for h, v, n in rows if h == g and n == side] for side in (False, True))
        want = max(abs(sum(x <= v for x in old) / len(old) - sum(x <= v for x in new) / len(new)) for v in range(20))
        assert got[g] == pytest.approx(want, abs=1e-12)
    assert got[2] is None


def test_drift_of_flags_is_the_difference_of_their_means(spark, sf):
    rows = {r["feature"]: r for r in passenger_refresh.passenger_drift_report(spark, sf).collect()}
    assert sorted(r["position"] for r in rows.values()) == list(range(9))
    for name in ("is_male", "emb_c", "emb_q", "emb_other"):
        assert rows[name]["distance"] == pytest.approx(abs(rows[name]["mean_train"] - rows[name]["mean_new"]), abs=1e-12)
    assert all((r["missing_train"] > 0) == (name in ("age", "fare")) for name, r in rows.items())


# ---------------------------------------------------------------- digits

def test_forest_beats_the_single_tree(spark, data_dir, tmp_path):
    out = str(tmp_path / "out")
    root = os.path.join(data_dir, "sf0.1")
    scored = digit.digit_forest_job(spark, root, out=out)
    told = report(spark, out)
    assert told["counts"]["test"] >= 200 and told["test_accuracy"]["forest"] > told["test_accuracy"]["tree"]
    assert scored.filter("support < 0.1 or support > 1 or prediction not between 0 and 9").count() == 0
    assert scored.count() == scored.select("image_id").distinct().count() > 0
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() > 0


# ---------------------------------------------------------------- network tuning

def test_networks_trained_together_equal_separate_ones(spark, sf):
    run = page.PageRun.prepare(spark, sf)
    rows, width = page.network_rows(run), len(run.prep.names)
    cfgs = [mlp.MlpConfig(epochs=3), mlp.MlpConfig(hidden=(8, 5), epochs=3, dropout=0.3, learning_rate=0.01),
            mlp.MlpConfig(hidden=(8, 5), epochs=3, learning_rate=0.01)]
    together = mlp.train_many(rows, width, cfgs)
    for cfg, state in zip(cfgs, together):
        alone = mlp.train(rows, width, cfg)
        np.testing.assert_allclose(state.params, alone.params, rtol=1e-9, atol=1e-12)
        assert state.history == alone.history
    assert not np.allclose(together[1].params, together[2].params)


def test_dropout_gradient_is_the_slope_of_the_thinned_network():
    rng = np.random.default_rng(3)
    sizes = mlp.layer_sizes(4, (6, 5))
    params = rng.normal(size=sum(a * b + b for a, b in sizes))
    x, y = rng.normal(size=(7, 4)), rng.integers(0, 2, 7).astype(float)
    gains = mlp.unit_gains(rng, sizes, 7, 0.4)
    assert {round(float(v), 9) for g in gains for v in g.ravel()} == {0.0, round(1 / 0.6, 9)}

    def loss(p):
        (w1, b1), (w2, b2), (w3, b3) = mlp.unpack(p, sizes)
        h = np.maximum(x @ w1 + b1, 0) * gains[0]
        h = np.maximum(h @ w2 + b2, 0) * gains[1]
        return mlp.batch_loss(1 / (1 + np.exp(-(h @ w3 + b3)))[:, 0], y).mean()
    steps = np.eye(len(params)) * 1e-6
    slope = np.array([(loss(params + s) - loss(params - s)) / 2e-6 for s in steps])
    np.testing.assert_allclose(mlp.gradient(params, sizes, x, y, gains), slope, atol=1e-6)


def test_the_best_network_is_chosen_and_tested(spark, sf, tmp_path):
    trials = page_tuning.page_mlp_tune_job(spark, sf, out=str(tmp_path)).orderBy("trial_no").collect()
    assert [tuple(t)[:5] for t in trials[:3]] == [(1, 40, 30, 0.0, 0.001), (2, 40, 30, 0.0, 0.01), (3, 40, 30, 0.3, 0.001)]
    assert len(trials) == 12 and len({t["val_loss"] for t in trials}) == 12
    best = max(trials, key=lambda t: (round(t["val_accuracy"], 6), -t["trial_no"]))
    assert [t["trial_no"] for t in trials if t["best"]] == [best["trial_no"]]
    default = page.page_training_history(spark, sf).filter("epoch = 15").first()
    assert (trials[0]["val_loss"], trials[0]["val_accuracy"]) == pytest.approx((default["val_loss"], default["val_accuracy"]))
    told = report(spark, str(tmp_path))
    assert told["best_trial"] == best["trial_no"] and 0 <= told["test_accuracy"] <= 1 and told["test_loss"] > 0


# ---------------------------------------------------------------- probabilities and companions

def rising_fit(points):
    """The least-squares rising fit by its minimax formula, value by value."""
    xs = sorted({x for x, _ in points})
    groups = [[y for x, y in points if x == v] for v in xs]

    def mean(i, j):
        values = [y for g in groups[i:j + 1] for y in g]
        return sum(values) / len(values)
    return {x: max(min(mean(i, j) for j in range(k, len(xs))) for i in range(k + 1)) for k, x in enumerate(xs)}


def test_calibration_is_the_closest_rising_function(spark):
    rng = random.Random(5)
    points = [(float(m), float(rng.random() < (m + 12) / 24)) for m in (rng.randint(-10, 10) for _ in range(120))]
    fitted = rising_fit(points)
    calibration = passenger_probability.Calibration.fit(spark.createDataFrame(points, "margin double, label double").repartition(5))
    xs = sorted(fitted)
    asked = xs + [xs[0] - 3, xs[-1] + 3] + [(a + b) / 2 for a, b in zip(xs, xs[1:])]
    got = {r["margin"]: r["probability"] for r in
           calibration.apply(spark.createDataFrame([(x,) for x in asked], "margin double")).collect()}
    assert [got[x] for x in asked] == pytest.approx([float(np.interp(x, xs, [fitted[v] for v in xs])) for x in asked])


def test_calibration_without_rows_gives_null(spark):
    calibration = passenger_probability.Calibration.fit(spark.createDataFrame([], "margin double, label double"))
    assert calibration.apply(spark.createDataFrame([(1.0,)], "margin double")).first()["probability"] is None


def test_new_passengers_get_probabilities(spark, sf, tmp_path):
    got = passenger_probability.passenger_probability_job(spark, sf, out=str(tmp_path)).orderBy("margin", "probability").collect()
    scored = passenger.passenger_svm_job(spark, sf)
    assert {r["passenger_id"]: r["margin"] for r in got} == pytest.approx({r["passenger_id"]: r["margin"] for r in scored.collect()})
    p = [r["probability"] for r in got]
    assert p == sorted(p) and 0 <= p[0] < p[-1] <= 1
    tenths = report(spark, str(tmp_path))["test"]
    n_test = passenger.passenger_features(spark, sf).filter("split = 'test'").count()
    assert sum(t["rows"] for t in tenths) == n_test and all(0 <= t["share"] <= 1 for t in tenths)


def test_companions_equal_a_count_by_hand(spark, sf, tmp_path):
    got = {r["passenger_id"]: r for r in passenger_companions.passenger_companion_job(spark, sf, out=str(tmp_path)).collect()}
    people = {r["passenger_id"]: r["ticket"] for r in passenger.passengers(spark, sf).collect()}
    assert got.keys() == people.keys()
    train = [i for i, r in got.items() if r["split"] == "train"]
    rate = sum(got[i]["label"] for i in train) / len(train)
    aboard = {}
    for i in train:
        aboard.setdefault(people[i], []).append(i)

    def expected(ticket, own=None):
        others = [got[i]["label"] for i in aboard.get(ticket, []) if i != own]
        return len(others), pytest.approx(sum(others) / len(others) if others else rate)
    for i, r in got.items():
        assert (r["n_companions"], r["companion_survival"]) == expected(people[i], i)
    assert any(r["n_companions"] for r in got.values())
    tickets = {r["passenger_id"]: r["ticket"] for r in passenger.passenger_current_version(spark, sf).collect()}
    new = spark.read.parquet(str(tmp_path / "scored")).collect()
    assert {r["passenger_id"] for r in new} == tickets.keys()
    for r in new:
        assert (r["n_companions"], r["companion_survival"]) == expected(tickets[r["passenger_id"]])
    told = report(spark, str(tmp_path))
    alone = {r["split"]: r["auc_hard"] for r in passenger.svm_auc(spark, sf).collect()}
    assert {s: told["without"][s]["auc_hard"] for s in alone} == pytest.approx(alone)
    assert told["with"] != told["without"]


def test_passengers_without_a_ticket_have_no_companions(spark):
    rows = spark.createDataFrame([(1, None, "train", 1.0), (2, None, "train", 0.0), (3, "A", "train", 1.0), (4, "a", "test", 1.0),
                                  (5, "A", "test", 0.0)], "passenger_id long, ticket string, split string, label double")
    tickets = passenger_companions.tickets_of(rows.filter("split = 'train'"))
    got = passenger_companions.with_companions(rows, tickets, 0.25).orderBy("passenger_id").collect()
    assert [(r["n_companions"], r["companion_survival"]) for r in got] == [(0, 0.25)] * 4 + [(1, 1.0)]


# ---------------------------------------------------------------- nearest images


# ---------------------------------------------------------------- all pages

def test_word_evidence_leaves_out_the_own_fold(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, "test" if i % 6 == 0 else "train", i % 2, i % page_all.N_FOLDS, rng.choices("abcdefg", k=rng.randint(0, 9)))
            for i in range(60)]
    schema = "urlid long, split string, label int, fold int, words array<string>"
    got = {r["urlid"]: r["log_odds"] for r in
           page_all.word_evidence(spark, spark.createDataFrame(rows, schema), str(tmp_path / "words")).collect()}
    for urlid, split, _, fold, words in rows:
        others = [r for r in rows if r[1] == "train" and (split == "test" or r[3] != fold)]
        counts = [Counter(w for r in others if r[2] == y for w in r[4]) for y in (0, 1)]
        vocabulary = set(counts[0]) | set(counts[1])
        n = [sum(r[2] == y for r in others) for y in (0, 1)]
        expected = math.log((n[1] + 1) / (n[0] + 1)) + sum(
            math.log((counts[1][w] + 1) / (counts[1].total() + len(vocabulary)))
            - math.log((counts[0][w] + 1) / (counts[0].total() + len(vocabulary))) for w in words if w in vocabulary)
        assert got[urlid] == pytest.approx(expected)


def test_word_evidence_reads_the_words_of_all_pages_once(spark, tmp_path):
    pages = spark.createDataFrame([(i, "train" if i % 4 else "test", i % 2, i % page_all.N_FOLDS, ["a", "b"]) for i in range(20)],
                                  "urlid long, split string, label int, fold int, words array<string>")
    plan = page_all.word_evidence(spark, pages, str(tmp_path / "words"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 1


def test_every_test_page_gets_a_useful_prediction(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.1")
    got = page_all.page_all_pages_job(spark, root, out=str(tmp_path)).collect()
    text = {r["urlid"]: r for r in page_text.page_text_job(spark, root).collect()}
    assert {r["urlid"]: r["log_odds"] for r in got} == pytest.approx({i: r["log_odds"] for i, r in text.items()})
    assert all(0 <= r["p"] <= 1 and r["prediction"] == (r["p"] > 0.5) for r in got)
    positive = sum(r["label"] for r in got) / len(got)
    told = report(spark, str(tmp_path))
    assert len(got) >= 1000 and told["test"]["accuracy"] > max(positive, 1 - positive)
    assert 0 < told["test_incomplete"]["pages"] < told["test"]["pages"] == len(got)
