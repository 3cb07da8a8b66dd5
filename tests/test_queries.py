"""Queries over the test tables: against DuckDB SQL stating the expected result, or by their laws."""

from __future__ import annotations

import json
import math
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.plans import digit, page, passenger, profile, uploads

TABLES = ["passengers", "passengers_new", "digits", "digits_new", "page_features",
          "upload_lines", "class_names"]

EXPECTED_SQL = [
    (passenger.passenger_features, passenger.PASSENGER_FEATURES_SQL),
    (passenger.passenger_fit_state, passenger.PASSENGER_FIT_STATE_SQL),
    (passenger.passenger_standardized, passenger.PASSENGER_STANDARDIZED_SQL),
    (passenger.passenger_encodings, passenger.PASSENGER_ENCODINGS_SQL),
    (passenger.passenger_title_rates, passenger.PASSENGER_TITLE_RATES_SQL),
    (passenger.passenger_preview, passenger.PASSENGER_PREVIEW_SQL),
    (passenger.passenger_column_profile, passenger.PASSENGER_COLUMN_PROFILE_SQL),
    (passenger.passenger_current_version, passenger.PASSENGER_CURRENT_VERSION_SQL),
    (passenger.svm_train, passenger.SVM_TRAIN_SQL),
    (passenger.svm_auc, passenger.SVM_AUC_SQL),
    (passenger.svm_roc_points, passenger.SVM_ROC_POINTS_SQL),
    (digit.digit_examples, digit.DIGIT_EXAMPLES_SQL),
    (digit.digit_pixel_issues, digit.DIGIT_PIXEL_ISSUES_SQL),
    (digit.reshape_images, digit.RESHAPE_IMAGES_SQL),
    (digit.decode_digit_labels, digit.DECODE_DIGIT_LABELS_SQL),
    (page.page_sentinel_filter, page.PAGE_SENTINEL_FILTER_SQL),
    (page.page_category_indicators, page.PAGE_CATEGORY_INDICATORS_SQL),
    (page.page_prep_job, page.PAGE_PREP_JOB_SQL),
    (page.page_minmax_stats, page.PAGE_MINMAX_STATS_SQL),
    (page.page_tail_holdout, page.PAGE_TAIL_HOLDOUT_SQL),
    (page.page_baseline_metrics, page.PAGE_BASELINE_METRICS_SQL),
    (page.page_missing_profile, page.PAGE_MISSING_PROFILE_SQL),
    (page.host_profile, page.HOST_PROFILE_SQL),
    (page.page_host_skew_split, page.PAGE_HOST_SKEW_SPLIT_SQL),
    (page.category_label_rates, page.CATEGORY_LABEL_RATES_SQL),
    (profile.table_shapes, profile.TABLE_SHAPES_SQL),
    (profile.duplicate_report, profile.DUPLICATE_REPORT_SQL),
    (profile.split_counts, profile.SPLIT_COUNTS_SQL),
    (profile.label_balance, profile.LABEL_BALANCE_SQL),
    (profile.category_index, profile.CATEGORY_INDEX_SQL),
]


def views(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
    return con


@pytest.fixture(scope="module")
def duck(sf):
    return views(sf)


def same(a, b, tol=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(same(x, y, tol) for x, y in zip(a, b))
    return a == b


def key(row):
    return repr([round(v, 4) if isinstance(v, float) else v for v in row])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", EXPECTED_SQL, ids=[q.__name__ for q, _ in EXPECTED_SQL])
def test_query_matches_duckdb_sql(spark, data_dir, folder, query, sql):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    got = sorted((tuple(r) for r in query(spark, root).collect()), key=key)
    want = sorted((tuple(r) for r in views(root).sql(sql).fetchall()), key=key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert same(list(g), list(w)), (g, w)


def test_standardized_train_columns_have_mean_0_and_deviation_1(spark, sf):
    df = passenger.passenger_standardized(spark, sf).filter(F.col("split") == "train")
    stats = df.select(F.posexplode("features").alias("i", "x")).groupBy("i").agg(
        F.avg("x").alias("m"), F.stddev_samp("x").alias("s")).collect()
    for r in stats:
        assert abs(r["m"]) < 1e-9 and (abs(r["s"] - 1) < 1e-9 or r["s"] == 0)


def test_fit_state_ignores_test_rows(spark, sf, tmp_path):
    base = passenger.passenger_fit_state(spark, sf).collect()
    full = spark.read.parquet(os.path.join(sf, "passengers.parquet"))
    ex = passenger.labelled_examples(spark, sf).filter(F.col("split") != "train") \
        .select("passenger_id")
    changed = full.join(ex, "passenger_id", "left_anti").unionByName(
        full.join(ex, "passenger_id").withColumn("age", F.lit(999.0)))
    changed.write.parquet(str(tmp_path / "passengers.parquet"))
    for t in ("class_names",):
        spark.read.parquet(os.path.join(sf, f"{t}.parquet")).write.parquet(
            str(tmp_path / f"{t}.parquet"))
    again = passenger.passenger_fit_state(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in base] == [tuple(r) for r in again]


def test_svm_trace_flips_sign_when_diverging(spark, sf):
    rows = passenger.svm_iteration_trace(spark, sf).orderBy("t").collect()
    assert [r["t"] for r in rows] == list(range(1, 26)) and all(r["diverging"] for r in rows)
    assert rows[-1]["norm"] > rows[0]["norm"]


def test_approx_margin_auc_close_to_exact(spark, sf):
    exact = {r["split"]: r["auc_margin"] for r in passenger.svm_auc(spark, sf).collect()}
    for r in passenger.approx_margin_auc(spark, sf).collect():
        assert abs(r["auc_margin_approx"] - exact[r["split"]]) <= 0.005


def test_grid_job_marks_one_best_and_shares_paths(spark, sf):
    rows = passenger.passenger_svm_grid_job(spark, sf).orderBy("trial_no").collect()
    assert len(rows) == 61 and sum(r["best"] for r in rows) == 1
    assert (rows[1]["iterations"], rows[1]["step"], rows[1]["reg"]) == (1, 10.0, 0.01)
    best = [r for r in rows if r["best"]][0]
    top = max(round(r["auc_hard"], 6) for r in rows[1:] if r["auc_hard"] is not None)
    assert round(best["auc_hard"], 6) == top
    single = passenger.svm_trial(spark, sf, 15, 50.0, 0.1).first()
    shared = [r for r in rows if (r["iterations"], r["step"], r["reg"]) == (15, 50.0, 0.1)][0]
    assert single["auc_hard"] == pytest.approx(shared["auc_hard"])
    assert single["auc_margin"] == pytest.approx(shared["auc_margin"])


def test_passenger_job_scores_current_versions(spark, sf):
    scored = passenger.passenger_svm_job(spark, sf)
    current = passenger.passenger_current_version(spark, sf)
    assert scored.count() == current.count()
    bad = scored.filter((F.col("prediction") == 1) != (F.col("margin") > 0)).count()
    assert bad == 0
    assert {r[0] for r in scored.select("description").distinct().collect()} <= {"died",
                                                                                 "survived"}


def test_quantiles_are_ordered(spark, sf):
    for r in passenger.passenger_quantiles(spark, sf).collect():
        assert r["q25"] <= r["q50"] <= r["q75"]


def test_tree_laws(spark, sf):
    r = digit.tree_train(spark, sf).first()
    assert r["depth"] <= 5 and r["num_nodes"] == 2 * r["num_leaves"] - 1
    shares = digit.digit_examples(spark, sf).filter(F.col("split") == "train") \
        .groupBy("label").count().collect()
    n = sum(s["count"] for s in shares)
    assert r["train_rows"] == n and r["train_accuracy"] > max(s["count"] for s in shares) / n


def test_tree_parameters_take_effect(spark, sf):
    small = digit.tree_train(spark, sf, "gini", 2, 3).first()
    deep = digit.tree_train(spark, sf, "entropy", 8, 32).first()
    assert small["depth"] <= 2 and deep["num_nodes"] > small["num_nodes"]


def test_class_accuracy_laws(spark, sf):
    rows = digit.digit_class_accuracy(spark, sf).collect()
    n_test = digit.digit_examples(spark, sf).filter(F.col("split") == "test").count()
    assert [r["label"] for r in sorted(rows, key=lambda r: r["label"])] == list(range(10))
    assert sum(r["rows"] for r in rows) == n_test == sum(r["predicted"] for r in rows)
    assert all(r["correct"] <= min(r["rows"], r["predicted"]) for r in rows)


def test_pixel_bin_edges_have_the_rank_they_name(spark, sf):
    train = digit.digit_examples(spark, sf).filter("split = 'train'").select("features").collect()
    values = np.sort(np.array([r["features"] for r in train]), axis=0)
    rows = digit.pixel_bin_edges(spark, sf).collect()
    assert len(rows) == 784 * 4
    for r in rows:
        column = values[:, r["pixel"]]
        # Rows below the cut, and rows up to it, lie on either side of the rank.
        below, up_to = np.searchsorted(column, r["cut"], "left"), np.searchsorted(column, r["cut"], "right")
        assert below < r["q"] * len(column) + 1e-6 and up_to >= r["q"] * len(column) - 1e-6


def test_svm_sweep_reports_each_trial(spark, sf):
    trials = {r["trial_no"]: r for r in passenger.passenger_svm_explore_job(spark, sf).collect()}
    assert sorted(trials) == list(range(13))
    times = [trials[k]["seconds"] for k in range(1, 6)]
    assert times == sorted(times) and times[0] < times[4]
    for k, args in {0: (3, 50.0, 1.0), 3: (5, 100.0, 1.0), 10: (25, 100.0, 0.01)}.items():
        alone = passenger.svm_trial(spark, sf, *args).first()
        assert trials[k]["auc_hard"] == pytest.approx(alone["auc_hard"], abs=1e-9)
        assert trials[k]["auc_margin"] == pytest.approx(alone["auc_margin"], abs=1e-9)


def test_threshold_scan(spark, sf):
    rows = sorted(passenger.passenger_svm_threshold_scan(spark, sf).collect())
    assert len(rows) == 65 and sum(r["best"] for r in rows) == 1
    scored = passenger.svm_predict(spark, sf).filter("split = 'validation'").collect()
    for r in rows[::16]:
        hits = [s["margin"] > r["margin_cut"] for s in scored if s["label"] == 1]
        assert r["tpr"] == pytest.approx(sum(hits) / len(hits), abs=2 / len(hits))
    assert [r["tpr"] for r in rows] == sorted((r["tpr"] for r in rows), reverse=True)
    want = passenger.svm_auc(spark, sf).filter("split = 'validation'").first()["auc_hard"]
    assert next(r for r in rows if r["threshold"] == 0)["auc_hard"] == pytest.approx(want)


def test_tree_rules_lead_images_to_their_prediction(spark, sf):
    nodes = {r["node"]: r for r in digit.digit_tree_rules(spark, sf).collect()}
    assert nodes[1]["rows"] == digit.digit_examples(spark, sf).filter("split = 'train'").count()
    for n, r in nodes.items():
        assert r["parent"] == (n // 2 or None) and (2 * n in nodes) == (r["pixel"] is not None)
        if r["pixel"] is not None:
            assert nodes[2 * n]["rows"] + nodes[2 * n + 1]["rows"] == r["rows"]
    predicted = {r["image_id"]: r["prediction"] for r in digit.tree_predict(spark, sf).collect()}
    for r in digit.digit_examples(spark, sf).filter("split != 'train'").collect():
        n = 1
        while nodes[n]["pixel"] is not None:
            n = 2 * n + (r["features"][nodes[n]["pixel"]] > nodes[n]["threshold"])
        assert nodes[n]["prediction"] == predicted[r["image_id"]]


def test_category_metrics_cover_the_test_pages(spark, sf):
    rows = page.page_category_test_metrics(spark, sf).collect()
    preds = page.page_mlp_predict(spark, sf).collect()
    assert sum(r["n_test"] for r in rows) == len(preds)
    right = sum(p["prediction"] == p["label"] for p in preds) / len(preds)
    assert sum(r["n_test"] * r["test_accuracy"] for r in rows) / len(preds) == pytest.approx(right, abs=0.02)


def test_gallery_page(spark, sf):
    rows = digit.digit_gallery_job(spark, sf, idx=3, num=4).orderBy("position").collect()
    assert [r["position"] for r in rows] == [3, 4, 5, 6]
    ids = [r["image_id"] for r in rows]
    assert ids == sorted(ids) and all(len(r["image"]) == 28 for r in rows)


def test_training_history_laws(spark, sf):
    rows = page.page_training_history(spark, sf).orderBy("epoch").collect()
    assert [r["epoch"] for r in rows] == list(range(1, 16))
    for r in rows:
        assert r["loss"] > 0 and r["val_loss"] > 0 and 0 <= r["accuracy"] <= 1
    assert rows[-1]["loss"] < rows[0]["loss"]


def test_mlp_job_counts_and_predictions(spark, sf):
    job = page.page_mlp_job(spark, sf).first()
    kept = page.page_sentinel_filter(spark, sf).count()
    assert job["n_train"] + job["n_test"] == kept
    assert job["test_loss"] > 0 and 0 <= job["test_accuracy"] <= 1


def test_distinct_hosts_within_five_percent(spark, sf):
    df = page.pages(spark, sf).select("label", F.lower(F.regexp_extract(
        "url", "://([^/:?]*)", 1)).alias("host"))
    exact = {r["label"]: r["n"] for r in df.groupBy("label").agg(
        F.countDistinct("host").alias("n")).collect()}
    exact[None] = df.select("host").distinct().count()
    for r in page.approx_distinct_hosts(spark, sf).collect():
        assert abs(r["n_hosts_approx"] - exact[r["label"]]) <= 0.05 * exact[r["label"]]


def test_upload_report_adds_up(spark, sf):
    rows = uploads.upload_file_report(spark, sf).collect()
    assert rows and all(r["lines"] == r["header_lines"] + r["blank_lines"] + r["good_lines"]
                        + r["bad_lines"] for r in rows)
    bad = uploads.upload_bad_lines(spark, sf).count()
    assert bad == sum(r["bad_lines"] for r in rows)
    good = (uploads.ingest_passenger_files(spark, sf).count()
            + uploads.ingest_page_files(spark, sf).count()
            + uploads.ingest_digit_files(spark, sf).count())
    assert good == sum(r["good_lines"] for r in rows)


def test_confusion_matrix_laws(spark, sf):
    cells = digit.digit_confusion_matrix(spark, sf).collect()
    preds = digit.tree_predict(spark, sf).filter(F.col("split") == "test")
    assert len(cells) == 100 and sum(c["n_rows"] for c in cells) == preds.count()
    correct = preds.filter(F.col("correct")).count()
    assert sum(c["n_rows"] for c in cells if c["label"] == c["prediction"]) == correct


def test_svm_predict_matches_sql_within_tolerance(spark, sf, duck):
    got = {r["passenger_id"]: r for r in passenger.svm_predict(spark, sf).collect()}
    want = duck.sql(passenger.SVM_PREDICT_SQL).fetchall()
    assert len(got) == len(want)
    for pid, split, label, margin, prediction in want:
        r = got[pid]
        assert (r["split"], r["label"], r["prediction"]) == (split, label, prediction)
        assert r["margin"] == pytest.approx(margin, rel=1e-9, abs=1e-9)


def test_ingest_job_writes_what_the_queries_return(spark, sf, tmp_path):
    out = str(tmp_path / "ingest")
    report = uploads.ingest_uploads(spark, sf, out=out)
    assert report.exceptAll(uploads.upload_file_report(spark, sf)
                            .select(*report.columns)).count() == 0
    written = (spark.read.parquet(os.path.join(out, "passengers_train"))
               .unionByName(spark.read.parquet(os.path.join(out, "passengers_score"))))
    assert written.exceptAll(uploads.ingest_passenger_files(spark, sf)).count() == 0
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == \
        uploads.upload_bad_lines(spark, sf).count()
    digits = (spark.read.parquet(os.path.join(out, "digits_train")).count()
              + spark.read.parquet(os.path.join(out, "digits_score")).count())
    assert digits == uploads.ingest_digit_files(spark, sf).count()
    with pytest.raises(Exception):
        uploads.ingest_uploads(spark, sf, out=out)


def test_group_rates_match_counts_by_hand(spark, sf):
    people = {(r["passenger_id"]): r for r in passenger.passengers(spark, sf).collect()}
    codes = {r["passenger_id"]: r for r in passenger.passenger_encodings(spark, sf).collect()}
    groups = {}
    for key, r in people.items():
        c = codes[key]
        groups.setdefault((c["is_male"], r["pclass"], c["port_code"]), []).append((r["survived"], c["fare_filled"]))
    rows = passenger.passenger_group_rates(spark, sf).collect()
    assert len(rows) == len(groups)
    for r in rows:
        members = groups[r["is_male"], r["pclass"], r["port_code"]]
        assert r["n_passengers"] == len(members)
        assert r["survival_share"] == pytest.approx(sum(m[0] for m in members) / len(members))
        assert r["mean_fare"] == pytest.approx(sum(m[1] for m in members) / len(members))


def test_upload_volume_counts_each_file_on_its_day(spark, sf):
    raw = spark.read.parquet(os.path.join(sf, "upload_lines.parquet"))
    want = {}
    for r in raw.groupBy("file_name").agg(F.max("uploaded_at").alias("at"), F.count("*").alias("n")).collect():
        key = r["at"].date(), r["file_name"].split("incoming/")[1].split("/")[0]
        files, lines = want.get(key, (0, 0))
        want[key] = files + 1, lines + r["n"]
    rows = uploads.upload_volume_by_day(spark, sf).collect()
    assert {(r["day"], r["folder"]): (r["n_files"], r["n_lines"]) for r in rows} == want
    assert sum(r["bad_lines"] for r in rows) == uploads.upload_bad_lines(spark, sf).count()


def test_tree_trial_scores_validation_images(spark, sf):
    trial = digit.tree_trial(spark, sf).first()
    predicted = digit.tree_predict(spark, sf).filter("split = 'validation'").collect()
    assert trial["n_validation"] == len(predicted)
    assert trial["accuracy"] == pytest.approx(sum(r["correct"] for r in predicted) / len(predicted))
