"""Streams over landing files built here: upserts, repeats, restarts, replays."""

from __future__ import annotations

import datetime
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import passenger
from tessera.streaming import ingest, scoring, sinks

SCHEMA = scoring.PASSENGER_NEW_SCHEMA


def row(pid, day, age, fare=10.0):
    # Made-up passenger submissions for the test.
    return (pid, datetime.datetime(2026, 5, day), 2, f"Doe{pid}, Mr. A", "male", age, 0, 0,
            "T1", fare, None, "S")


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_write_batch_skips_a_committed_replay(spark):
    base = tempfile.mkdtemp(prefix="tessera-sink-")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    sinks.write_batch(df, base, "t", 0)
    sinks.write_batch(df, base, "t", 0)
    assert sinks.read_batches(spark, base, "t", "x int").count() == 2


def test_replay_after_an_interrupted_commit(spark):
    """Part files that were moved before the marker was written count once."""
    base = tempfile.mkdtemp(prefix="tessera-sink-")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    sinks.write_batch(df, base, "t", 0)
    (attempt,) = os.listdir(os.path.join(base, "t", "batch_id=0"))
    marker = os.path.join(base, "t", "batch_id=0", attempt, "_SUCCESS")
    os.remove(marker)
    assert sinks.read_batches(spark, base, "t", "x int").count() == 0
    sinks.write_batch(df, base, "t", 0)
    assert sinks.read_batches(spark, base, "t", "x int").count() == 2


def test_model_whose_saving_was_interrupted_is_fitted_again(spark, sf):
    checkpoint = tempfile.mkdtemp(prefix="tessera-model-")
    os.makedirs(os.path.join(checkpoint, "tree-unfinished", "metadata"))
    model, names = scoring.digit_model(spark, sf, checkpoint)
    again, same = scoring.digit_model(spark, sf, checkpoint)
    assert names == same and len(names) == 10 and model.toDebugString.split("\n")[1:] == again.toDebugString.split("\n")[1:]


def test_passenger_stream_upserts_latest_version(spark, sf):
    base = tempfile.mkdtemp(prefix="tessera-stream-")
    landing, out, ckpt = (os.path.join(base, d) for d in ("landing", "out", "ckpt"))
    land(spark, landing, "a", [row(1, 1, 10.0), row(1, 3, 20.0), row(2, 1, 30.0)])
    scoring.score_passengers_stream(spark, sf, landing + "/*", out, ckpt)
    first = {r["passenger_id"]: r for r in scoring.current_passenger_scores(spark, out).collect()}
    assert first[1]["submitted_at"] == datetime.datetime(2026, 5, 3)
    # A late older version of 1, an exact repeat of 2 and a newer version of 2.
    land(spark, landing, "b", [row(1, 2, 99.0), row(2, 1, 30.0), row(2, 4, 31.0, 55.0)])
    scoring.score_passengers_stream(spark, sf, landing + "/*", out, ckpt)
    final = scoring.current_passenger_scores(spark, out)
    got = {r["passenger_id"]: r for r in final.collect()}
    assert final.count() == 2
    assert got[1]["submitted_at"] == datetime.datetime(2026, 5, 3)
    assert got[1]["margin"] == pytest.approx(first[1]["margin"])
    assert got[2]["submitted_at"] == datetime.datetime(2026, 5, 4)
    model = sinks.load_state(spark, os.path.join(ckpt, "model"))
    state = passenger.PassengerState(model["age_fill"], model["means"], model["stddevs"])
    want = passenger.score_encoded(
        passenger.encode(spark.createDataFrame([row(2, 4, 31.0, 55.0)], SCHEMA)), state,
        np.array(model["weights"]), {0: "died", 1: "survived"}).first()
    assert got[2]["margin"] == pytest.approx(want["margin"])
    assert got[2]["description"] == want["description"]


def test_small_files_share_a_micro_batch_by_size(spark):
    base = tempfile.mkdtemp(prefix="tessera-stream-")
    landing, out, ckpt = (os.path.join(base, d) for d in ("landing", "out", "ckpt"))
    # Made-up uploads: six files with a header and one bad line each.
    day = datetime.datetime(2026, 5, 1)
    for n in range(6):
        name = f"incoming/digits_score/{n}.csv"
        spark.createDataFrame([(name, 1, "pixel0", day), (name, 2, "x", day)], ingest.UPLOAD_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(landing)
    ingest.ingest_uploads_stream(spark, landing, out, ckpt, bytes_per_batch=2**27)
    assert os.listdir(os.path.join(out, "file_report")) == ["batch_id=0"]
    report = ingest.ingested_report(spark, out).collect()
    assert sorted((r["file_name"], r["header_lines"], r["bad_lines"]) for r in report) == [
        (f"incoming/digits_score/{n}.csv", 1, 1) for n in range(6)]


def test_restart_without_new_files_changes_nothing(spark, sf):
    base = tempfile.mkdtemp(prefix="tessera-stream-")
    landing, out, ckpt = (os.path.join(base, d) for d in ("landing", "out", "ckpt"))
    land(spark, landing, "a", [row(5, 1, 10.0)])
    scoring.score_passengers_stream(spark, sf, landing + "/*", out, ckpt)
    before = sinks.read_batches(spark, out, "versions", scoring.PASSENGER_SCORE_SCHEMA).count()
    scoring.score_passengers_stream(spark, sf, landing + "/*", out, ckpt)
    after = sinks.read_batches(spark, out, "versions", scoring.PASSENGER_SCORE_SCHEMA).count()
    assert before == after == 1
    assert scoring.current_passenger_scores(spark, out).filter(F.col("passenger_id") == 5) \
        .count() == 1


def test_digit_stream_with_bounded_dedupe_state(spark, sf):
    base = tempfile.mkdtemp(prefix="tessera-stream-")
    landing, out, ckpt = (os.path.join(base, d) for d in ("landing", "out", "ckpt"))
    new = spark.read.parquet(os.path.join(sf, "digits_new.parquet"))
    new.limit(20).coalesce(1).write.parquet(os.path.join(landing, "a"))
    new.limit(20).coalesce(1).write.parquet(os.path.join(landing, "b"))
    scoring.score_digits_stream(spark, sf, landing + "/*", out, ckpt, dedupe_within="30 days")
    scores = scoring.digit_scores(spark, out)
    assert scores.count() == scores.select("image_id").distinct().count() > 0


def test_stream_state_has_a_few_partitions_per_core(spark, sf):
    base = tempfile.mkdtemp(prefix="tessera-stream-")
    landing, out, ckpt = (os.path.join(base, d) for d in ("landing", "out", "ckpt"))
    spark.read.parquet(os.path.join(sf, "digits_new.parquet")).limit(20).write.parquet(landing)
    most = sinks.STATE_PER_CORE * spark.sparkContext.defaultParallelism
    before = spark.conf.get(sinks.PARTITIONS)
    spark.conf.set(sinks.PARTITIONS, most + 5)
    try:
        scoring.score_digits_stream(spark, sf, landing, out, ckpt)
        assert spark.conf.get(sinks.PARTITIONS) == str(most + 5)
    finally:
        spark.conf.set(sinks.PARTITIONS, before)
    partitions = [d for d in os.listdir(os.path.join(ckpt, "stream", "state", "0")) if d.isdigit()]
    assert len(partitions) == most
    assert scoring.digit_scores(spark, out).count() > 0
