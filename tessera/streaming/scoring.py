"""Continuous scoring of new passengers (with upserts) and new digit images.

Models are fitted once on the labelled tables and saved beside the stream's
checkpoint, so a restart scores with exactly the same model.
"""

from __future__ import annotations

import os
import uuid

import numpy as np
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import svm, tree
from tessera.plans import digit, passenger
from tessera.plans.common import class_descriptions
from tessera.sources.tables import read_table
from tessera.streaming.sinks import (arriving, bounded_state, load_state, read_batches,
                                     run_available, save_state, write_batch)

PASSENGER_NEW_SCHEMA = ("passenger_id bigint, submitted_at timestamp_ntz, pclass int, "
                        "name string, sex string, age double, sibsp int, parch int, "
                        "ticket string, fare double, cabin string, embarked string")
PASSENGER_SCORE_SCHEMA = PASSENGER_NEW_SCHEMA + (", margin double, prediction int, "
                                                 "description string")
DIGIT_SCORE_SCHEMA = ("image_id bigint, submitted_at timestamp_ntz, prediction int, "
                      "description string")
ISSUE_SCHEMA = "table_name string, image_id bigint, pixel int, value int"


def passenger_model(spark: SparkSession, root: str, checkpoint: str) -> dict:
    """The default SVM and preparation state, fitted once and saved."""
    path = os.path.join(checkpoint, "model")
    state = load_state(spark, path)
    if state is None:
        run = passenger.PassengerRun.prepare(spark, root)
        w, _ = svm.train(run.train_rows(), passenger.X, *passenger.DEFAULT_SVM)
        state = {"weights": [float(v) for v in w], "age_fill": run.state.age_fill,
                 "means": run.state.means, "stddevs": run.state.stddevs,
                 "descriptions": {str(k): v for k, v in
                                  class_descriptions(spark, root, "passenger").items()}}
        save_state(spark, path, state)
    return state


def _passenger_batch(model: dict, out: str):
    state = passenger.PassengerState(model["age_fill"], model["means"], model["stddevs"])
    weights = np.array(model["weights"])
    names = {int(k): v for k, v in model["descriptions"].items()}

    def run(batch: DataFrame, batch_id: int) -> None:
        rows = passenger.score_encoded(passenger.encode(batch), state, weights, names,
                                       keep=batch.columns)
        write_batch(rows, out, "versions", batch_id)
    return run


def score_passengers_stream(spark: SparkSession, root: str, landing: str, out: str,
                            checkpoint: str, files_per_batch: int = 1,
                            bytes_per_batch: int | None = None) -> None:
    """Score every new-passenger file now in ``landing`` and stop; rerun to resume.

    A streaming aggregate keeps the latest version of each passenger in the
    state store (a later submitted_at replaces it; older or repeated rows do
    not), and each batch appends the versions it changed to a log.
    """
    model = passenger_model(spark, root, checkpoint)
    rest = [c.split()[0] for c in PASSENGER_NEW_SCHEMA.split(", ")][2:]
    stream = arriving(spark, PASSENGER_NEW_SCHEMA, landing, files_per_batch, bytes_per_batch)
    latest = (stream.groupBy("passenger_id")
              .agg(F.max(F.struct("submitted_at", *rest)).alias("v"))
              .select("passenger_id", "v.*"))
    with bounded_state(spark):
        query = (latest.writeStream.outputMode("update")
                 .foreachBatch(_passenger_batch(model, out))
                 .option("checkpointLocation", os.path.join(checkpoint, "stream"))
                 .trigger(availableNow=True).start())
    run_available(query)


def current_passenger_scores(spark: SparkSession, out: str) -> DataFrame:
    """The upserted target: each passenger's latest version with its score."""
    versions = read_batches(spark, out, "versions", PASSENGER_SCORE_SCHEMA)
    rest = [c for c in versions.columns if c not in ("passenger_id", "submitted_at")]
    latest = versions.groupBy("passenger_id").agg(
        F.max(F.struct("submitted_at", *rest)).alias("v"))
    return latest.select("passenger_id", "v.submitted_at", "v.margin", "v.prediction",
                         "v.description")


def digit_model(spark: SparkSession, root: str, checkpoint: str):
    """The default tree, fitted once and saved; the class names ride along.

    The saved state names the model's folder and is written last, so a model
    whose saving was interrupted is never loaded but fitted again.
    """
    state_path = os.path.join(checkpoint, "classes")
    state = load_state(spark, state_path)
    if state is None:
        folder = f"tree-{uuid.uuid4().hex}"
        run = digit.DigitRun.prepare(spark, root)
        run.fit(*tree.DEFAULT_TREE).model.write().save(os.path.join(checkpoint, folder))
        names = {str(k): v for k, v in class_descriptions(spark, root, "digit").items()}
        state = {"model": folder, "names": names}
        save_state(spark, state_path, state)
    model = DecisionTreeClassificationModel.load(os.path.join(checkpoint, state["model"]))
    return model, {int(k): v for k, v in state["names"].items()}


def _digit_batch(model, names: dict[int, str], out: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = digit.compact(batch).persist()
        valid = digit.tree_rows(digit.valid_images(batch), with_label=False)
        write_batch(digit.score(model, valid, names)
                    .select("image_id", "submitted_at", "prediction", "description"),
                    out, "scores", batch_id)
        write_batch(digit.pixel_issues(batch, "digits_new"), out, "quarantine", batch_id)
        batch.unpersist()
    return run


def score_digits_stream(spark: SparkSession, root: str, landing: str, out: str,
                        checkpoint: str, files_per_batch: int = 1,
                        dedupe_within: str | None = None,
                        bytes_per_batch: int | None = None) -> None:
    """Classify every new-image file now in ``landing`` and stop; rerun to resume.

    A streaming de-duplication on image_id (rows sharing an id are copies)
    lets each image through once, so repeats and late copies are not scored
    again, across restarts too. Its state holds one key per image seen; with
    ``dedupe_within`` (such as '7 days') the state is bounded by a watermark on
    submitted_at instead, and a copy arriving later than that may be scored
    again (with the same result).
    """
    model, names = digit_model(spark, root, checkpoint)
    schema = read_table(spark, root, "digits_new").schema
    stream = arriving(spark, schema, landing, files_per_batch, bytes_per_batch)
    if dedupe_within:
        # Watermarks need a zoned timestamp; the stored arrival time has none.
        unique = (stream.withColumn("_event_time", F.col("submitted_at").cast("timestamp"))
                  .withWatermark("_event_time", dedupe_within)
                  .dropDuplicatesWithinWatermark(["image_id"]))
    else:
        unique = stream.dropDuplicates(["image_id"])
    with bounded_state(spark):
        query = (unique.writeStream
                 .foreachBatch(_digit_batch(model, names, out))
                 .option("checkpointLocation", os.path.join(checkpoint, "stream"))
                 .trigger(availableNow=True).start())
    run_available(query)


def digit_scores(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, "scores", DIGIT_SCORE_SCHEMA)


def digit_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, "quarantine", ISSUE_SCHEMA)
