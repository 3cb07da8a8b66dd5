"""Survival probabilities from the passenger SVM's margins.

A margin orders passengers but is no probability. The step from one to the
other is learned on the validation rows: of all functions that never fall as
the margin rises, the one closest to the labels.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import svm
from tessera.plans import passenger
from tessera.plans.common import join_path, output_dir, releases_caches, save_report, write_output
from tessera.plans.passenger import X, PassengerRun


@dataclass
class Calibration:
    """A rising function from margin to probability; without any rows to learn from it gives null."""

    model: IsotonicRegressionModel | None

    @classmethod
    def fit(cls, scored: DataFrame) -> Calibration:
        """Learn from rows with a ``margin`` and a 0/1 ``label``.

        Equal margins are merged first, so a margin that many rows share counts
        by its weight and is a single row.
        """
        points = scored.groupBy("margin").agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("n"))
        if points.isEmpty():
            return cls(None)
        return cls(IsotonicRegression(featuresCol="margin", labelCol="label", weightCol="n",
                                      predictionCol="probability").fit(points))

    def apply(self, scored: DataFrame) -> DataFrame:
        """``scored`` with the ``probability`` of its margins: between two learned
        margins in a straight line, beyond the outermost constant."""
        if self.model is None:
            return scored.withColumn("probability", F.lit(None).cast("double"))
        return self.model.transform(scored)


def reliability(rows: DataFrame) -> list[dict]:
    """For each tenth of ``probability``: rows, mean probability and share with label 1."""
    tenth = F.least(F.floor(F.col("probability") * 10), F.lit(9)).alias("tenth")
    found = rows.filter("probability is not null").groupBy(tenth).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("share")).orderBy("tenth")
    return [r.asDict() for r in found.collect()]


@releases_caches
def passenger_probability_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score new passengers with a survival probability that matches what was observed.

    The report compares probability and outcome on the test rows, which take no
    part in the learning. Writes the scored table.
    """
    run = PassengerRun.prepare(spark, root)
    weights, _ = svm.train(run.train_rows(), X, *passenger.DEFAULT_SVM)
    calibration = Calibration.fit(run.scored(weights, ["validation"]))
    base = output_dir(spark, "passenger_probability_job", out)
    save_report(spark, {"test": reliability(calibration.apply(run.scored(weights, ["test"])))},
                join_path(base, "report"))
    new = run.score_new(weights, {0: "", 1: ""}).select("passenger_id", "margin")
    return write_output(spark, calibration.apply(new), join_path(base, "scored"))
