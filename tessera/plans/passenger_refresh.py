"""Keeping the passenger model up to date: drift of new passengers, and retraining with uploads."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.splits import three_way_split
from tessera.operators import svm
from tessera.operators.ordered import sums_before
from tessera.plans import passenger
from tessera.plans.common import (finished, join_path, output_dir, persist, releases_caches,
                                  save_report, write_output)
from tessera.plans.passenger import FEATURES, RAW_COLUMNS, X, PassengerRun, PassengerState
from tessera.sources import uploads
from tessera.sources.tables import drop_repeats, read_table


@dataclass
class PassengerModel:
    """A trained SVM together with the preparation that its weights belong to."""

    state: PassengerState
    weights: list[float]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a table of one row; existing data is never replaced."""
        row = (*asdict(self.state).values(), [float(w) for w in self.weights])
        spark.createDataFrame([row], "age_fill double, means array<double>, stddevs array<double>, "
                                     "weights array<double>") \
            .write.mode("errorifexists").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PassengerModel:
        row = spark.read.parquet(path).first()
        return cls(PassengerState(row["age_fill"], row["means"], row["stddevs"]), row["weights"])

    def scored(self, encoded: DataFrame, *keep: str) -> DataFrame:
        """``keep`` with the margin and 0/1 prediction of encoded passengers."""
        margin, prediction, _ = passenger.score_columns(self.state, self.weights, {0: "", 1: ""})
        return encoded.select(*keep, margin.alias("margin"), prediction.alias("prediction"))


def merge_uploads(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per passenger: the latest uploaded one, or else the stored one.

    ``lines`` has the columns of ``stored`` and those that order the uploads:
    uploaded_at, then file_name, then line_no. A single grouped maximum decides
    it, so a passenger uploaded many times is reduced before the shuffle.
    """
    order = ["uploaded_at", "file_name", "line_no"]
    rest = [c for c in stored.columns if c != "passenger_id"]
    none = [F.lit(None).cast(lines.schema[c].dataType).alias(c) for c in order]
    both = stored.select("passenger_id", F.struct(F.lit(0).alias("new"), *none, *rest).alias("row")).unionByName(
        lines.select("passenger_id", F.struct(F.lit(1).alias("new"), *order, *rest).alias("row")))
    return both.groupBy("passenger_id").agg(F.max("row").alias("row")).select(
        "passenger_id", *[F.col(f"row.{c}").alias(c) for c in rest])


def _examples(passengers: DataFrame) -> DataFrame:
    return (passenger.encode(passengers).withColumn("split", three_way_split("passenger_id"))
            .withColumn("label", F.col("survived").cast("double")))


def _train(spark: SparkSession, root: str, examples: DataFrame) -> tuple[PassengerModel, int]:
    run = PassengerRun.of(spark, root, examples)
    weights, _ = svm.train(run.train_rows(), X, *passenger.DEFAULT_SVM)
    return PassengerModel(run.state, weights.tolist()), run.split_counts().get("train", 0)


@releases_caches
def passenger_retrain_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Retrain with uploaded passengers, and keep the new model only if it is better.

    The current and the retrained model are compared on the same validation and
    test rows of the merged table. Writes that table and the chosen model.
    """
    columns = ["passenger_id", "survived", *RAW_COLUMNS]
    raw = read_table(spark, root, "upload_lines")
    lines = uploads.classify(raw.filter(uploads.folder_of(F.col("file_name")) == "passengers_train"))
    new = lines.filter("kind = 'good' and passenger.survived in (0, 1)") \
        .select("uploaded_at", "file_name", "line_no", "passenger.*")
    base = output_dir(spark, "passenger_retrain_job", out)
    merged = write_output(spark, merge_uploads(passenger.passengers(spark, root).select(*columns), new),
                          join_path(base, "passengers"))

    current, n_current = _train(spark, root, passenger.labelled_examples(spark, root))
    examples = persist(_examples(merged))
    retrained, n_retrained = _train(spark, root, examples)
    held_out = examples.filter("split != 'train'")
    rows = {}
    for name, model, n in (("current", current, n_current), ("retrained", retrained, n_retrained)):
        found = {r["split"]: r for r in passenger.auc_table(model.scored(held_out, "split", "label")).collect()}
        rows[name] = [name, n] + [found[s][m] if s in found else None for s in ("validation", "test")
                                  for m in ("auc_hard", "auc_margin")]
    old, better = rows["current"][2], rows["retrained"][2]
    chosen = "retrained" if None not in (old, better) and round(better, 6) > round(old, 6) else "current"
    (retrained if chosen == "retrained" else current).save(spark, join_path(base, "model"))
    save_report(spark, {"chosen": chosen, "models": list(rows.values())}, join_path(base, "report"))
    return spark.createDataFrame(
        [(*row, name == chosen) for name, row in rows.items()],
        "model string, n_train bigint, val_auc_hard double, val_auc_margin double, "
        "test_auc_hard double, test_auc_margin double, chosen boolean")


def distribution_distance(values: DataFrame, group: str) -> DataFrame:
    """The greatest difference between the cumulative shares of two sets of values, per group.

    ``values`` holds the group, a value ``v`` and whether it is ``new``. Equal
    values are counted first, so the ordered sums run over distinct values only.
    """
    counts = values.groupBy(group, "v").agg(F.count_if(~F.col("new")).alias("old"), F.count_if("new").alias("new"))
    totals = counts.groupBy(group).agg(F.sum("old").alias("all_old"), F.sum("new").alias("all_new"))
    gap = F.abs((F.col("old_before") + F.col("old")) / F.nullif(F.col("all_old"), F.lit(0))
                - (F.col("new_before") + F.col("new")) / F.nullif(F.col("all_new"), F.lit(0)))
    return sums_before(counts, [group], "v", ["old", "new"]).join(F.broadcast(totals), group) \
        .groupBy(group).agg(F.max(gap).alias("distance"))


@releases_caches
def passenger_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """How far do incoming passengers differ from those the model was trained on?

    Per feature: the share of missing values, the mean and the greatest distance
    between the two distributions, which also shows a change that leaves the mean alone.
    """
    known = passenger.labelled_examples(spark, root).filter("split = 'train'")
    incoming = passenger.encode(drop_repeats(read_table(spark, root, "passengers_new")))
    features = passenger.filled_columns(0.0)
    for name in ("age", "fare"):
        features[FEATURES.index(name)] = F.col(name).cast("double")
    entries = F.posexplode(F.array(*features)).alias("position", "v")
    values = persist(known.select(F.lit(False).alias("new"), entries)
                     .unionByName(incoming.select(F.lit(True).alias("new"), entries)))
    sides = {"train": ~F.col("new"), "new": F.col("new")}
    shares = values.groupBy("position").agg(
        *[F.avg(F.when(side, F.col("v").isNull().cast("double"))).alias(f"missing_{s}") for s, side in sides.items()],
        *[F.avg(F.when(side, F.col("v"))).alias(f"mean_{s}") for s, side in sides.items()])
    distance = distribution_distance(values.filter("v is not null"), "position")
    names = spark.createDataFrame(list(enumerate(FEATURES)), "position int, feature string")
    return finished(spark, F.broadcast(names).join(shares, "position", "left").join(distance, "position", "left").select(
        "position", "feature", "missing_train", "missing_new", "mean_train", "mean_new", "distance"))
