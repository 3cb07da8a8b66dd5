"""Fellow travellers as features of the passenger SVM.

People on one ticket travelled together and often shared their fate. What is
known about a passenger's companions comes from the train rows alone, and a
passenger's own outcome is never part of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.splits import three_way_split
from tessera.operators import svm
from tessera.plans import passenger
from tessera.plans.common import join_path, output_dir, persist, releases_caches, save_report, write_output
from tessera.plans.passenger import MODEL_COLUMNS, X, PassengerState
from tessera.sources.tables import read_table

COMPANION_FEATURES = ["n_companions", "companion_survival"]
X_ALL = X + [f"x{len(X) + i}" for i in range(len(COMPANION_FEATURES))]


def tickets_of(train: DataFrame) -> DataFrame:
    """Train passengers and survivors per ticket: one row per ticket, however many share it."""
    return train.filter("ticket is not null").groupBy("ticket").agg(
        F.count(F.lit(1)).alias("on_ticket"), F.sum("label").alias("survivors"))


def with_companions(rows: DataFrame, tickets: DataFrame, base_rate: float) -> DataFrame:
    """``rows`` with the number of companions and the share of them that survived.

    ``rows`` holds ``ticket``, ``split`` and ``label``; a train row is left out of
    its own ticket's counts. Without companions the share is ``base_rate``, also
    for a null ticket.
    """
    own = F.col("split") == "train"
    others = F.coalesce("on_ticket", F.lit(0)) - F.when(own & F.col("ticket").isNotNull(), 1).otherwise(0)
    survived = F.col("survivors") - F.when(own, F.col("label")).otherwise(0.0)
    return (rows.join(tickets, "ticket", "left")
            .withColumn("n_companions", others.cast("long"))
            .withColumn("companion_survival", F.when(F.col("n_companions") > 0, survived / F.col("n_companions"))
                        .otherwise(F.lit(base_rate)))
            .drop("on_ticket", "survivors"))


@releases_caches
def passenger_companion_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Train the passenger SVM with two features about companions, and see if they help.

    The report compares validation and test results with and without them.
    Writes the scored table of new passengers.
    """
    labelled = persist(passenger.encode(passenger.passengers(spark, root, [*MODEL_COLUMNS, "ticket"]))
                       .withColumn("split", three_way_split("passenger_id"))
                       .withColumn("label", F.col("survived").cast("double")))
    train = labelled.filter("split = 'train'")
    state = PassengerState.fit(train)
    base_rate = train.agg(F.avg("label")).first()[0]
    tickets = persist(tickets_of(train))
    examples = persist(with_companions(labelled, tickets, base_rate))
    fitted = examples.filter("split = 'train'").agg(
        *[f(c).alias(f"{f.__name__}_{c}") for c in COMPANION_FEATURES for f in (F.avg, F.stddev_samp)]).first()

    def standardized(rows: DataFrame, *keep: str) -> DataFrame:
        extra = [(F.col(c) - fitted[f"avg_{c}"]) / fitted[f"stddev_samp_{c}"] if fitted[f"stddev_samp_{c}"]
                 else F.lit(0.0) for c in COMPANION_FEATURES]
        return rows.select("passenger_id", *keep,
                           *[c.alias(x) for c, x in zip([*state.standardized_columns(), *extra], X_ALL)])

    rows = persist(standardized(examples, "split", "label", *COMPANION_FEATURES))
    train_rows = rows.filter("split = 'train'").select((2 * F.col("label") - 1).alias("y"), *X_ALL)
    report, scored, weights = {}, None, None
    for name, inputs in (("without", X), ("with", X_ALL)):
        weights, _ = svm.train(train_rows, inputs, *passenger.DEFAULT_SVM)
        margin, prediction = svm.predict_expr(weights, inputs)
        scored = rows.select("passenger_id", "split", "label", *COMPANION_FEATURES,
                             margin.alias("margin"), prediction.alias("prediction"))
        report[name] = {r["split"]: {"auc_hard": r["auc_hard"], "auc_margin": r["auc_margin"]}
                        for r in passenger.auc_table(scored.filter("split != 'train'")).collect()}

    base = output_dir(spark, "passenger_companion_job", out)
    save_report(spark, report, join_path(base, "report"))
    new = passenger.encode(passenger.current_versions(read_table(spark, root, "passengers_new")))
    new = with_companions(new.withColumns({"split": F.lit("new"), "label": F.lit(None).cast("double")}),
                          tickets, base_rate)
    margin, prediction = svm.predict_expr(weights, X_ALL)
    write_output(spark, standardized(new, *COMPANION_FEATURES).select(
        "passenger_id", *COMPANION_FEATURES, margin.alias("margin"), prediction.alias("prediction")),
        join_path(base, "scored"))
    return write_output(spark, scored, join_path(base, "examples"))
