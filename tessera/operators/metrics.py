"""Evaluation metrics as DataFrame aggregates.

All metrics take a scored DataFrame and optional group columns (such as the
split or the trial number) and return one row per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordered import bucket_by_cuts, sums_before

EPS = 1e-7


def _div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b)


def hard_auc_columns(label: Column, prediction: Column) -> list[Column]:
    """Aggregates giving (TPR + TNR) / 2 of 0/1 predictions; null without both classes."""
    pos = F.sum(F.when(label == 1, 1).otherwise(0))
    neg = F.sum(F.when(label == 0, 1).otherwise(0))
    tp = F.sum(F.when((label == 1) & (prediction == 1), 1).otherwise(0))
    tn = F.sum(F.when((label == 0) & (prediction == 0), 1).otherwise(0))
    return [pos.alias("_pos"), neg.alias("_neg"), tp.alias("_tp"), tn.alias("_tn")]


def hard_auc(df: DataFrame, group_cols: list[str], label: str = "label",
             prediction: str = "prediction") -> DataFrame:
    """(TPR + TNR) / 2 per group: the area under the ROC curve of 0/1 predictions."""
    agg = df.groupBy(*group_cols).agg(*hard_auc_columns(F.col(label), F.col(prediction)))
    auc = F.when((F.col("_pos") > 0) & (F.col("_neg") > 0),
                 (F.col("_tp") / F.col("_pos") + F.col("_tn") / F.col("_neg")) / 2)
    return agg.select(*group_cols, auc.alias("auc_hard"))


def margin_auc(df: DataFrame, group_cols: list[str], label: str = "label",
               score: str = "margin") -> DataFrame:
    """Exact ROC AUC of a real-valued score per group.

    The probability that a random positive has a larger score than a random
    negative, ties counting one half. Rows are first collapsed to one row per
    distinct score (so a repeated score is one row, however hot), then the
    negatives below each score come from ordered prefix sums.
    """
    per_score = (df.groupBy(*group_cols, score)
                 .agg(F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("double").alias("pos"),
                      F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).cast("double").alias("neg")))
    ranked = sums_before(per_score, group_cols, score, ["neg"])
    agg = ranked.groupBy(*group_cols).agg(
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2)).alias("_u"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_u") / (F.col("_p") * F.col("_n")))
    return agg.select(*group_cols, auc.alias("auc_margin"))


def approx_margin_auc(df: DataFrame, group_cols: list[str], label: str = "label",
                      score: str = "margin", bins: int = 500) -> DataFrame:
    """ROC AUC from a histogram of scores cut at approximate quantiles.

    Two passes and no sort: one for the cut points, one for per-bin class
    counts. Pairs in different bins are ordered exactly; pairs inside a bin
    count one half, so the error is at most the share of positive-negative
    pairs that share a bin, reported as ``max_error``.
    """
    probs = [k / bins for k in range(1, bins)]
    cuts = df.agg(F.percentile_approx(F.col(score).cast("double"), probs, 20 * bins)
                  .alias("c")).first()["c"] or []
    binned = bucket_by_cuts(df.select(*group_cols, F.col(label).alias("_y"), F.col(score)),
                            score, cuts, "_bin")
    counts = (binned.groupBy(*group_cols, "_bin")
              .agg(F.sum(F.when(F.col("_y") == 1, 1).otherwise(0)).cast("double").alias("pos"),
                   F.sum(F.when(F.col("_y") == 0, 1).otherwise(0)).cast("double").alias("neg")))
    ranked = sums_before(counts, group_cols, "_bin", ["neg"])
    agg = ranked.groupBy(*group_cols).agg(
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2)).alias("_u"),
        F.sum(F.col("pos") * F.col("neg")).alias("_tied"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    both = (F.col("_p") > 0) & (F.col("_n") > 0)
    return agg.select(*group_cols,
                      F.when(both, F.col("_u") / (F.col("_p") * F.col("_n"))).alias("auc_margin_approx"),
                      F.when(both, F.col("_tied") / (2 * F.col("_p") * F.col("_n"))).alias("max_error"))


def clipped(p: Column) -> Column:
    return F.least(F.greatest(p, F.lit(EPS)), F.lit(1 - EPS))


def log_loss_term(label: Column, p: Column) -> Column:
    """Binary cross-entropy of one row with p clipped to [1e-7, 1 - 1e-7]."""
    q = clipped(p)
    return -(label * F.log(q) + (1 - label) * F.log(1 - q))


def binary_accuracy_term(label: Column, p: Column) -> Column:
    return ((p > 0.5).cast("double") == label).cast("double")
