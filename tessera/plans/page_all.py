"""Classifying every page from its fields and its words together.

Most pages hold a '?' somewhere and are left out by the network on complete
pages. Here a missing value is an input of its own, and the words of the text
add their evidence as one more input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.splits import hash_unit, two_way_split
from tessera.operators import metrics, mlp
from tessera.plans import page
from tessera.plans.common import join_path, output_dir, persist, releases_caches, save_report, write_output
from tessera.plans.page import CATEGORY, NUMERIC, PagePrep
from tessera.plans.page_text import log_odds, page_words, word_models

N_FOLDS = 5
# Pages are dealt to folds by another hash than the one that splits train from test.
FOLD_SEED = 43


def count_by_fold(spark: SparkSession, train: DataFrame, path: str) -> DataFrame:
    """Occurrences of each word per label and fold (``k<label>_<fold>``), written to ``path``."""
    found = train.select("label", "fold", F.explode("words").alias("word"))
    return write_output(spark, found.groupBy("word").agg(*[
        F.count_if((F.col("label") == y) & (F.col("fold") == f)).alias(f"k{y}_{f}")
        for y in (0, 1) for f in range(N_FOLDS)]), path)


def word_evidence(spark: SparkSession, pages: DataFrame, path: str) -> DataFrame:
    """``urlid`` and ``log_odds`` of every page (``urlid``, ``split``, ``label``, ``fold``, ``words``).

    A train page is judged by the words of the other folds, so neither its own
    label nor its share in the counts reaches its evidence. Test pages are
    judged by all train pages.
    """
    train = pages.filter("split = 'train'")
    counts = count_by_fold(spark, train, path)
    n = {(r["label"], r["fold"]): r["count"] for r in train.groupBy("label", "fold").count().collect()}
    # The first model has seen all folds, model f + 1 all but fold f.
    seen = [[f for f in range(N_FOLDS) if f != left_out] for left_out in (None, *range(N_FOLDS))]
    models = word_models(
        counts, [tuple(reduce(Column.__add__, [F.col(f"k{y}_{f}") for f in folds]) for y in (0, 1)) for folds in seen],
        [tuple(sum(n.get((y, f), 0) for f in folds) for y in (0, 1)) for folds in seen])
    model = F.when(F.col("split") == "train", F.col("fold") + 1).otherwise(0)
    return log_odds(pages, "urlid", counts, models, model).select("urlid", "log_odds")


def inputs(prep: PagePrep) -> list[Column]:
    """Scaled fields with 0 for a missing one, a flag for each missing number, and the word evidence.

    The evidence grows with the length of a page, so its logarithm is taken.
    """
    missing = [F.col(c).try_cast("double").isNull().cast("double") for c in NUMERIC]
    evidence = F.signum("log_odds") * F.log1p(F.abs("log_odds"))
    return [*[F.coalesce(c, F.lit(0.0)) for c in prep.scaled_columns()], *missing, evidence]


@releases_caches
def page_all_pages_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Predict the label of every test page, whatever it holds.

    Writes the word counts and the scores. The report holds test loss and
    accuracy, over all pages and over those with a '?'.
    """
    base = output_dir(spark, "page_all_pages_job", out)
    raw = page.pages(spark, root)
    holds_sentinel = reduce(Column.__or__, [F.col(c).eqNullSafe(page.SENTINEL) for c in page.text_columns(raw)])
    pages = write_output(spark, raw.select(
        "urlid", "label", CATEGORY, *NUMERIC, holds_sentinel.alias("incomplete"),
        page_words(F.col("boilerplate")).alias("words"), two_way_split("urlid").alias("split"),
        F.floor(N_FOLDS * hash_unit("urlid", FOLD_SEED)).cast("int").alias("fold")), join_path(base, "pages"))
    prep = PagePrep.fit(pages.filter("split = 'train'"))
    features = inputs(prep)
    rows = persist(pages.join(word_evidence(spark, pages, join_path(base, "words")), "urlid").select(
        "urlid", "split", "label", "incomplete", "log_odds", F.array(*features).alias("features")))

    cfg = mlp.MlpConfig()
    train = rows.filter("split = 'train'")
    role = page.holdout_role("urlid", page.holdout_cut(train, "urlid"))
    network = mlp.train(train.withColumn("role", role), len(features), cfg)
    p = mlp.probability_udf(network.params, len(features), cfg)
    scored = write_output(spark, rows.filter("split = 'test'").select(
        "urlid", "label", "incomplete", "log_odds", p("features").alias("p")), join_path(base, "scored"))
    scored = scored.withColumn("prediction", (F.col("p") > 0.5).cast("int"))

    def told(over: DataFrame) -> dict:
        return over.agg(F.count(F.lit(1)).alias("pages"), F.avg(metrics.log_loss_term(F.col("label"), F.col("p"))).alias("loss"),
                        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")).first().asDict()
    save_report(spark, {"test": told(scored), "test_incomplete": told(scored.filter("incomplete"))},
                join_path(base, "report"))
    return scored.drop("incomplete")
