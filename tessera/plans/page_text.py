"""Classifying pages by the words of their text: naive Bayes with the counts as a table.

The model is a table of word counts per label, however many words there are. It
is joined to the words of the pages to be classified, so no word list passes
through the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.splits import two_way_split
from tessera.plans import page
from tessera.plans.common import join_path, output_dir, releases_caches, save_report, write_output

# A word is frequent if it makes up at least one in this many occurrences. There are no
# more frequent words than that, so they can always be broadcast.
FREQUENT = 200_000


def page_words(boilerplate: Column) -> Column:
    """The lower-case words of a page: letters and digits of its title and body.

    Only text values count. Anything but a JSON object has no words.
    """
    parsed = F.try_parse_json(boilerplate)

    def text(path: str) -> Column:
        value = F.try_variant_get(parsed, path, "variant")
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(parsed, path, "string"))
    both = F.concat_ws("\n", text("$.title"), text("$.body"))
    return F.regexp_extract_all(F.lower(both), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


@dataclass
class WordModel:
    """Occurrences of a word per label (``k0``, ``k1``, over a table of word counts), and their totals."""

    k0: Column
    k1: Column
    pages: tuple[int, int]
    occurrences: tuple[int, int]
    n_words: int

    def prior(self) -> float:
        return math.log((self.pages[1] + 1) / (self.pages[0] + 1))

    def weight(self) -> Column:
        """What one occurrence of a word adds to the log odds; null if the model doesn't know the word."""
        t0, t1 = (math.log(t + self.n_words) if t + self.n_words else 0.0 for t in self.occurrences)
        return F.when(self.k0 + self.k1 > 0, F.log(self.k1 + 1) - F.log(self.k0 + 1) - F.lit(t1 - t0))


def word_models(counts: DataFrame, labels: list[tuple[Column, Column]], pages: list[tuple[int, int]]) -> list[WordModel]:
    """A model for each pair of ``labels``, the occurrences per label as expressions over ``counts``.

    ``pages`` holds each model's number of pages per label. All totals come from one pass.
    """
    t = counts.agg(*[total for k0, k1 in labels for total in (F.sum(k0), F.sum(k1), F.count_if(k0 + k1 > 0))]).first()
    return [WordModel(k0, k1, n, (t[3 * i] or 0, t[3 * i + 1] or 0), t[3 * i + 2])
            for i, ((k0, k1), n) in enumerate(zip(labels, pages))]


def log_odds(pages: DataFrame, key: str, counts: DataFrame, models: list[WordModel],
             model: Column | None = None) -> DataFrame:
    """``key``, ``n_words`` and ``log_odds`` for ``pages`` (``key``, ``words``); unknown words don't count.

    ``model`` is the position in ``models`` of the one that judges a page, by default the
    first. So the words are read once, however many models there are. The first model has
    to know all words of ``counts``.

    Its frequent words are broadcast and added up page by page. Only the others are
    joined by word, so no task gets all the pages that hold one common word.
    """
    whole = models[0]
    known = counts.select("word", F.array(*[m.weight() for m in models]).alias("weights"),
                          ((whole.k0 + whole.k1) * FREQUENT >= sum(whole.occurrences)).alias("frequent"))
    frequent = known.filter("frequent").select("word", "weights")
    rare = known.filter("not frequent").select(F.col("word").alias("rare_word"), F.col("weights").alias("rare_weights"))
    weight = F.get("weights", F.col("model"))
    found = (pages.select(key, (F.lit(0) if model is None else model).alias("model"), F.explode_outer("words").alias("word"))
             .join(F.broadcast(frequent), "word", "left")
             .groupBy(key, "model", F.when(F.col("weights").isNull(), F.col("word")).alias("open_word"))
             .agg(F.count(F.lit(1)).alias("n"), F.count(weight).alias("n_done"), F.sum(weight).alias("done")))
    # A page's frequent words get a key of their own page instead, which no word equals.
    open_word = F.coalesce("open_word", F.concat(F.lit("#"), F.col(key)))
    rare_weight = F.get("rare_weights", F.col("model"))
    summed = (found.withColumn("open_word", open_word).join(rare, F.col("open_word") == F.col("rare_word"), "left")
              .groupBy(key, "model").agg(
                  F.sum(F.col("n_done") + F.when(rare_weight.isNotNull(), F.col("n")).otherwise(0)).alias("n_words"),
                  F.sum(F.coalesce("done", F.col("n") * rare_weight, F.lit(0.0))).alias("sum")))
    prior = F.get(F.array(*[F.lit(m.prior()) for m in models]), F.col("model"))
    return summed.select(key, "n_words", (prior + F.col("sum")).alias("log_odds"))


@releases_caches
def page_text_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Classify the test pages by their words, also those with '?' in other fields.

    Writes the word counts that were learned and reports the test accuracy.
    """
    base = output_dir(spark, "page_text_job", out)
    pages = page.pages(spark, root, ["urlid", "label", "boilerplate"]).select(
        "urlid", "label", page_words(F.col("boilerplate")).alias("words"),
        two_way_split("urlid").alias("split"))
    pages = write_output(spark, pages, join_path(base, "words"))
    train, test = pages.filter("split = 'train'"), pages.filter("split = 'test'")
    counts = write_output(spark, train.select("label", F.explode("words").alias("word")).groupBy("word").agg(
        *[F.count_if(F.col("label") == y).alias(f"k{y}") for y in (0, 1)]), join_path(base, "model"))
    n = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    [model] = word_models(counts, [(F.col("k0"), F.col("k1"))], [(n.get(0, 0), n.get(1, 0))])
    scored = test.select("urlid", "label").join(log_odds(test, "urlid", counts, [model]), "urlid").select(
        "urlid", "label", "n_words", "log_odds", (F.col("log_odds") > 0).cast("int").alias("prediction"))
    scored = write_output(spark, scored, join_path(base, "scored"))
    accuracy = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    save_report(spark, {"test_accuracy": accuracy, "words": model.n_words, "train_pages": model.pages},
                join_path(base, "report"))
    return scored
