"""The page table for modelling tools, and the trained page network applied to uploads."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import cast_numeric, label_first, select_positions
from tessera.operators import metrics, mlp
from tessera.plans import page
from tessera.plans.common import join_path, output_dir, releases_caches, save_report, write_output
from tessera.plans.page import CATEGORY, NUMERIC, PagePrep, PageRun
from tessera.sources import uploads
from tessera.sources.tables import drop_repeats, read_table


def modelling_layout(pages: DataFrame) -> DataFrame:
    """Complete pages with the label first, then the features; all but the category as numbers.

    Columns go by position: the key, two texts, the features and the label. Text
    that is no number raises an error that names its column.
    """
    kept = select_positions(page.drop_sentinel_rows(pages), 0, slice(3, None))
    numbers = [c for c in kept.columns[1:] if c != CATEGORY]
    # Checked before repeats are collapsed, so the check needs no shuffle.
    return label_first(drop_repeats(cast_numeric(kept, numbers)), skip=1)


@releases_caches
def page_model_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the page table in modelling layout; nothing is written if a value is no number."""
    table = modelling_layout(read_table(spark, root, "page_features"))
    return write_output(spark, table, join_path(output_dir(spark, "page_model_table", out), "pages"))


@dataclass
class PageModel:
    """A trained network with the category vocabulary and scaling that its inputs need."""

    prep: PagePrep
    params: np.ndarray
    hidden: tuple[int, ...]

    @classmethod
    def train(cls, run: PageRun, cfg: mlp.MlpConfig | None = None) -> PageModel:
        cfg = cfg or mlp.MlpConfig()
        return cls(run.prep, page.train_network(run, cfg).params, cfg.hidden)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a table of one row; existing data is never replaced."""
        row = (self.prep.vocabulary, self.prep.mins, self.prep.maxs, self.params.tolist(), list(self.hidden))
        spark.createDataFrame([row], "vocabulary array<string>, mins array<double>, maxs array<double>, "
                                     "params array<double>, hidden array<int>") \
            .write.mode("errorifexists").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PageModel:
        r = spark.read.parquet(path).first()
        return cls(PagePrep(r["vocabulary"], r["mins"], r["maxs"]), np.array(r["params"]), tuple(r["hidden"]))

    def score(self, pages: DataFrame, *keep: str) -> DataFrame:
        """``keep``, ``p`` and ``prediction`` for the raw pages whose features are all numbers.

        A category outside the vocabulary gives all zeros, and values beyond
        those of the train rows are not clipped.
        """
        network = mlp.probability_udf(self.params, len(self.prep.names), mlp.MlpConfig(hidden=self.hidden))
        ready = pages.select(*keep, F.array(*self.prep.scaled_columns()).alias("features")).filter(page.no_null_feature())
        return ready.select(*keep, network("features").alias("p")).withColumn(
            "prediction", F.when(F.col("p") > 0.5, F.lit(1)).otherwise(F.lit(0)))


@releases_caches
def page_upload_score_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score newly uploaded pages with the network trained on the known ones.

    Every good line without '?' is scored, also when its page was uploaded
    before. Writes the model and the scores, and reports loss and accuracy
    against the labels in the uploads.
    """
    base = output_dir(spark, "page_upload_score_job", out)
    PageModel.train(PageRun.prepare(spark, root)).save(spark, join_path(base, "model"))
    model = PageModel.load(spark, join_path(base, "model"))
    raw = read_table(spark, root, "upload_lines")
    lines = uploads.classify(raw.filter(uploads.folder_of(F.col("file_name")) == "pages_train"))
    pages = uploads.good_pages(lines)
    text = [c for c in page.text_columns(pages) if c != "file_name"]
    complete = page.drop_sentinel_rows(pages, text).select("file_name", "line_no", "urlid", "label", CATEGORY, *NUMERIC)
    scored = write_output(spark, model.score(complete, "file_name", "line_no", "urlid", "label"),
                          join_path(base, "scored"))
    told = scored.agg(F.count(F.lit(1)).alias("pages"),
                      F.avg(metrics.log_loss_term(F.col("label"), F.col("p"))).alias("log_loss"),
                      F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")).first()
    save_report(spark, told.asDict(), join_path(base, "report"))
    return scored
