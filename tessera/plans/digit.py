"""Digit task: 28x28 grey-level images, ten classes and a decision tree.

Images arrive as 784 integer pixel columns. An image with a null pixel or a
value outside 0..255 is quarantined (one row per bad pixel) and never reaches
training or scoring. Valid images get a key-hashed 8:1:1 split; the tree sees
them as one vector column, stored sparse when mostly zero.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.arrays import (has_invalid_pixel, invalid_pixels, pixel_array,
                                      pixel_columns, reshape)
from tessera.functions.encoding import description_map
from tessera.functions.splits import three_way_split
from tessera.operators import tree
from tessera.plans.common import (class_descriptions, join_path, output_dir, persist,
                                  releases_caches, run_dir, save_report, finished, stopwatch,
                                  write_output)
from tessera.sources.tables import drop_repeats, read_table

NUM_CLASSES = 10
PIXELS = pixel_columns()


def compact(df: DataFrame) -> DataFrame:
    """Key, label or arrival time, and the 784 pixels packed into one array column.

    Packing first keeps later operators narrow: de-duplication, validation
    and vector assembly each handle one array instead of 784 columns.
    """
    keep = [c for c in ("image_id", "label", "submitted_at") if c in df.columns]
    return df.select(*keep, pixel_array().alias("pixels"))


def images(spark: SparkSession, root: str, table: str = "digits",
           columns: list[str] | None = None) -> DataFrame:
    """One row per image_id (rows sharing an id are copies), pixels as one array.

    With ``columns`` (including image_id) only those are de-duplicated.
    """
    df = compact(read_table(spark, root, table))
    return drop_repeats(df.select(*columns) if columns else df)


def valid_images(df: DataFrame) -> DataFrame:
    return df.filter(~has_invalid_pixel(F.col("pixels")))


def pixel_issues(df: DataFrame, table_name: str) -> DataFrame:
    """One row per null or out-of-range pixel; only the bad entries are exploded."""
    return (df.select("image_id", F.explode(invalid_pixels(F.col("pixels"))).alias("e"))
            .select(F.lit(table_name).alias("table_name"), "image_id",
                    F.col("e.pixel").cast("int").alias("pixel"), F.col("e.value").alias("value")))


def labelled(spark: SparkSession, root: str, seed: int = 42,
             columns: list[str] | None = None) -> DataFrame:
    """Valid labelled images with their split; invalid rows are dropped before
    repeats are collapsed, so they never reach the shuffle.

    With ``columns`` (including image_id) only those are de-duplicated.
    """
    valid = valid_images(compact(read_table(spark, root, "digits")))
    return drop_repeats(valid.select(*columns) if columns else valid).withColumn("split", three_way_split("image_id", seed))


def tree_rows(df: DataFrame, with_label: bool = True) -> DataFrame:
    """Key, optional split and label, and the pixel vector the tree reads.

    The vector is stored sparse when that is smaller (most pixels are 0).
    """
    keep = ["image_id"] + [c for c in ("split", "submitted_at") if c in df.columns]
    cols = [*keep, array_to_vector(F.transform("pixels", lambda v: v.cast("double")))
            .alias("dense")]
    if with_label:
        cols.append(tree.nominal_label(F.col("label"), NUM_CLASSES))
    assembled = tree.assemble(df.select(*cols), ["dense"], sizes={"dense": len(PIXELS)})
    return assembled.select(*keep, *(["label"] if with_label else []), "vec")


@dataclass
class DigitRun:
    spark: SparkSession
    root: str
    rows: DataFrame

    @classmethod
    def prepare(cls, spark: SparkSession, root: str, seed: int = 42) -> DigitRun:
        return cls(spark, root, persist(tree_rows(labelled(spark, root, seed))))

    def split(self, name: str) -> DataFrame:
        return self.rows.filter(F.col("split") == name)

    def counts(self) -> dict[str, int]:
        return {r["split"]: r["count"] for r in self.rows.groupBy("split").count().collect()}

    def train_rows(self) -> DataFrame:
        train = self.split("train")
        if train.isEmpty():
            raise ValueError("no valid labelled images in the train split; every image "
                             "has a null or out-of-range pixel")
        return train

    def fit(self, impurity: str, max_depth: int, max_bins: int) -> tree.TreeFit:
        return tree.fit(self.train_rows(), impurity, max_depth, max_bins)

    def new_images(self) -> DataFrame:
        new = valid_images(compact(read_table(self.spark, self.root, "digits_new")))
        return tree_rows(drop_repeats(new), with_label=False)


def score(model, rows: DataFrame, descriptions: dict[int, str]) -> DataFrame:
    """Prediction and class description for vector rows."""
    return (tree.predictions(model, rows)
            .withColumn("description",
                        F.element_at(description_map(descriptions), F.col("prediction"))))


# ---------------------------------------------------------------- queries

@releases_caches
def digit_examples(spark: SparkSession, root: str) -> DataFrame:
    """Valid labelled images with their split and a 784-value feature array."""
    return labelled(spark, root).select(
        "image_id", "split", F.col("label").cast("double").alias("label"),
        F.transform("pixels", lambda v: v.cast("double")).alias("features"))


@releases_caches
def digit_pixel_issues(spark: SparkSession, root: str) -> DataFrame:
    """Every null or out-of-range pixel of digits and digits_new, for quarantine.

    Repeats are collapsed among the few bad pixels, not among whole images.
    """
    found = [pixel_issues(compact(read_table(spark, root, t)), t) for t in ("digits", "digits_new")]
    return drop_repeats(found[0].unionByName(found[1]))


@releases_caches
def reshape_images(spark: SparkSession, root: str) -> DataFrame:
    """Each new image as a 28x28 row-major matrix; null pixels stay null."""
    return images(spark, root, "digits_new").select(
        "image_id", "submitted_at", reshape(F.col("pixels")).alias("image"))


@releases_caches
def decode_digit_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labelled images with the description of their class."""
    names = description_map(class_descriptions(spark, root, "digit"))
    return images(spark, root, columns=["image_id", "label"]).select(
        "image_id", "label", F.element_at(names, F.col("label")).alias("description"))


@releases_caches
def pixel_bin_edges(spark: SparkSession, root: str, bins: int = 5) -> DataFrame:
    """Per-pixel quantile cuts on train rows, the candidate thresholds of a tree.

    Exact: a pixel has few distinct values, so rows are counted per value and
    each cut is the smallest value that enough rows do not exceed.
    """
    train = labelled(spark, root).filter(F.col("split") == "train")
    counts = (train.select(F.posexplode("pixels").alias("pixel", "value"))
              .groupBy("pixel", "value").agg(F.count(F.lit(1)).alias("n")))
    pixel = Window.partitionBy("pixel")
    ranked = counts.select("pixel", F.col("value").cast("double").alias("value"),
                           F.sum("n").over(pixel.orderBy("value")).alias("rank"),
                           F.sum("n").over(pixel).alias("total"))
    cuts = ranked.groupBy("pixel").agg(F.array(*[
        F.struct(F.lit(k / bins).alias("q"),
                 F.min(F.when(F.col("rank") * bins >= F.col("total") * k, F.col("value"))).alias("cut"))
        for k in range(1, bins)]).alias("cuts"))
    return cuts.select("pixel", F.inline("cuts"))


@releases_caches
def tree_train(spark: SparkSession, root: str, impurity: str = "entropy", max_depth: int = 5,
               max_bins: int = 5) -> DataFrame:
    """Fit one tree on train rows and report its shape and train accuracy."""
    run = DigitRun.prepare(spark, root)
    train = run.train_rows()
    f = run.fit(impurity, max_depth, max_bins)
    stats = tree.predictions(f.model, train).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc")).first()
    return spark.createDataFrame(
        [(impurity, max_depth, max_bins, f.model.depth, f.num_nodes, f.num_leaves,
          stats["n"], stats["acc"])],
        "impurity string, max_depth int, max_bins int, depth int, num_nodes int, "
        "num_leaves int, train_rows bigint, train_accuracy double")


@releases_caches
def digit_tree_rules(spark: SparkSession, root: str) -> DataFrame:
    """The default tree's nodes as rows, the data behind a printed tree.

    The root is node 1; node n sends images at or below its threshold to node
    2n and the others to 2n + 1.
    """
    schema = "node int, parent int, pixel int, threshold double, prediction int, rows bigint"
    run = DigitRun.prepare(spark, root)
    if run.split("train").isEmpty():
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(
        tree.rules(run.fit(*tree.DEFAULT_TREE).model, run_dir(spark, "tree")), schema)


@releases_caches
def tree_predict(spark: SparkSession, root: str) -> DataFrame:
    """Default-tree predictions for validation and test rows, marked correct or not."""
    return finished(spark, _predictions(DigitRun.prepare(spark, root), ["validation", "test"]))


def _predictions(run: DigitRun, splits: list[str]) -> DataFrame:
    model = run.fit(*tree.DEFAULT_TREE).model
    return (tree.predictions(model, run.rows.filter(F.col("split").isin(splits)))
            .select("image_id", "split", F.col("label").cast("double").alias("label"),
                    "prediction", (F.col("prediction") == F.col("label")).alias("correct")))


@releases_caches
def digit_class_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Test accuracy of the default tree per true class, with predicted-class counts."""
    preds = persist(_predictions(DigitRun.prepare(spark, root), ["test"]))
    by_label = preds.groupBy(F.col("label").cast("int").alias("label")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("correct").cast("int")).cast("bigint").alias("correct"))
    by_pred = preds.groupBy(F.col("prediction").alias("label")).agg(
        F.count(F.lit(1)).alias("predicted"))
    classes = spark.range(NUM_CLASSES).select(F.col("id").cast("int").alias("label"))
    out = classes.join(by_label, "label", "left").join(by_pred, "label", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    correct = F.coalesce(F.col("correct"), F.lit(0)).cast("bigint")
    return finished(spark, out.select(
        "label", rows.alias("rows"), correct.alias("correct"),
        F.when(rows > 0, correct / rows).alias("accuracy"),
        F.coalesce(F.col("predicted"), F.lit(0)).cast("bigint").alias("predicted")))


@releases_caches
def digit_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Test-split counts of (true class, predicted class) for the default tree, all 100 cells."""
    preds = _predictions(DigitRun.prepare(spark, root), ["test"])
    counts = preds.groupBy(F.col("label").cast("int").alias("label"), "prediction").agg(
        F.count(F.lit(1)).alias("n_rows"))
    cells = spark.range(NUM_CLASSES * NUM_CLASSES).select(
        (F.col("id") / NUM_CLASSES).cast("int").alias("label"),
        (F.col("id") % NUM_CLASSES).cast("int").alias("prediction"))
    return finished(spark, cells.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce(F.col("n_rows"), F.lit(0)).alias("n_rows")))


@releases_caches
def tree_trial(spark: SparkSession, root: str, impurity: str = "entropy", max_depth: int = 5,
               max_bins: int = 5) -> DataFrame:
    """One trial: fit on train rows, accuracy on validation rows."""
    run = DigitRun.prepare(spark, root)
    counts = run.counts()
    with stopwatch() as sw:
        f = run.fit(impurity, max_depth, max_bins)
        acc = tree.accuracy(f.model, run.split("validation"))
    return spark.createDataFrame(
        [(impurity, max_depth, max_bins, counts.get("train", 0), counts.get("validation", 0),
          acc, sw())],
        "impurity string, max_depth int, max_bins int, n_train bigint, n_validation bigint, "
        "accuracy double, seconds double")


@releases_caches
def digit_gallery_job(spark: SparkSession, root: str, idx: int = 0, num: int = 10) -> DataFrame:
    """One page of valid new images, in id order, as matrices with predicted digits."""
    run = DigitRun.prepare(spark, root)
    f = run.fit(*tree.DEFAULT_TREE)
    page = (valid_images(images(spark, root, "digits_new"))
            .orderBy("image_id").offset(idx).limit(num))
    page = persist(page)
    preds = tree.predictions(f.model, tree_rows(page, with_label=False)) \
        .select("image_id", "prediction")
    # The page holds at most ``num`` rows, so numbering it in one window is cheap.
    rank = F.row_number().over(Window.orderBy("image_id")) - 1
    return (page.select("image_id", reshape(F.col("pixels")).alias("image"))
            .join(preds, "image_id")
            .select((F.lit(idx) + rank).cast("int").alias("position"), "image_id", "image",
                    "prediction"))


# ---------------------------------------------------------------- jobs

EXPLORE_TRIALS = ([("default", *tree.DEFAULT_TREE)]
                  + [("impurity", i, 10, 10) for i in ("gini", "entropy")]
                  + [("depth", "gini", d, 10) for d in (3, 5, 10, 15, 20, 25)]
                  + [("bins", "gini", 10, b) for b in (3, 5, 10, 50, 100, 200)])

GRID_TRIALS = ([("default", *tree.DEFAULT_TREE)]
               + [("grid", i, d, b) for i in ("gini", "entropy") for d in (3, 5, 10, 15)
                  for b in (3, 5, 10, 50)])

TRIAL_SCHEMA = ("trial_no int, sweep string, impurity string, max_depth int, max_bins int, "
                "accuracy double, seconds double")


def run_trials(run: DigitRun, trials: list[tuple]) -> list[dict]:
    """Fit the deepest tree of each (impurity, bins), read the shallower ones off
    it, and score all of them on validation rows in a single pass.

    A trial's ``seconds`` are those of the fit it was read from, plus its share
    of the scoring.
    """
    # The learner is deterministic, so trials with equal settings share one tree.
    distinct = list(dict.fromkeys(t[1:] for t in trials))
    trees = tree.fit_depths(run.train_rows(), distinct, run_dir(run.spark, "trees"))
    with stopwatch() as sw:
        scores = dict(zip(distinct, tree.accuracies([trees[p] for p in distinct], run.split("validation"))))
    share = sw() / max(1, len(distinct))
    return [{"trial_no": no, "sweep": sweep, "impurity": params[0], "max_depth": params[1],
             "max_bins": params[2], "accuracy": scores[tuple(params)],
             "seconds": trees[tuple(params)].whole.seconds + share, "model": trees[tuple(params)]}
            for no, (sweep, *params) in enumerate(trials)]


def best_trial(trials: list[dict], sweep: str = "grid") -> dict:
    """Highest accuracy rounded to 6 places; a tie goes to the earliest trial."""
    candidates = [t for t in trials if t["sweep"] == sweep]
    return min(candidates, key=lambda t: (-round(t["accuracy"] if t["accuracy"] is not None
                                                 else -1.0, 6), t["trial_no"]))


def _finish(spark: SparkSession, run: DigitRun, model, job: str, out: str | None,
            report: dict) -> DataFrame:
    report["test_accuracy"] = tree.accuracy(model, run.split("test"))
    base = output_dir(spark, job, out)
    write_output(spark, digit_pixel_issues(spark, run.root), join_path(base, "quarantine"))
    scored = write_output(
        spark, score(model, run.new_images(), class_descriptions(spark, run.root, "digit"))
        .select("image_id", "prediction", "description"), join_path(base, "scored"))
    save_report(spark, report, join_path(base, "report"))
    return scored


@releases_caches
def digit_forest_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Classify new images by a forest, with the support that each prediction has.

    The report compares the forest with the default tree on the test rows.
    Writes the scores, the invalid images and the report.
    """
    run = DigitRun.prepare(spark, root)
    model = tree.forest(run.train_rows())
    test = run.split("test")
    report = {"counts": run.counts(), "test_accuracy": {
        "forest": tree.accuracy(model, test), "tree": tree.accuracy(run.fit(*tree.DEFAULT_TREE).model, test)}}
    base = output_dir(spark, "digit_forest_job", out)
    write_output(spark, digit_pixel_issues(spark, root), join_path(base, "quarantine"))
    support = F.array_max(vector_to_array("probability"))
    scored = write_output(spark, tree.predictions(model, run.new_images())
                          .select("image_id", "prediction", support.alias("support")), join_path(base, "scored"))
    save_report(spark, report, join_path(base, "report"))
    return scored


@releases_caches
def digit_tree_job(spark: SparkSession, root: str, impurity: str = "entropy",
                   max_depth: int = 5, max_bins: int = 5, out: str | None = None) -> DataFrame:
    """Validate, split, train the default tree, validate, test and classify new images."""
    run = DigitRun.prepare(spark, root)
    with stopwatch() as sw:
        f = run.fit(impurity, max_depth, max_bins)
        acc = tree.accuracy(f.model, run.split("validation"))
    report = {"counts": run.counts(), "params": [impurity, max_depth, max_bins],
              "validation": {"accuracy": acc, "seconds": sw()}}
    return _finish(spark, run, f.model, "digit_tree_job", out, report)


def _trials_frame(spark: SparkSession, trials: list[dict], with_best: bool) -> DataFrame:
    cols = ["trial_no", "sweep", "impurity", "max_depth", "max_bins", "accuracy", "seconds"]
    rows = [tuple(t[c] for c in cols) + ((t["best"],) if with_best else ()) for t in trials]
    return spark.createDataFrame(rows, TRIAL_SCHEMA + (", best boolean" if with_best else ""))


@releases_caches
def digit_tree_explore_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Three one-parameter tree sweeps on validation; the final model stays the default."""
    run = DigitRun.prepare(spark, root)
    trials = run_trials(run, EXPLORE_TRIALS)
    _finish(spark, run, trials[0]["model"], "digit_tree_explore_job", out,
            {"counts": run.counts()})
    return _trials_frame(spark, trials, with_best=False)


@releases_caches
def digit_tree_grid_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """A 32-trial grid on validation; the best trial is tested and classifies new images."""
    run = DigitRun.prepare(spark, root)
    trials = run_trials(run, GRID_TRIALS)
    best = best_trial(trials)
    for t in trials:
        t["best"] = t["trial_no"] == best["trial_no"]
    _finish(spark, run, best["model"], "digit_tree_grid_job", out,
            {"counts": run.counts(), "best_trial": best["trial_no"]})
    return _trials_frame(spark, trials, with_best=True)


# ---------------------------------------------------------------- expected results as DuckDB SQL

def _split_u(key: str) -> str:
    return f"(('0x' || substr(md5('42:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"


def _pixels_sql(cast: str | None = None) -> str:
    return ", ".join(c if cast is None else f"CAST({c} AS {cast})" for c in PIXELS)


VALID_IMAGE_SQL = " AND ".join(f"{c} BETWEEN 0 AND 255" for c in PIXELS)

DIGIT_EXAMPLES_SQL = f"""
SELECT image_id,
       CASE WHEN {_split_u('image_id')} < 0.8 THEN 'train'
            WHEN {_split_u('image_id')} < 0.9 THEN 'validation' ELSE 'test' END AS split,
       CAST(label AS DOUBLE) AS label, [{_pixels_sql('DOUBLE')}] AS features
FROM (SELECT DISTINCT * FROM digits)
WHERE {VALID_IMAGE_SQL}
"""

DIGIT_PIXEL_ISSUES_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, image_id, CAST(substr(name, 6) AS INTEGER) AS pixel, value
FROM (SELECT DISTINCT image_id, {_pixels_sql()} FROM {t})
     UNPIVOT INCLUDE NULLS (value FOR name IN ({_pixels_sql()}))
WHERE value IS NULL OR value < 0 OR value > 255""" for t in ("digits", "digits_new"))

RESHAPE_IMAGES_SQL = f"""
SELECT image_id, submitted_at,
       [{", ".join("[" + ", ".join(PIXELS[28 * r:28 * r + 28]) + "]" for r in range(28))}] AS image
FROM (SELECT DISTINCT * FROM digits_new)
"""

DECODE_DIGIT_LABELS_SQL = """
SELECT d.image_id, d.label, c.description
FROM (SELECT DISTINCT image_id, label FROM digits) d
LEFT JOIN (SELECT class_id, description FROM class_names WHERE task = 'digit') c
  ON c.class_id = d.label
"""
