"""Passenger task: mixed columns, a binary label and a linear SVM.

Preparation: one row per passenger, a key-hashed 8:1:1 split, nine features
[is_male, emb_c, emb_q, emb_other, pclass, age, sibsp, parch, fare] with age
filled by the train mean and fare by 0, then standardised with train
statistics. All fitted state comes from train rows in one aggregate, and new
rows are always scored with that state, never refitted.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.encoding import (binary_flag, category_code, description_map, fill_zero,
                                        fixed_indicators)
from tessera.functions.splits import three_way_split
from tessera.operators import metrics, svm
from tessera.plans.common import (class_descriptions, join_path, log, output_dir, persist,
                                  releases_caches, save_report, finished, stopwatch,
                                  write_output)
from tessera.sources.tables import drop_repeats, read_table

FEATURES = ["is_male", "emb_c", "emb_q", "emb_other", "pclass", "age", "sibsp", "parch", "fare"]
X = [f"x{i}" for i in range(len(FEATURES))]
RAW_COLUMNS = ["pclass", "name", "sex", "age", "sibsp", "parch", "ticket", "fare", "cabin",
               "embarked"]
DEFAULT_SVM = (3, 50.0, 1.0)


def encode(df: DataFrame) -> DataFrame:
    """Add the raw-field encodings: sex flag, port code, port indicators, zero-filled fare."""
    emb_c, emb_q, emb_other = fixed_indicators("embarked", ["C", "Q"])
    return df.withColumns({
        "is_male": binary_flag("sex", "male"),
        "port_code": category_code("embarked", {"C": 1, "Q": 2}, 3),
        "emb_c": emb_c, "emb_q": emb_q, "emb_other": emb_other,
        "fare_filled": fill_zero("fare"),
    })


MODEL_COLUMNS = ["passenger_id", "survived", "pclass", "sex", "age", "sibsp", "parch", "fare",
                 "embarked"]


def passengers(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Labelled passengers, one row per passenger_id (rows sharing an id are copies).

    With ``columns`` (including passenger_id) only those are read and de-duplicated.
    """
    raw = read_table(spark, root, "passengers")
    return drop_repeats(raw.select(*columns) if columns else raw)


def labelled_examples(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Encoded labelled passengers with their split and a double label."""
    return (encode(passengers(spark, root, MODEL_COLUMNS))
            .withColumn("split", three_way_split("passenger_id", seed))
            .withColumn("label", F.col("survived").cast("double")))


def filled_columns(age_fill: float) -> list[Column]:
    """The nine features as doubles, age filled with ``age_fill`` and fare with 0."""
    return [F.col("is_male").cast("double"), F.col("emb_c").cast("double"),
            F.col("emb_q").cast("double"), F.col("emb_other").cast("double"),
            F.col("pclass").cast("double"),
            F.coalesce(F.col("age").cast("double"), F.lit(float(age_fill))),
            F.col("sibsp").cast("double"), F.col("parch").cast("double"),
            F.col("fare_filled")]


@dataclass
class PassengerState:
    """State fitted on train rows: the age fill value and per-feature mean and deviation."""

    age_fill: float
    means: list[float]
    stddevs: list[float]

    @classmethod
    def fit(cls, train: DataFrame) -> PassengerState:
        """One aggregate over encoded train rows.

        The deviation of filled age needs no second pass: filling with the mean
        adds zero squared deviation, so it is sqrt(var_samp(age) * (n_age - 1) / (n - 1)).
        """
        cols = filled_columns(0.0)
        aggs = [F.count(F.lit(1)).alias("n"), F.avg("age").alias("age_mean"),
                F.count("age").alias("age_n"), F.var_samp("age").alias("age_var")]
        for i, c in enumerate(cols):
            if FEATURES[i] != "age":
                aggs += [F.avg(c).alias(f"m{i}"), F.stddev_samp(c).alias(f"s{i}")]
        row = train.agg(*aggs).first()
        if not row["n"]:
            raise ValueError("no train rows to fit the passenger features on")
        if row["age_mean"] is None:
            raise ValueError("age has no values in the train rows; cannot fill missing ages")
        n, age_n = row["n"], row["age_n"]
        means, sds = [], []
        for i, name in enumerate(FEATURES):
            if name == "age":
                means.append(float(row["age_mean"]))
                ss = (row["age_var"] or 0.0) * (age_n - 1)
                sds.append(math.sqrt(ss / (n - 1)) if n > 1 else None)
            else:
                means.append(row[f"m{i}"])
                sds.append(row[f"s{i}"])
        return cls(float(row["age_mean"]), means, sds)

    def feature_columns(self) -> list[Column]:
        return filled_columns(self.age_fill)

    def standardized_columns(self) -> list[Column]:
        """(x - mean) / stddev per feature, 0 where the deviation is 0 or undefined."""
        out = []
        for c, m, s in zip(self.feature_columns(), self.means, self.stddevs):
            out.append((c - F.lit(m)) / F.lit(s) if s else F.lit(0.0))
        return out

    def to_rows(self) -> list[tuple]:
        fills = {"age": self.age_fill, "fare": 0.0}
        return [(i, name, fills.get(name), self.means[i], self.stddevs[i])
                for i, name in enumerate(FEATURES)]


@dataclass
class PassengerRun:
    """Prepared passenger rows and fitted state shared by the queries of one run."""

    spark: SparkSession
    root: str
    examples: DataFrame
    state: PassengerState
    standardized: DataFrame

    @classmethod
    def prepare(cls, spark: SparkSession, root: str, seed: int = 42) -> PassengerRun:
        return cls.of(spark, root, labelled_examples(spark, root, seed))

    @classmethod
    def of(cls, spark: SparkSession, root: str, examples: DataFrame) -> PassengerRun:
        """A run over encoded examples with a label and their split."""
        # Collapse repeats once: the fit and the standardised table both read
        # the cached examples, then only the standardised table stays cached.
        examples = persist(examples)
        state = PassengerState.fit(examples.filter(F.col("split") == "train"))
        std = persist(examples.select("passenger_id", "split", "label",
                                      *[c.alias(x) for c, x in
                                        zip(state.standardized_columns(), X)]))
        std.count()
        examples.unpersist(blocking=False)
        return cls(spark, root, examples, state, std)

    def train_rows(self) -> DataFrame:
        """Standardised train rows as y in {-1, 1} and x0..x8.

        Read through the cached standardised table rather than cached a second
        time: each pass skips the other splits in memory, and the cache holds
        the rows once.
        """
        return (self.standardized.filter(F.col("split") == "train")
                .select((2 * F.col("label") - 1).alias("y"), *X))

    def scored(self, weights, splits: list[str] | None = None) -> DataFrame:
        margin, prediction = svm.predict_expr(weights, X)
        df = self.standardized
        if splits:
            df = df.filter(F.col("split").isin(*splits))
        return df.select("passenger_id", "split", "label", margin.alias("margin"),
                         prediction.alias("prediction"))

    def split_counts(self) -> dict[str, int]:
        rows = self.standardized.groupBy("split").count().collect()
        return {r["split"]: r["count"] for r in rows}

    def score_new(self, weights, descriptions: dict[int, str]) -> DataFrame:
        """Score the latest version of each new passenger with the train state."""
        current = encode(current_versions(read_table(self.spark, self.root, "passengers_new")))
        return score_encoded(current, self.state, weights, descriptions)


def score_columns(state: PassengerState, weights,
                  descriptions: dict[int, str]) -> tuple[Column, Column, Column]:
    """(margin, prediction, description) of encoded rows under fitted state and weights."""
    margin = None
    for w, c in zip(weights, state.standardized_columns()):
        term = F.lit(float(w)) * c
        margin = term if margin is None else margin + term
    prediction = F.when(margin > 0, F.lit(1)).otherwise(F.lit(0))
    description = F.element_at(description_map(descriptions), prediction)
    return margin, prediction, description


def score_encoded(encoded: DataFrame, state: PassengerState, weights,
                  descriptions: dict[int, str], keep: list[str] | None = None) -> DataFrame:
    """margin, prediction and description for encoded passenger rows."""
    margin, prediction, description = score_columns(state, weights, descriptions)
    keep = keep or ["passenger_id"]
    return encoded.select(*keep, margin.alias("margin"), prediction.alias("prediction"),
                          description.alias("description"))


def current_versions(new: DataFrame) -> DataFrame:
    """One row per passenger_id: the version with the greatest submitted_at.

    A grouped max over a struct led by submitted_at; the remaining fields
    break ties deterministically. Partial aggregation collapses a hot id on
    the map side before the shuffle.
    """
    rest = [c for c in new.columns if c not in ("passenger_id", "submitted_at")]
    latest = new.groupBy("passenger_id").agg(F.max(F.struct("submitted_at", *rest)).alias("v"))
    return latest.select("passenger_id", *[F.col(f"v.{c}").alias(c)
                                           for c in ["submitted_at", *rest]])


def auc_table(scored: DataFrame, group: str = "split") -> DataFrame:
    """Rows, positives, hard AUC (one aggregate) and exact margin AUC per group."""
    y, pred = F.col("label"), F.col("prediction")
    counts = scored.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *metrics.hard_auc_columns(y, pred))
    both = (F.col("_pos") > 0) & (F.col("_neg") > 0)
    hard = counts.select(group, "n_rows", F.col("_pos").cast("bigint").alias("n_pos"),
                         F.when(both, (F.col("_tp") / F.col("_pos")
                                       + F.col("_tn") / F.col("_neg")) / 2).alias("auc_hard"))
    margin = metrics.margin_auc(scored, [group])
    return hard.join(margin, group)


def evaluate(run: PassengerRun, weights, split: str) -> dict:
    row = auc_table(run.scored(weights, [split])).first()
    if row is None:
        return {"n_rows": 0, "n_pos": 0, "auc_hard": None, "auc_margin": None}
    return row.asDict()


# ---------------------------------------------------------------- queries

@releases_caches
def passenger_features(spark: SparkSession, root: str) -> DataFrame:
    """Split-tagged labelled rows with the nine encoded, imputed, unscaled features."""
    examples = labelled_examples(spark, root)
    state = PassengerState.fit(examples.filter(F.col("split") == "train"))
    return examples.select("passenger_id", "split", "label",
                           F.array(*state.feature_columns()).alias("features"))


@releases_caches
def passenger_fit_state(spark: SparkSession, root: str) -> DataFrame:
    """Fill values, means and sample deviations fitted on train rows."""
    state = PassengerState.fit(labelled_examples(spark, root).filter(F.col("split") == "train"))
    schema = "position int, feature string, fill_value double, mean double, stddev double"
    return spark.createDataFrame(state.to_rows(), schema)


@releases_caches
def passenger_standardized(spark: SparkSession, root: str) -> DataFrame:
    """Features standardised with train statistics, for every split."""
    examples = labelled_examples(spark, root)
    state = PassengerState.fit(examples.filter(F.col("split") == "train"))
    return examples.select("passenger_id", "split", "label",
                           F.array(*state.standardized_columns()).alias("features"))


@releases_caches
def passenger_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Per passenger: sex flag, port code, port indicators and zero-filled fare."""
    return encode(passengers(spark, root, MODEL_COLUMNS)).select(
        "passenger_id", "is_male", "port_code", "emb_c", "emb_q", "emb_other", "fare_filled")


@releases_caches
def passenger_group_rates(spark: SparkSession, root: str) -> DataFrame:
    """Survival share and mean fare per (sex flag, class, port code)."""
    return (encode(passengers(spark, root, MODEL_COLUMNS))
            .groupBy("is_male", "pclass", "port_code")
            .agg(F.count(F.lit(1)).alias("n_passengers"),
                 F.avg(F.col("survived").cast("double")).alias("survival_share"),
                 F.avg("fare_filled").alias("mean_fare")))


TITLE_PATTERN = r",\s*([^.,]+)\."


@releases_caches
def passenger_title_rates(spark: SparkSession, root: str) -> DataFrame:
    """Passengers, survival share and mean present age per title in the name.

    Names read "Surname, Title. Given"; the title is the text after the first
    comma up to the next full stop, trimmed. Names without one give no title
    (a null row). Titles are few, and the grouped aggregate combines map-side.
    """
    df = passengers(spark, root, ["passenger_id", "name", "survived", "age"])
    title = F.trim(F.regexp_extract("name", TITLE_PATTERN, 1))
    return (df.withColumn("title", F.when(title != "", title))
            .groupBy("title")
            .agg(F.count(F.lit(1)).alias("n_passengers"),
                 F.avg(F.col("survived").cast("double")).alias("survival_share"),
                 F.avg("age").alias("mean_age")))


@releases_caches
def passenger_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n passengers with the smallest ids (a top-n, not a full sort)."""
    return passengers(spark, root).orderBy("passenger_id").limit(n)


@releases_caches
def passenger_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, present values and mean of present numeric values, per passenger column."""
    from tessera.plans.profile import column_profile
    return column_profile(passengers(spark, root))


@releases_caches
def passenger_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of age and fare per class, over non-null values."""
    long = passengers(spark, root, ["passenger_id", "pclass", "age", "fare"]).select(
        "pclass", F.explode(F.array(
            F.struct(F.lit("age").alias("column_name"), F.col("age").alias("v")),
            F.struct(F.lit("fare").alias("column_name"), F.col("fare").alias("v")))).alias("e")) \
        .select("pclass", "e.column_name", "e.v").filter(F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy)
    return (long.groupBy("pclass", "column_name")
            .agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
            .select("pclass", "column_name", "n_values", F.col("q")[0].alias("q25"),
                    F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")))


@releases_caches
def passenger_current_version(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of each resubmitted passenger: the upsert view of new rows."""
    return current_versions(read_table(spark, root, "passengers_new"))


@releases_caches
def svm_train(spark: SparkSession, root: str, iterations: int = 3, step: float = 50.0,
              reg: float = 1.0) -> DataFrame:
    """Weights of the SVM trained on standardised train rows."""
    run = PassengerRun.prepare(spark, root)
    w, t = svm.train(run.train_rows(), X, iterations, step, reg)
    norm = float(np.linalg.norm(w))
    rows = [(i, FEATURES[i], float(w[i]), float(w[i] / norm) if norm else 0.0, t)
            for i in range(len(FEATURES))]
    return spark.createDataFrame(
        rows, "position int, feature string, weight double, unit_weight double, "
              "iterations_run int")


@releases_caches
def svm_iteration_trace(spark: SparkSession, root: str, step: float = 100.0, reg: float = 1.0,
                        iterations: int = 25) -> DataFrame:
    """|w| and train (TPR + TNR)/2 after each iteration, without early stopping."""
    run = PassengerRun.prepare(spark, root)
    rows = run.train_rows()
    path = svm.train_paths(rows, X, [(step, reg)], iterations, early_stop=False)[0]
    aucs = svm.hard_aucs(rows, path.history, X)
    out = [(t, float(np.linalg.norm(w)), auc, svm.diverges(step, reg))
           for t, (w, auc) in enumerate(zip(path.history, aucs), start=1)]
    return spark.createDataFrame(out, "t int, norm double, train_auc_hard double, "
                                      "diverging boolean")


@releases_caches
def svm_predict(spark: SparkSession, root: str) -> DataFrame:
    """Margin and 0/1 prediction of the default SVM for every passenger row."""
    run = PassengerRun.prepare(spark, root)
    w, _ = svm.train(run.train_rows(), X, *DEFAULT_SVM)
    return finished(spark, run.scored(w))


@releases_caches
def svm_auc(spark: SparkSession, root: str) -> DataFrame:
    """Hard and margin AUC of the default SVM on validation and test rows."""
    run = PassengerRun.prepare(spark, root)
    w, _ = svm.train(run.train_rows(), X, *DEFAULT_SVM)
    return finished(spark, auc_table(run.scored(w, ["validation", "test"])))


@releases_caches
def approx_margin_auc(spark: SparkSession, root: str) -> DataFrame:
    """Margin AUC from a quantile histogram, without sorting the scores."""
    run = PassengerRun.prepare(spark, root)
    w, _ = svm.train(run.train_rows(), X, *DEFAULT_SVM)
    scored = run.scored(w, ["validation", "test"])
    counts = scored.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))
    approx = metrics.approx_margin_auc(scored, ["split"])
    return finished(spark, counts.join(approx, "split")
                        .select("split", "n_rows", "auc_margin_approx"))


@releases_caches
def svm_roc_points(spark: SparkSession, root: str, split: str = "validation") -> DataFrame:
    """ROC curve of the default SVM's margins: one point per distinct margin.

    At threshold m a row is predicted positive when its margin is at least m;
    tpr and fpr are the shares of positives and negatives so predicted. The curve
    starts at (0, 0) with an infinite threshold. Counts below each threshold come from ordered prefix sums, not a global sort.
    """
    from tessera.operators.ordered import sums_before
    run = PassengerRun.prepare(spark, root)
    w, _ = svm.train(run.train_rows(), X, *DEFAULT_SVM)
    per = (run.scored(w, [split]).groupBy("margin")
           .agg(F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).alias("pos"),
                F.sum(F.when(F.col("label") == 0, 1).otherwise(0)).alias("neg")))
    totals = per.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).first()
    p, n = totals["p"] or 0, totals["n"] or 0
    start = spark.createDataFrame([(float("inf"), p, n)], "margin double, pos_before long, neg_before long")
    ranked = sums_before(per, [], "margin", ["pos", "neg"]).select("margin", "pos_before", "neg_before")
    return ranked.unionByName(start).select(
        F.col("margin").alias("threshold"),
        ((F.lit(p) - F.col("pos_before")) / F.lit(p) if p else F.lit(None).cast("double"))
        .alias("tpr"),
        ((F.lit(n) - F.col("neg_before")) / F.lit(n) if n else F.lit(None).cast("double"))
        .alias("fpr"))


THRESHOLDS = tuple(k / 16 for k in range(-32, 33))


@releases_caches
def passenger_svm_threshold_scan(spark: SparkSession, root: str,
                                 thresholds: tuple[float, ...] = THRESHOLDS) -> DataFrame:
    """Validation rates of the default SVM at a list of margin cuts, to choose one.

    Thresholds are in units of the weights' length. Rows are counted by the
    number of cuts that their margin exceeds, in one pass.
    """
    run = PassengerRun.prepare(spark, root)
    w, _ = svm.train(run.train_rows(), X, *DEFAULT_SVM)
    order = sorted(set(thresholds))
    cuts = [t * float(np.linalg.norm(w)) for t in order]
    above = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: F.col("margin") > c))
    counts = {(r["above"], r["label"]): r["count"] for r in run.scored(w, ["validation"])
              .groupBy(above.alias("above"), F.col("label").cast("int").alias("label"))
              .count().collect()}
    pos, neg = (sum(n for (_, label), n in counts.items() if label == y) for y in (1, 0))
    rows = []
    for i, (t, cut) in enumerate(zip(order, cuts)):
        tpr = sum(n for (a, y), n in counts.items() if y == 1 and a > i) / pos if pos else None
        tnr = sum(n for (a, y), n in counts.items() if y == 0 and a <= i) / neg if neg else None
        rows.append((t, cut, tpr, tnr, (tpr + tnr) / 2 if pos and neg else None))
    best = min((r for r in rows if r[4] is not None),
               key=lambda r: (-round(r[4], 6), abs(r[0]), r[0]), default=None)
    return spark.createDataFrame(
        [(*r, r is best) for r in rows],
        "threshold double, margin_cut double, tpr double, tnr double, auc_hard double, best boolean")


@releases_caches
def svm_trial(spark: SparkSession, root: str, iterations: int = 3, step: float = 50.0,
              reg: float = 1.0) -> DataFrame:
    """One trial: train with the given parameters and evaluate on validation rows."""
    run = PassengerRun.prepare(spark, root)
    counts = run.split_counts()
    with stopwatch() as sw:
        w, _ = svm.train(run.train_rows(), X, iterations, step, reg)
        m = evaluate(run, w, "validation")
    return spark.createDataFrame(
        [(iterations, float(step), float(reg), counts.get("train", 0),
          counts.get("validation", 0), m["auc_hard"], m["auc_margin"], sw())],
        "iterations int, step double, reg double, n_train bigint, n_validation bigint, "
        "auc_hard double, auc_margin double, seconds double")


# ---------------------------------------------------------------- jobs

EXPLORE_TRIALS = ([("default", *DEFAULT_SVM)]
                  + [("iterations", t, 100.0, 1.0) for t in (1, 3, 5, 15, 25)]
                  + [("step", 25, s, 1.0) for s in (10.0, 50.0, 100.0, 200.0)]
                  + [("reg", 25, 100.0, r) for r in (0.01, 0.1, 1.0)])

GRID_TRIALS = ([("default", *DEFAULT_SVM)]
               + [("grid", t, s, r) for t in (1, 3, 5, 15, 25)
                  for s in (10.0, 50.0, 100.0, 200.0) for r in (0.01, 0.1, 1.0)])

TRIAL_SCHEMA = ("trial_no int, sweep string, iterations int, step double, reg double, "
                "auc_hard double, auc_margin double, seconds double")


def run_trials(run: PassengerRun, trials: list[tuple]) -> tuple[list[dict], dict]:
    """Train every trial on shared paths and score them all on validation rows.

    Returns one dict per trial (with its weights) in trial order. A trial's
    ``seconds`` run from the start of training to its last iteration, plus its
    share of the scoring.
    """
    settings = sorted({(s, r) for _, _, s, r in trials})
    with stopwatch() as train_time:
        paths = svm.train_paths(run.train_rows(), X, settings, max(t for _, t, _, _ in trials))
    by_setting = {(p.step, p.reg): p for p in paths}
    out = []
    for no, (sweep, t, s, r) in enumerate(trials):
        path = by_setting[(float(s), float(r))]
        w, ran = path.weights_at(t)
        out.append({"trial_no": no, "sweep": sweep, "iterations": t, "step": float(s),
                    "reg": float(r), "weights": w, "iterations_run": ran,
                    "seconds": path.seconds[ran - 1]})
    # Trials that end with the same weights are scored once.
    distinct = {o["weights"].tobytes(): o["weights"] for o in out}
    with stopwatch() as score_time:
        rows = run.standardized.filter(F.col("split") == "validation")
        hard = dict(zip(distinct, svm.hard_aucs(
            rows.select((2 * F.col("label") - 1).alias("y"), *X), list(distinct.values()), X)))
        margins = F.expr("array(" + ", ".join(
            f"named_struct('no', {no}, 'margin', {svm.margin_sql(w, X)})"
            for no, w in enumerate(distinct.values())) + ")")
        found = {r["no"]: r["auc_margin"] for r in metrics.margin_auc(
            rows.select("label", F.inline(margins)), ["no"]).collect()}
        margin = {key: found.get(no) for no, key in enumerate(distinct)}
    for o in out:
        key = o["weights"].tobytes()
        o.update(auc_hard=hard[key], auc_margin=margin[key],
                 seconds=o["seconds"] + score_time() / len(distinct))
    return out, {"train_seconds": train_time(), "score_seconds": score_time()}


def best_trial(trials: list[dict], sweep: str = "grid", metric: str = "auc_hard") -> dict:
    """Highest metric rounded to 6 places; a tie goes to the earliest trial."""
    candidates = [t for t in trials if t["sweep"] == sweep and t[metric] is not None]
    if not candidates:
        candidates = [t for t in trials if t["sweep"] == sweep]
    return min(candidates, key=lambda t: (-(round(t[metric], 6) if t[metric] is not None
                                            else -math.inf), t["trial_no"]))


def _finish(spark: SparkSession, run: PassengerRun, weights, job: str, out: str | None,
            report: dict) -> DataFrame:
    test = evaluate(run, weights, "test")
    report["test"] = {"auc_hard": test["auc_hard"], "auc_margin": test["auc_margin"]}
    descriptions = class_descriptions(spark, run.root, "passenger")
    base = output_dir(spark, job, out)
    scored = write_output(spark, run.score_new(weights, descriptions)
                          .select("passenger_id", "margin", "prediction", "description"),
                          join_path(base, "scored"))
    save_report(spark, report, join_path(base, "report"))
    return scored


@releases_caches
def passenger_svm_job(spark: SparkSession, root: str, iterations: int = 3, step: float = 50.0,
                      reg: float = 1.0, out: str | None = None) -> DataFrame:
    """Prepare, split, train the default SVM, validate, test and score new passengers."""
    run = PassengerRun.prepare(spark, root)
    counts = run.split_counts()
    if svm.diverges(step, reg):
        log.warning("step*reg = %s > 2: the SVM weights diverge and flip sign", step * reg)
    with stopwatch() as sw:
        w, ran = svm.train(run.train_rows(), X, iterations, step, reg)
        val = evaluate(run, w, "validation")
    report = {"counts": counts, "params": [iterations, step, reg], "iterations_run": ran,
              "validation": {"auc_hard": val["auc_hard"], "auc_margin": val["auc_margin"],
                             "seconds": sw()},
              "diverging": svm.diverges(step, reg)}
    return _finish(spark, run, w, "passenger_svm_job", out, report)


def _trials_frame(spark: SparkSession, trials: list[dict], with_best: bool) -> DataFrame:
    cols = ["trial_no", "sweep", "iterations", "step", "reg", "auc_hard", "auc_margin", "seconds"]
    schema = TRIAL_SCHEMA + (", best boolean" if with_best else "")
    rows = [tuple(t[c] for c in cols) + ((t["best"],) if with_best else ()) for t in trials]
    return spark.createDataFrame(rows, schema)


@releases_caches
def passenger_svm_explore_job(spark: SparkSession, root: str,
                              out: str | None = None) -> DataFrame:
    """Three one-parameter sweeps on validation; the final model stays the default."""
    run = PassengerRun.prepare(spark, root)
    trials, timing = run_trials(run, EXPLORE_TRIALS)
    report = {"counts": run.split_counts(), "timing": timing}
    _finish(spark, run, trials[0]["weights"], "passenger_svm_explore_job", out, report)
    return _trials_frame(spark, trials, with_best=False)


@releases_caches
def passenger_svm_grid_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """A 60-trial grid on validation; the best trial is tested and scores new passengers."""
    run = PassengerRun.prepare(spark, root)
    trials, timing = run_trials(run, GRID_TRIALS)
    best = best_trial(trials)
    for t in trials:
        t["best"] = t["trial_no"] == best["trial_no"]
    report = {"counts": run.split_counts(), "timing": timing, "best_trial": best["trial_no"]}
    _finish(spark, run, best["weights"], "passenger_svm_grid_job", out, report)
    return _trials_frame(spark, trials, with_best=True)


# ---------------------------------------------------------------- expected results as DuckDB SQL
# Each constant states what one query returns, over the raw tables registered as
# views under their own names; tests compare the query with it.

SPLIT_UNIT_SQL = "(('0x' || substr(md5('42:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"


def _split_sql(key: str) -> str:
    u = SPLIT_UNIT_SQL.format(key=key)
    return (f"CASE WHEN {u} < 0.8 THEN 'train' WHEN {u} < 0.9 THEN 'validation' "
            f"ELSE 'test' END")


ENCODED_PASSENGERS_SQL = f"""
enc AS (
  SELECT passenger_id, survived, pclass, fare, {_split_sql('passenger_id')} AS split,
         CAST(survived AS DOUBLE) AS label,
         CASE WHEN sex = 'male' THEN 1 ELSE 0 END AS is_male,
         CASE WHEN embarked = 'C' THEN 1 WHEN embarked = 'Q' THEN 2 ELSE 3 END AS port_code,
         CASE WHEN embarked = 'C' THEN 1 ELSE 0 END AS emb_c,
         CASE WHEN embarked = 'Q' THEN 1 ELSE 0 END AS emb_q,
         CASE WHEN embarked IS NOT NULL AND embarked <> '' AND embarked NOT IN ('C', 'Q')
              THEN 1 ELSE 0 END AS emb_other,
         age, sibsp, parch, COALESCE(fare, 0.0) AS fare_filled
  FROM (SELECT DISTINCT * FROM passengers)
),
feat AS (
  SELECT passenger_id, split, label,
         CAST(is_male AS DOUBLE) AS f0, CAST(emb_c AS DOUBLE) AS f1, CAST(emb_q AS DOUBLE) AS f2,
         CAST(emb_other AS DOUBLE) AS f3, CAST(pclass AS DOUBLE) AS f4,
         COALESCE(age, (SELECT avg(age) FROM enc WHERE split = 'train')) AS f5,
         CAST(sibsp AS DOUBLE) AS f6, CAST(parch AS DOUBLE) AS f7, fare_filled AS f8
  FROM enc
),
stats AS (
  SELECT {", ".join(f"avg(f{i}) AS m{i}, stddev_samp(f{i}) AS s{i}" for i in range(9))}
  FROM feat WHERE split = 'train'
),
std AS (
  SELECT passenger_id, split, label,
         {", ".join(f"CASE WHEN COALESCE(s{i}, 0) = 0 THEN 0.0 ELSE (f{i} - m{i}) / s{i} END AS x{i}"
                    for i in range(9))}
  FROM feat, stats
)"""

PASSENGER_FEATURES_SQL = f"""
WITH {ENCODED_PASSENGERS_SQL}
SELECT passenger_id, split, label, [{", ".join(f"f{i}" for i in range(9))}] AS features FROM feat
"""

PASSENGER_FIT_STATE_SQL = f"""
WITH {ENCODED_PASSENGERS_SQL}
""" + "\nUNION ALL\n".join(
    f"SELECT {i} AS position, '{name}' AS feature, "
    + ("(SELECT avg(age) FROM enc WHERE split = 'train')" if name == "age"
       else "0.0" if name == "fare" else "CAST(NULL AS DOUBLE)")
    + f" AS fill_value, m{i} AS mean, s{i} AS stddev FROM stats"
    for i, name in enumerate(FEATURES))

PASSENGER_STANDARDIZED_SQL = f"""
WITH {ENCODED_PASSENGERS_SQL}
SELECT passenger_id, split, label, [{", ".join(f"x{i}" for i in range(9))}] AS features FROM std
"""

PASSENGER_ENCODINGS_SQL = f"""
WITH {ENCODED_PASSENGERS_SQL}
SELECT passenger_id, is_male, port_code, emb_c, emb_q, emb_other, fare_filled FROM enc
"""

PASSENGER_GROUP_RATES_SQL = f"""
WITH {ENCODED_PASSENGERS_SQL}
SELECT is_male, pclass, port_code, count(*) AS n_passengers,
       avg(CAST(survived AS DOUBLE)) AS survival_share, avg(fare_filled) AS mean_fare
FROM enc GROUP BY is_male, pclass, port_code
"""

PASSENGER_PREVIEW_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM passengers) ORDER BY passenger_id LIMIT 10
"""

PASSENGER_COLUMN_PROFILE_SQL = "WITH p AS (SELECT DISTINCT * FROM passengers)\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) AS n_rows, "
        + (f"count({c}) AS n_present, avg(CAST({c} AS DOUBLE)) AS mean FROM p" if t == "num"
           else f"count(CASE WHEN {c} <> '' THEN 1 END) AS n_present, "
                f"CAST(NULL AS DOUBLE) AS mean FROM p")
        for c, t in [("passenger_id", "num"), ("survived", "num"), ("pclass", "num"),
                     ("name", "text"), ("sex", "text"), ("age", "num"), ("sibsp", "num"),
                     ("parch", "num"), ("ticket", "text"), ("fare", "num"), ("cabin", "text"),
                     ("embarked", "text")])

PASSENGER_CURRENT_VERSION_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM passengers_new)
QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY submitted_at DESC) = 1
"""


def unrolled_svm_sql(iterations: int = 3, step: float = 50.0, reg: float = 1.0) -> str:
    """CTEs w0..wT applying the SVM update T times (no early stopping)."""
    parts = [f"tr AS (SELECT 2 * label - 1 AS y, {', '.join(f'x{i}' for i in range(9))} "
             f"FROM std WHERE split = 'train')",
             "w0 AS (SELECT " + ", ".join(f"0.0::DOUBLE AS w{i}" for i in range(9)) + ")"]
    for t in range(1, iterations + 1):
        eta = step / math.sqrt(t)
        dot = " + ".join(f"w.w{i} * tr.x{i}" for i in range(9))
        parts.append(f"g{t} AS MATERIALIZED (SELECT " + ", ".join(
            f"avg(CASE WHEN tr.y * ({dot}) < 1 THEN -tr.y * tr.x{i} ELSE 0.0 END) AS g{i}"
            for i in range(9)) + f" FROM tr, w{t - 1} AS w)")
        parts.append(f"w{t} AS MATERIALIZED (SELECT " + ", ".join(
            f"w.w{i} * (1 - {eta!r} * {reg!r}) - {eta!r} * g.g{i} AS w{i}" for i in range(9))
            + f" FROM w{t - 1} AS w, g{t} AS g)")
    return ",\n".join(parts)


SVM_TRAIN_SQL = f"""
WITH {ENCODED_PASSENGERS_SQL},
{unrolled_svm_sql()},
norm AS (SELECT sqrt({" + ".join(f"w{i} * w{i}" for i in range(9))}) AS n FROM w3)
""" + "\nUNION ALL\n".join(
    f"SELECT {i} AS position, '{name}' AS feature, w{i} AS weight, "
    f"CASE WHEN n = 0 THEN 0.0 ELSE w{i} / n END AS unit_weight, 3 AS iterations_run "
    f"FROM w3, norm" for i, name in enumerate(FEATURES))

SVM_AUC_SQL = f"""
WITH {ENCODED_PASSENGERS_SQL},
{unrolled_svm_sql()},
scored AS (
  SELECT s.split, s.label, {" + ".join(f"w.w{i} * s.x{i}" for i in range(9))} AS margin
  FROM std AS s, w3 AS w WHERE s.split IN ('validation', 'test')
),
pairs AS (
  SELECT p.split, sum(CASE WHEN p.margin > n.margin THEN 1.0
                           WHEN p.margin = n.margin THEN 0.5 ELSE 0.0 END) AS u
  FROM scored p JOIN scored n ON p.split = n.split AND p.label = 1 AND n.label = 0
  GROUP BY p.split
),
counts AS (
  SELECT split, count(*) AS n_rows, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS n_pos,
         sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS n_neg,
         sum(CASE WHEN label = 1 AND margin > 0 THEN 1 ELSE 0 END) AS tp,
         sum(CASE WHEN label = 0 AND NOT margin > 0 THEN 1 ELSE 0 END) AS tn
  FROM scored GROUP BY split
)
SELECT c.split, c.n_rows, CAST(c.n_pos AS BIGINT) AS n_pos,
       CASE WHEN c.n_pos > 0 AND c.n_neg > 0
            THEN (c.tp / c.n_pos + c.tn / c.n_neg) / 2 END AS auc_hard,
       CASE WHEN c.n_pos > 0 AND c.n_neg > 0
            THEN COALESCE(p.u, 0) / (c.n_pos * c.n_neg) END AS auc_margin
FROM counts c LEFT JOIN pairs p ON c.split = p.split
"""


SVM_ROC_POINTS_SQL = f"""
WITH {ENCODED_PASSENGERS_SQL},
{unrolled_svm_sql()},
scored AS (
  SELECT s.label, {" + ".join(f"w.w{i} * s.x{i}" for i in range(9))} AS margin
  FROM std AS s, w3 AS w WHERE s.split = 'validation'
),
per AS (SELECT margin, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
               sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS neg FROM scored GROUP BY margin
        UNION ALL SELECT 'infinity'::DOUBLE, 0, 0),
tot AS (SELECT sum(pos) AS p, sum(neg) AS n FROM per)
SELECT margin AS threshold,
       (SELECT sum(pos) FROM per q WHERE q.margin >= per.margin) / (SELECT p FROM tot) AS tpr,
       (SELECT sum(neg) FROM per q WHERE q.margin >= per.margin) / (SELECT n FROM tot) AS fpr
FROM per
"""

SVM_PREDICT_SQL = f"""
WITH {ENCODED_PASSENGERS_SQL},
{unrolled_svm_sql()}
SELECT s.passenger_id, s.split, s.label,
       {" + ".join(f"w.w{i} * s.x{i}" for i in range(9))} AS margin,
       CASE WHEN {" + ".join(f"w.w{i} * s.x{i}" for i in range(9))} > 0 THEN 1 ELSE 0 END
         AS prediction
FROM std AS s, w3 AS w
"""

PASSENGER_TITLE_RATES_SQL = """
SELECT NULLIF(trim(regexp_extract(name, ',\\s*([^.,]+)\\.', 1)), '') AS title,
       count(*) AS n_passengers, avg(CAST(survived AS DOUBLE)) AS survival_share,
       avg(age) AS mean_age
FROM (SELECT DISTINCT passenger_id, name, survived, age FROM passengers)
GROUP BY 1
"""
