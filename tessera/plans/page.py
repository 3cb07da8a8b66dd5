"""Page task: web pages with '?' sentinels, a learned category and a network.

Rows holding the '?' sentinel in any text column are dropped (true nulls
stay), the category is one-hot encoded with a vocabulary learned on train
rows, an 80/20 key-hashed split separates train and test, and every feature
is min-max scaled with train statistics. The last tenth of train rows in key
order is held out to validate the network during training.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.encoding import learned_indicators, url_host
from tessera.functions.splits import two_way_split
from tessera.operators import metrics, mlp
from tessera.operators.ordered import kth_smallest
from tessera.plans.common import (join_path, log, output_dir, persist, releases_caches,
                                  save_report, finished, write_output)
from tessera.sources.tables import drop_repeats, read_table

SENTINEL = "?"
CATEGORY = "alchemy_category"
# Numeric feature columns in table order, read as doubles.
NUMERIC = ["alchemy_category_score", "avglinksize", "commonlinkratio_1", "commonlinkratio_2",
           "commonlinkratio_3", "commonlinkratio_4", "compression_ratio", "embed_ratio",
           "framebased", "frametagratio", "hasdomainlink", "html_ratio", "image_ratio",
           "is_news", "lengthylinkdomain", "linkwordscore", "news_front_page",
           "non_markup_alphanum_characters", "numberoflinks", "numwords_in_url",
           "parametrizedlinkratio", "spelling_errors_ratio"]


def pages(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """One row per urlid (rows sharing an id are copies).

    With ``columns`` (which must include urlid) only those columns are read and
    de-duplicated, so wide text such as the boilerplate is never shuffled.
    """
    raw = read_table(spark, root, "page_features")
    return drop_repeats(raw.select(*columns) if columns else raw)


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def drop_sentinel_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows where any text column is exactly '?'; a null is not '?'."""
    cols = columns if columns is not None else text_columns(df)
    hit = None
    for c in cols:
        e = F.col(c).eqNullSafe(F.lit(SENTINEL))
        hit = e if hit is None else hit | e
    return df if hit is None else df.filter(~hit)


def kept_pages(spark: SparkSession, root: str, seed: int = 42,
               columns: list[str] | None = None) -> DataFrame:
    """Pages without sentinels, one per urlid, with their split.

    With ``columns`` (which must include urlid) only those are de-duplicated.

    The sentinel test runs on the scan before repeats are collapsed (copies
    share their sentinels), so dropped rows and the text columns only the
    test reads never reach the shuffle.
    """
    raw = read_table(spark, root, "page_features")
    kept = drop_sentinel_rows(raw)
    kept = kept.select(*columns) if columns else kept.drop("boilerplate")
    return drop_repeats(kept).withColumn("split", two_way_split("urlid", seed))


def learn_vocabulary(train: DataFrame, column: str = CATEGORY) -> list[str]:
    """Distinct non-null values of train rows in code-point order.

    Each value becomes a feature of its own, so the plan has to know them all.
    """
    rows = train.select(column).filter(F.col(column).isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def indicator_names(vocabulary: list[str]) -> list[str]:
    return [f"{CATEGORY}_{v}" for v in vocabulary]


@dataclass
class PagePrep:
    """Vocabulary and min-max state fitted on train rows."""

    vocabulary: list[str]
    mins: list[float | None]
    maxs: list[float | None]

    @property
    def names(self) -> list[str]:
        return NUMERIC + indicator_names(self.vocabulary)

    @staticmethod
    def raw_columns(vocabulary: list[str]):
        return ([F.col(c).try_cast("double") for c in NUMERIC]
                + learned_indicators(CATEGORY, vocabulary))

    @classmethod
    def fit(cls, train: DataFrame) -> PagePrep:
        vocab = learn_vocabulary(train)
        cols = cls.raw_columns(vocab)
        row = train.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)],
                        *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
        return cls(vocab, [row[f"lo{i}"] for i in range(len(cols))],
                   [row[f"hi{i}"] for i in range(len(cols))])

    def scaled_columns(self):
        """(x - min) / (max - min); 0 where max = min; nulls stay null; no clipping."""
        out = []
        for c, lo, hi in zip(self.raw_columns(self.vocabulary), self.mins, self.maxs):
            if lo is None or hi is None:
                out.append(F.lit(None).cast("double"))
            elif hi == lo:
                out.append(F.when(c.isNotNull(), F.lit(0.0)))
            else:
                out.append((c - F.lit(lo)) / F.lit(hi - lo))
        return out


@dataclass
class PageRun:
    spark: SparkSession
    root: str
    prep: PagePrep
    rows: DataFrame  # urlid, split, label, features (scaled)

    @classmethod
    def prepare(cls, spark: SparkSession, root: str, seed: int = 42) -> PageRun:
        # Filter and collapse repeats once; the vocabulary, the min-max pass and
        # the prepared rows all read the cached pages.
        kept = persist(kept_pages(spark, root, seed, ["urlid", "label", CATEGORY, *NUMERIC]))
        prep = PagePrep.fit(kept.filter(F.col("split") == "train"))
        rows = persist(kept.select("urlid", "split",
                                   F.col("label").cast("double").alias("label"),
                                   F.array(*prep.scaled_columns()).alias("features")))
        rows.count()
        kept.unpersist(blocking=False)
        return cls(spark, root, prep, rows)

    def counts(self) -> dict[str, int]:
        c = {r["split"]: r["count"] for r in self.rows.groupBy("split").count().collect()}
        c["total"] = sum(c.values())
        return c

    def holdout(self, fraction: float = 0.1) -> DataFrame:
        return tail_holdout(self.rows.filter(F.col("split") == "train"), "urlid", fraction)


def holdout_cut(train: DataFrame, key: str, fraction: float = 0.1):
    """The smallest key of the holdout: the key of 0-based rank floor((1 - fraction) * n)
    in key order, or None when the holdout is empty."""
    return kth_smallest(train, key, lambda n: math.floor((1 - fraction) * n))


def holdout_role(key: str, cut):
    """'validation' for keys at or above the cut, else 'fit'."""
    if cut is None:
        return F.lit("fit")
    return F.when(F.col(key) >= F.lit(cut), F.lit("validation")).otherwise(F.lit("fit"))


def tail_holdout(train: DataFrame, key: str, fraction: float = 0.1) -> DataFrame:
    """Role 'validation' for rows whose 0-based rank in key order is at least
    floor((1 - fraction) * n), else 'fit'. The cut key is found from range
    bucket counts, so no global sort runs and no join is needed."""
    cut = holdout_cut(train, key, fraction)
    return train.select(key, holdout_role(key, cut).alias("role")).distinct()


def no_null_feature():
    return ~F.exists(F.col("features"), lambda x: x.isNull())


# ---------------------------------------------------------------- queries

@releases_caches
def page_sentinel_filter(spark: SparkSession, root: str) -> DataFrame:
    """Pages without the '?' sentinel in any text column, with category and label."""
    return kept_pages(spark, root, columns=["urlid", CATEGORY, "label"]).select("urlid", CATEGORY, "label")


@releases_caches
def page_category_indicators(spark: SparkSession, root: str) -> DataFrame:
    """One row per (kept page, vocabulary value) with the 0/1 indicator."""
    kept = kept_pages(spark, root, columns=["urlid", CATEGORY])
    vocab = learn_vocabulary(kept.filter(F.col("split") == "train"))
    entries = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(n).alias("indicator_name"),
                                 ind.alias("value"))
                        for i, (n, ind) in enumerate(zip(indicator_names(vocab),
                                                         learned_indicators(CATEGORY, vocab)))])
    return kept.select("urlid", F.explode(entries).alias("e")).select(
        "urlid", "e.position", "e.indicator_name", "e.value")


@releases_caches
def page_prep_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Filter sentinels, encode the category, split 80/20 and min-max scale.

    Writes the prepared rows and a report of the split counts (total = train +
    test) and the feature width, which follows from the learned vocabulary.
    """
    run = PageRun.prepare(spark, root)
    counts = run.counts()
    report = {"counts": counts, "width": len(run.prep.names),
              "vocabulary": run.prep.vocabulary, "features": run.prep.names}
    base = output_dir(spark, "page_prep_job", out)
    prepared = write_output(spark, run.rows, join_path(base, "prepared"))
    save_report(spark, report, join_path(base, "report"))
    log.info("page rows: %s; feature width %d from a vocabulary of %d",
             counts, len(run.prep.names), len(run.prep.vocabulary))
    return prepared


@releases_caches
def page_minmax_stats(spark: SparkSession, root: str) -> DataFrame:
    """Min and max of every unscaled feature over train rows."""
    kept = kept_pages(spark, root, columns=["urlid", CATEGORY, *NUMERIC])
    prep = PagePrep.fit(kept.filter(F.col("split") == "train"))
    rows = [(i, n, prep.mins[i], prep.maxs[i]) for i, n in enumerate(prep.names)]
    return spark.createDataFrame(rows, "position int, feature string, min double, max double")


@releases_caches
def page_tail_holdout(spark: SparkSession, root: str) -> DataFrame:
    """The last tenth of train rows in key order, marked as the validation holdout."""
    return PageRun.prepare(spark, root).holdout()


def network_rows(run: PageRun) -> DataFrame:
    """Train rows without a missing feature, with their role in network training."""
    train = run.rows.filter(F.col("split") == "train")
    cut = holdout_cut(train, "urlid")
    return train.filter(no_null_feature()).withColumn("role", holdout_role("urlid", cut))


def train_network(run: PageRun, cfg: mlp.MlpConfig | None = None) -> mlp.AdamState:
    return mlp.train(network_rows(run), len(run.prep.names), cfg or mlp.MlpConfig())


@releases_caches
def page_training_history(spark: SparkSession, root: str) -> DataFrame:
    """Loss and accuracy on fit and validation rows after every epoch."""
    state = train_network(PageRun.prepare(spark, root))
    return _history_frame(spark, state)


def _history_frame(spark: SparkSession, state: mlp.AdamState) -> DataFrame:
    return spark.createDataFrame(
        [(h["epoch"], h["loss"], h["accuracy"], h["val_loss"], h["val_accuracy"])
         for h in state.history],
        "epoch int, loss double, accuracy double, val_loss double, val_accuracy double")


def _predict(run: PageRun, state: mlp.AdamState, cfg: mlp.MlpConfig) -> DataFrame:
    prob = mlp.probability_udf(state.params, len(run.prep.names), cfg)
    test = run.rows.filter(F.col("split") == "test").filter(no_null_feature())
    return (test.select("urlid", "label", prob("features").alias("p"))
            .withColumn("prediction", F.when(F.col("p") > 0.5, F.lit(1)).otherwise(F.lit(0))))


def test_metrics(run: PageRun, state: mlp.AdamState, cfg: mlp.MlpConfig) -> Row:
    """Loss (``loss``) and accuracy (``acc``) of a trained network on the test rows."""
    return _predict(run, state, cfg).agg(
        F.avg(metrics.log_loss_term(F.col("label"), F.col("p"))).alias("loss"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc")).first()


@releases_caches
def page_mlp_predict(spark: SparkSession, root: str) -> DataFrame:
    """Network probability and 0/1 prediction for test rows."""
    run = PageRun.prepare(spark, root)
    cfg = mlp.MlpConfig()
    return finished(spark, _predict(run, train_network(run, cfg), cfg))


@releases_caches
def page_category_test_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Test loss and accuracy of the network per page category, to see which topics it gets wrong."""
    run = PageRun.prepare(spark, root)
    cfg = mlp.MlpConfig()
    preds = _predict(run, train_network(run, cfg), cfg)
    topics = kept_pages(spark, root, columns=["urlid", CATEGORY]).select("urlid", CATEGORY)
    return finished(spark, preds.join(topics, "urlid").groupBy(CATEGORY).agg(
        F.count(F.lit(1)).alias("n_test"), F.avg("label").alias("positive_share"),
        F.avg(metrics.log_loss_term(F.col("label"), F.col("p"))).alias("test_loss"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("test_accuracy")))


@releases_caches
def page_mlp_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Prepare, split, train with a validation holdout, and test."""
    run = PageRun.prepare(spark, root)
    counts = run.counts()
    cfg = mlp.MlpConfig()
    state = train_network(run, cfg)
    base = output_dir(spark, "page_mlp_job", out)
    write_output(spark, _history_frame(spark, state), join_path(base, "history"))
    test = test_metrics(run, state, cfg)
    report = {"counts": counts, "test_loss": test["loss"], "test_accuracy": test["acc"],
              "width": len(run.prep.names)}
    save_report(spark, report, join_path(base, "report"))
    return spark.createDataFrame(
        [(counts.get("train", 0), counts.get("test", 0), test["loss"], test["acc"])],
        "n_train bigint, n_test bigint, test_loss double, test_accuracy double")


@releases_caches
def page_baseline_metrics(spark: SparkSession, root: str) -> DataFrame:
    """A constant predictor at the train positive rate: baseline loss and accuracy."""
    kept = kept_pages(spark, root, columns=["urlid", "label"]) \
        .select("split", F.col("label").cast("double").alias("y"))
    p_val = kept.filter(F.col("split") == "train").agg(F.avg("y").alias("p")).first()["p"]
    pl = F.lit(p_val).cast("double")
    ql = metrics.clipped(pl)
    test = kept.filter(F.col("split") == "test")
    return test.agg(
        pl.alias("p"), F.count(F.lit(1)).alias("n_test"),
        F.avg(-(F.col("y") * F.log(ql) + (1 - F.col("y")) * F.log(1 - ql))).alias("log_loss"),
        F.avg(((pl > 0.5).cast("double") == F.col("y")).cast("double")).alias("accuracy"))


@releases_caches
def page_missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """'?' sentinels and true nulls per page column.

    Each column is reduced to two flags before repeats are collapsed (copies
    share their flags), so the shuffle carries a few booleans per page rather
    than its text.
    """
    raw = read_table(spark, root, "page_features")
    text = set(text_columns(raw))
    flags = [F.col("urlid")]
    for i, c in enumerate(raw.columns):
        flags.append((F.col(c) == SENTINEL if c in text else F.lit(False)).alias(f"s{i}"))
        flags.append(F.col(c).isNull().alias(f"z{i}"))
    df = drop_repeats(raw.select(*flags))
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i in range(len(raw.columns)):
        aggs += [F.count(F.when(F.col(f"s{i}"), 1)).alias(f"_s{i}"),
                 F.count(F.when(F.col(f"z{i}"), 1)).alias(f"_z{i}")]
    entries = [F.struct(F.lit(c).alias("column_name"), F.col("_n").alias("n_rows"),
                        F.col(f"_s{i}").alias("n_sentinel"), F.col(f"_z{i}").alias("n_null"))
               for i, c in enumerate(raw.columns)]
    return df.agg(*aggs).select(F.explode(F.array(*entries)).alias("e")).select("e.*")


@releases_caches
def host_profile(spark: SparkSession, root: str) -> DataFrame:
    """Pages, positive share and sentinel share per web host.

    Pages are first made unique per urlid, so a plain count per host is the
    distinct page count; the grouped aggregate combines map-side, so a host
    holding a large share of rows does not overload one task.
    """
    return (pages(spark, root, ["urlid", "url", CATEGORY, "label"])
            .withColumn("host", url_host("url"))
            .groupBy("host")
            .agg(F.count(F.lit(1)).alias("n_pages"),
                 F.avg(F.col("label").cast("double")).alias("positive_share"),
                 F.avg((F.col(CATEGORY) == SENTINEL).cast("double")).alias("sentinel_share")))


@releases_caches
def page_host_skew_split(spark: SparkSession, root: str) -> DataFrame:
    """Rows and positive share per split for the host with the most pages versus
    all other hosts, to check that the key-hash split spreads a hot host evenly.

    Uses the prepared (sentinel-free) pages and their 80/20 split; the top
    host is found with a grouped count and a top-1, ties to the smaller name;
    pages without a host (null or empty) count as other hosts.
    """
    kept = kept_pages(spark, root, columns=["urlid", "url", "label"]) \
        .withColumn("host", url_host("url"))
    top = (kept.where(F.col("host") != "").groupBy("host").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), "host").limit(1).collect())
    top_host = top[0]["host"] if top else None
    group = F.when(F.col("host") == F.lit(top_host), F.lit("dominant")).otherwise(F.lit("other"))
    return finished(spark, kept.groupBy("split", group.alias("host_group")).agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.avg(F.col("label").cast("double")).alias("positive_share")))


@releases_caches
def category_label_rates(spark: SparkSession, root: str) -> DataFrame:
    """Pages, positive share and mean category score per category ('?' included)."""
    score = F.when(F.col("alchemy_category_score") != SENTINEL,
                   F.col("alchemy_category_score").try_cast("double"))
    return (pages(spark, root, ["urlid", CATEGORY, "alchemy_category_score", "label"])
            .groupBy(CATEGORY)
            .agg(F.count(F.lit(1)).alias("n_pages"),
                 F.avg(F.col("label").cast("double")).alias("positive_share"),
                 F.avg(score).alias("mean_score")))


@releases_caches
def approx_distinct_hosts(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Exact page counts and HyperLogLog host counts per label and overall (label null)."""
    df = pages(spark, root, ["urlid", "url", "label"]).select(
        "label", url_host("url").alias("host"))
    return (df.rollup("label")
            .agg(F.count(F.lit(1)).alias("n_pages"),
                 F.approx_count_distinct("host", rsd).alias("n_hosts_approx"))
            .select(F.col("label").cast("int").alias("label"), "n_pages", "n_hosts_approx"))


# ---------------------------------------------------------------- expected results as DuckDB SQL

_U = "(('0x' || substr(md5('42:' || CAST(urlid AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"
_TEXT = ["url", "boilerplate", "alchemy_category", "alchemy_category_score", "is_news",
         "news_front_page"]
_HOST = "lower(regexp_extract(url, '://([^/:?]*)', 1))"

KEPT_PAGES_SQL = f"""
kept AS (
  SELECT *, CASE WHEN {_U} < 0.8 THEN 'train' ELSE 'test' END AS split
  FROM (SELECT DISTINCT * FROM page_features)
  WHERE NOT ({" OR ".join(f"COALESCE({c} = '?', false)" for c in _TEXT)})
),
vocab AS (
  SELECT value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS position
  FROM (SELECT DISTINCT alchemy_category AS value FROM kept
        WHERE split = 'train' AND alchemy_category IS NOT NULL)
),
raw AS (
  SELECT k.urlid, k.split, CAST(k.label AS DOUBLE) AS label,
         [{", ".join(f"TRY_CAST({c} AS DOUBLE)" for c in NUMERIC)}] AS num,
         (SELECT list(CASE WHEN k.alchemy_category = v.value THEN 1.0 ELSE 0.0 END
                      ORDER BY v.position) FROM vocab v) AS ind
  FROM kept k
),
wide AS (SELECT urlid, split, label, list_concat(num, COALESCE(ind, [])) AS x FROM raw),
cells AS (SELECT urlid, split, label, unnest(x) AS v, generate_subscripts(x, 1) AS pos FROM wide),
bounds AS (SELECT pos, min(v) AS lo, max(v) AS hi FROM cells WHERE split = 'train' GROUP BY pos)"""

PAGE_SENTINEL_FILTER_SQL = f"""
WITH {KEPT_PAGES_SQL}
SELECT urlid, alchemy_category, label FROM kept
"""

PAGE_CATEGORY_INDICATORS_SQL = f"""
WITH {KEPT_PAGES_SQL}
SELECT k.urlid, v.position, 'alchemy_category_' || v.value AS indicator_name,
       CAST(CASE WHEN k.alchemy_category = v.value THEN 1.0 ELSE 0.0 END AS DOUBLE) AS value
FROM kept k, vocab v
"""

PAGE_PREP_JOB_SQL = f"""
WITH {KEPT_PAGES_SQL}
SELECT c.urlid, c.split, c.label,
       list(CASE WHEN c.v IS NULL OR b.lo IS NULL THEN NULL
                 WHEN b.hi = b.lo THEN 0.0 ELSE (c.v - b.lo) / (b.hi - b.lo) END
            ORDER BY c.pos) AS features
FROM cells c JOIN bounds b ON c.pos = b.pos
GROUP BY c.urlid, c.split, c.label
"""

PAGE_MINMAX_STATS_SQL = f"""
WITH {KEPT_PAGES_SQL},
names AS (
  SELECT unnest([{", ".join(f"'{c}'" for c in NUMERIC)}]) AS feature,
         generate_subscripts([{", ".join(f"'{c}'" for c in NUMERIC)}], 1) AS pos
  UNION ALL
  SELECT 'alchemy_category_' || value, position + {len(NUMERIC) + 1} FROM vocab
)
SELECT CAST(n.pos - 1 AS INTEGER) AS position, n.feature, b.lo AS min, b.hi AS max
FROM names n JOIN bounds b ON n.pos = b.pos
"""

PAGE_TAIL_HOLDOUT_SQL = f"""
WITH {KEPT_PAGES_SQL},
t AS (SELECT urlid, row_number() OVER (ORDER BY urlid) - 1 AS r, count(*) OVER () AS n
      FROM kept WHERE split = 'train')
SELECT urlid, CASE WHEN r >= floor(0.9 * n) THEN 'validation' ELSE 'fit' END AS role FROM t
"""

PAGE_BASELINE_METRICS_SQL = f"""
WITH {KEPT_PAGES_SQL},
p AS (SELECT avg(CAST(label AS DOUBLE)) AS p FROM kept WHERE split = 'train'),
q AS (SELECT p, least(greatest(p, 1e-7), 1 - 1e-7) AS q FROM p)
SELECT q.p, count(*) AS n_test,
       avg(-(k.label * ln(q.q) + (1 - k.label) * ln(1 - q.q))) AS log_loss,
       avg(CASE WHEN (CASE WHEN q.p > 0.5 THEN 1 ELSE 0 END) = k.label THEN 1.0 ELSE 0.0 END)
         AS accuracy
FROM kept k, q WHERE k.split = 'test' GROUP BY q.p
"""

PAGE_MISSING_PROFILE_SQL = "WITH p AS (SELECT DISTINCT * FROM page_features)\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) AS n_rows, "
        + (f"count(CASE WHEN {c} = '?' THEN 1 END)" if c in _TEXT else "CAST(0 AS BIGINT)")
        + f" AS n_sentinel, count(*) - count({c}) AS n_null FROM p"
        for c in ["urlid", "url", "boilerplate", "alchemy_category", *NUMERIC, "label"])

HOST_PROFILE_SQL = f"""
SELECT {_HOST} AS host, count(*) AS n_pages, avg(CAST(label AS DOUBLE)) AS positive_share,
       avg(CASE WHEN alchemy_category = '?' THEN 1.0 ELSE 0.0 END) AS sentinel_share
FROM (SELECT DISTINCT * FROM page_features) GROUP BY 1
"""

CATEGORY_LABEL_RATES_SQL = """
SELECT alchemy_category, count(*) AS n_pages, avg(CAST(label AS DOUBLE)) AS positive_share,
       avg(CASE WHEN alchemy_category_score <> '?'
                THEN TRY_CAST(alchemy_category_score AS DOUBLE) END) AS mean_score
FROM (SELECT DISTINCT * FROM page_features) GROUP BY alchemy_category
"""

PAGE_HOST_SKEW_SPLIT_SQL = f"""
WITH {KEPT_PAGES_SQL},
h AS (SELECT *, {_HOST} AS host FROM kept),
top AS (SELECT host FROM h WHERE host <> '' GROUP BY host ORDER BY count(*) DESC, host LIMIT 1)
SELECT split, CASE WHEN host = (SELECT host FROM top) THEN 'dominant' ELSE 'other' END
         AS host_group,
       count(*) AS n_pages, avg(CAST(label AS DOUBLE)) AS positive_share
FROM h GROUP BY 1, 2
"""
