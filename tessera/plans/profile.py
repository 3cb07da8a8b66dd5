"""Profiles across the three tasks: table shapes, repeats, splits, labels, categories."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.encoding import present_text
from tessera.operators.ordered import sums_before
from tessera.plans import digit, page, passenger
from tessera.plans.common import persist, releases_caches, finished
from tessera.sources.tables import read_table

INPUT_TABLES = ["passengers", "passengers_new", "digits", "digits_new", "page_features",
                "upload_lines", "class_names"]
RECORD_TABLES = ["passengers", "passengers_new", "digits", "digits_new", "page_features"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def column_profile(df: DataFrame) -> DataFrame:
    """Rows, present values and mean of present numeric values, per column of any table.

    Present means not null and, for text, not empty (white space counts).
    All columns are profiled in one aggregate pass.
    """
    from pyspark.sql import types as T
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)}
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        present = present_text(c) if isinstance(f.dataType, T.StringType) else c.isNotNull()
        aggs.append(F.count(F.when(present, F.lit(1))).alias(f"_p{i}"))
        aggs.append((F.avg(c.cast("double")) if f.name in numeric
                     else F.lit(None).cast("double")).alias(f"_m{i}"))
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.col("_n").alias("n_rows"),
                        F.col(f"_p{i}").alias("n_present"), F.col(f"_m{i}").alias("mean"))
               for i, f in enumerate(df.schema.fields)]
    return df.agg(*aggs).select(F.explode(F.array(*entries)).alias("e")).select("e.*")


@releases_caches
def table_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows (repeats included) and top-level columns of every input table."""
    return _union([read_table(spark, root, t).agg(F.count(F.lit(1)).alias("n_rows"))
                   .select(F.lit(t).alias("table_name"), "n_rows",
                           F.lit(len(read_table(spark, root, t).columns)).alias("n_columns"))
                   for t in INPUT_TABLES])


def repeat_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Stored rows, distinct rows, distinct keys and keys held by several distinct rows.

    Distinct rows are counted exactly by grouping on every column (nulls
    compare equal); the key is the first column.
    """
    key = df.columns[0]
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_versions"),
                                    F.sum("_copies").alias("_stored"))
    return per_key.agg(
        F.sum("_stored").cast("bigint").alias("n_rows"),
        F.sum("_versions").cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count(F.when(F.col("_versions") >= 2, 1)).alias("multi_version_keys"),
    ).select(F.lit(table_name).alias("table_name"), "n_rows", "distinct_rows", "distinct_keys",
             "multi_version_keys")


@releases_caches
def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows and repeated keys in each raw record table.

    Image rows are compared with their pixels packed into one array, which is
    the same equality with a three-column grouping key instead of 786. Page
    text bodies (up to tens of kilobytes) are compared by their SHA-256
    digest, so the shuffle carries 64 characters instead of the body.
    """
    frames = []
    for t in RECORD_TABLES:
        df = read_table(spark, root, t)
        if t.startswith("digits"):
            df = digit.compact(df)
        elif t == "page_features":
            df = df.withColumn("boilerplate", F.sha2(F.col("boilerplate"), 256))
        frames.append(repeat_profile(df, t))
    return _union(frames)


def task_rows(spark: SparkSession, root: str) -> DataFrame:
    """(task, split, label) of every prepared row of the three tasks."""
    p = passenger.labelled_examples(spark, root).select(
        F.lit("passenger").alias("task"), "split", F.col("survived").cast("int").alias("label"))
    d = digit.labelled(spark, root, columns=["image_id", "label"]).select(F.lit("digit").alias("task"), "split",
                                           F.col("label").cast("int").alias("label"))
    g = page.kept_pages(spark, root, columns=["urlid", "label"]).select(F.lit("page").alias("task"), "split",
                                            F.col("label").cast("int").alias("label"))
    return p.unionByName(d).unionByName(g)


@releases_caches
def split_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per split for each task, plus a 'total' equal to the sum of its splits."""
    per_split = task_rows(spark, root).groupBy("task", "split").agg(
        F.count(F.lit(1)).alias("n_rows"))
    per_split = persist(per_split)
    total = per_split.groupBy("task").agg(F.sum("n_rows").cast("bigint").alias("n_rows")) \
        .select("task", F.lit("total").alias("split"), "n_rows")
    return finished(spark, per_split.unionByName(total))


@releases_caches
def label_balance(spark: SparkSession, root: str) -> DataFrame:
    """Rows and share per label within each task and split."""
    counts = task_rows(spark, root).groupBy("task", "split", "label").agg(
        F.count(F.lit(1)).alias("n_rows"))
    share = F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("task", "split"))
    return counts.select("task", "split", "label", "n_rows", share.alias("share"))


@releases_caches
def category_index(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-empty values of the categorical columns numbered in code-point order.

    The values are counted first, so the numbering sees one row per distinct
    value, and ranks come from ordered prefix sums over value ranges.
    """
    pas = passenger.passengers(spark, root, ["passenger_id", "embarked", "sex"])
    pag = page.pages(spark, root, ["urlid", "alchemy_category"])
    sources = [("embarked", pas), ("sex", pas), ("alchemy_category", pag)]
    counts = _union([
        df.filter(present_text(c)).groupBy(F.col(c).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(c).alias("column_name"), "value", "n_rows")
        for c, df in sources])
    ranked = sums_before(counts.withColumn("_one", F.lit(1)), ["column_name"], "value", ["_one"])
    return ranked.select("column_name", "value", F.col("_one_before").cast("int").alias("index"),
                         "n_rows")


# ---------------------------------------------------------------- expected results as DuckDB SQL

TABLE_SHAPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS n_columns"
    for t in INPUT_TABLES)

DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT count(DISTINCT {k}) FROM {t}) AS distinct_keys,
       (SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {t})
                               GROUP BY {k} HAVING count(*) >= 2)) AS multi_version_keys"""
    for t, k in [("passengers", "passenger_id"), ("passengers_new", "passenger_id"),
                 ("digits", "image_id"), ("digits_new", "image_id"),
                 ("page_features", "urlid")])


def _u(key: str) -> str:
    return f"(('0x' || substr(md5('42:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"


def _three(key: str) -> str:
    return (f"CASE WHEN {_u(key)} < 0.8 THEN 'train' WHEN {_u(key)} < 0.9 THEN 'validation' "
            f"ELSE 'test' END")


TASK_ROWS_SQL = f"""
task_rows AS (
  SELECT 'passenger' AS task, {_three('passenger_id')} AS split, survived AS label
  FROM (SELECT DISTINCT * FROM passengers)
  UNION ALL
  SELECT 'digit', {_three('image_id')}, label FROM (SELECT DISTINCT * FROM digits)
  WHERE {" AND ".join(f"pixel{j} BETWEEN 0 AND 255" for j in range(784))}
  UNION ALL
  SELECT 'page', CASE WHEN {_u('urlid')} < 0.8 THEN 'train' ELSE 'test' END, label
  FROM (SELECT DISTINCT * FROM page_features)
  WHERE NOT ({" OR ".join(f"COALESCE({c} = '?', false)" for c in
                          ["url", "boilerplate", "alchemy_category", "alchemy_category_score",
                           "is_news", "news_front_page"])})
)"""

SPLIT_COUNTS_SQL = f"""
WITH {TASK_ROWS_SQL}
SELECT task, split, count(*) AS n_rows FROM task_rows GROUP BY task, split
UNION ALL
SELECT task, 'total', count(*) FROM task_rows GROUP BY task
"""

LABEL_BALANCE_SQL = f"""
WITH {TASK_ROWS_SQL},
c AS (SELECT task, split, label, count(*) AS n_rows FROM task_rows GROUP BY ALL)
SELECT task, split, label, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY task, split) AS share
FROM c
"""

CATEGORY_INDEX_SQL = """
WITH v AS (
  SELECT 'embarked' AS column_name, embarked AS value, count(*) AS n_rows
  FROM (SELECT DISTINCT * FROM passengers) WHERE embarked <> '' GROUP BY embarked
  UNION ALL
  SELECT 'sex', sex, count(*) FROM (SELECT DISTINCT * FROM passengers)
  WHERE sex <> '' GROUP BY sex
  UNION ALL
  SELECT 'alchemy_category', alchemy_category, count(*)
  FROM (SELECT DISTINCT * FROM page_features) WHERE alchemy_category <> ''
  GROUP BY alchemy_category
)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "C") - 1
            AS INTEGER) AS index, n_rows
FROM v
"""
