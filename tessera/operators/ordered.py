"""Sums over a global order without moving all rows into one task.

A window ordered over the whole table (``Window.orderBy`` with no partition)
sends every row to a single task. Here the order column is cut into range
buckets at approximate quantiles, so each bucket is a bounded slice of the
order; per-bucket totals form a small table whose running sum gives each
bucket's offset, and a window inside each bucket finishes the exact sum.
The result is exact; only the bucket sizes depend on the approximation.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import persist

# Rows one bucket may hold before the table is cut into more buckets.
ROWS_PER_BUCKET = 2_000_000
# Offset tables up to this many rows are broadcast to the join.
BROADCAST_ROWS = 1_000_000


def bucket_by_cuts(df: DataFrame, col: str, cuts: list[float], out: str) -> DataFrame:
    """Add ``out``: the index of the range bucket of ``col`` between sorted cut
    points (binary search in the JVM); NaN goes to the last bucket."""
    cuts = sorted({float(c) for c in (cuts or []) if c is not None and not math.isnan(c)})
    if not cuts:
        return df.withColumn(out, F.lit(0.0))
    tmp = df.withColumn("_order_d", F.col(col).cast("double"))
    return (Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="_order_d",
                       outputCol=out, handleInvalid="keep")
            .transform(tmp).drop("_order_d"))


def _text_bucket(col: Column, cuts: list[str]) -> Column:
    """Index of the range bucket of a text value: a balanced tree of comparisons,
    so each row takes log2(len(cuts)) steps."""
    def node(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(float(lo))
        mid = (lo + hi) // 2
        return F.when(col < F.lit(cuts[mid]), node(lo, mid)).otherwise(node(mid + 1, hi))
    return node(0, len(cuts))


def _bucketed(df: DataFrame, order_col: str, n_rows: int, rows_per_bucket: int) -> DataFrame:
    buckets = max(1, math.ceil(n_rows / rows_per_bucket))
    if buckets == 1:
        return df.withColumn("_bucket", F.lit(0.0))
    if isinstance(df.schema[order_col].dataType, T.StringType):
        # Text has no approximate quantiles: cut at quantiles of a bounded sample.
        fraction = min(1.0, 50.0 * buckets / n_rows)
        sample = sorted(r[0] for r in df.select(order_col).sample(fraction=fraction, seed=17)
                        .filter(F.col(order_col).isNotNull()).collect())
        cuts = sorted({sample[len(sample) * k // buckets] for k in range(1, buckets)}
                      if sample else set())
        return df.withColumn("_bucket", _text_bucket(F.col(order_col), cuts) if cuts
                             else F.lit(0.0))
    probs = [k / buckets for k in range(1, buckets)]
    cuts = df.agg(F.percentile_approx(F.col(order_col).cast("double"), probs,
                                      max(10_000, 20 * buckets)).alias("c")).first()["c"]
    return bucket_by_cuts(df, order_col, cuts, "_bucket")


def sums_before(df: DataFrame, group_cols: list[str], order_col: str, sum_cols: list[str],
                rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``<c>_before``: the sum of ``c`` over rows of the same group that
    come earlier in ``order_col``.

    ``df`` must hold one row per (group, order value); collapse ties first with
    a ``groupBy``. Groups should be few (they multiply the offset table).
    """
    n_rows = df.count()
    if n_rows <= rows_per_bucket:
        # One bucket: a window per group finishes the job, no offsets needed.
        w = (Window.partitionBy(*group_cols) if group_cols else Window) \
            .orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
        return df.select(*df.columns, *[F.coalesce(F.sum(c).over(w), F.lit(0))
                                        .alias(f"{c}_before") for c in sum_cols])
    # Several passes read the bucketed rows: cache them (released with the query).
    b = persist(_bucketed(df, order_col, n_rows, rows_per_bucket))
    keys = [*group_cols, "_bucket"]
    totals = b.groupBy(*keys).agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    w_off = (Window.partitionBy(*group_cols) if group_cols else Window) \
        .orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, *[F.coalesce(F.sum(f"_t_{c}").over(w_off), F.lit(0))
                                     .alias(f"_o_{c}") for c in sum_cols])
    n_offsets = offsets.count()
    offsets = F.broadcast(offsets) if n_offsets <= BROADCAST_ROWS else offsets
    joined = b.join(offsets, keys, "inner")
    w_in = Window.partitionBy(*keys).orderBy(order_col) \
        .rowsBetween(Window.unboundedPreceding, -1)
    return joined.select(
        *df.columns,
        *[(F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(w_in), F.lit(0))).alias(f"{c}_before")
          for c in sum_cols])


def kth_smallest(df: DataFrame, col: str, k,
                 rows_per_bucket: int = ROWS_PER_BUCKET):
    """The value of rank ``k`` (0-based) among the distinct values of ``col``.

    ``k`` may also be a function of the number of distinct values (such as
    ``lambda n: floor(0.9 * n)``), which saves counting them twice. Only the
    range bucket that holds rank k is ranked row by row; the other buckets
    contribute their counts. Returns None when k is out of range.
    """
    values = persist(df.select(col).filter(F.col(col).isNotNull()).distinct())
    n_rows = values.count()
    if callable(k):
        k = k(n_rows)
    if k < 0 or k >= n_rows:
        return None
    b = _bucketed(values, col, n_rows, rows_per_bucket)
    counts = sorted((r["_bucket"], r["n"]) for r in
                    b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n")).collect())
    before = 0
    for bucket, n in counts:
        if k < before + n:
            rank = F.row_number().over(Window.orderBy(col)) - 1
            row = (b.filter(F.col("_bucket") == bucket).select(col, rank.alias("_r"))
                   .filter(F.col("_r") == k - before).first())
            return row[col]
        before += n
    return None
