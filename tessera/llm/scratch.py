"""Intermediate tables in the cluster's shared checkpoint folder, and row numbers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import run_dir

# Characters that separate words; every operator here uses the same set.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and read it back.

    Later steps read the written columns instead of recomputing them, also
    after the loss of an executor.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(column: str) -> Column:
    """The text column with null as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def as_rows(docs: DataFrame, **values: Column) -> DataFrame:
    """The documents in one column ``row`` beside the named values, so that no column names clash."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       *[v.alias(name) for name, v in values.items()])


def without_white_space(text: Column) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), WHITE_SPACE, text)


def words(text: Column) -> Column:
    """Array of the words of a text, split at white space."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, "[\\x20\\x09-\\x0D]+"))


def running_sums(df: DataFrame, groups: list[str], order: list[str], sums: dict[str, Column],
                 slices: int = 1024) -> DataFrame:
    """Add for each ``name: value`` of ``sums`` the sum of the value over the rows before
    this one in its group.

    ``order`` names columns of the long type whose first one is spread evenly
    over all longs, such as a hash. The order is cut into equal slices of that
    range, so a group that holds most rows is summed by many tasks: each slice
    in itself, plus the totals of the slices before it.
    """
    first = F.col(order[0])
    df = df.withColumn("_slice", F.shiftright(first, 64 - (slices - 1).bit_length()))
    keys = [*groups, "_slice"]
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*keys).agg(*[F.sum(v).alias(f"_t_{n}") for n, v in sums.items()])
    starts = totals.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                           *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_t_{n}")
                             for n in sums])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k{i}"))
                                       for i, k in enumerate(keys)])
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.join(starts, same)
            .withColumns({n: F.col(f"_t_{n}") + F.coalesce(F.sum(v).over(within), F.lit(0))
                          for n, v in sums.items()})
            .drop("_slice", *[f"_k{i}" for i in range(len(keys))], *[f"_t_{n}" for n in sums]))
