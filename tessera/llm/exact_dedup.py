"""Exact de-duplication that resolves frequent texts before the shuffle.

A frequent-items sketch (a mergeable form of the Misra-Gries summary) finds the
digests that hold a large share of all rows. Their groups are then counted
exactly, and the winners, at most ``HEAVY_ITEMS`` rows, are broadcast, so rows
of a hot text are settled where they are read. All other digests are shuffled
as usual; none of them can be hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.scratch import as_rows, materialize, whole_text, without_white_space

# The sketch reports at most this many digests, which bounds the broadcast.
HEAVY_ITEMS = 1_000
# Counters that each sketch keeps: any digest above 1 / 16,384 of the rows is tracked.
TRACKED_ITEMS = 16_384


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the row that stays of its group of equal texts.

    Texts are equal when they agree after removing white space. Of equal texts
    the longest original stays (in code points), then the smallest id; null ids
    come last. Columns: the id, ``keep_id``, ``group_size``, ``kept``, ``repeats``
    (rows of the group with the winner's id and length, above 1 only when the
    input repeats rows), ``text_sha256`` and ``chars``. Null texts are empty texts, which
    are equal to each other. An empty table gives an empty result.
    """
    text = whole_text(text_col)
    rows = materialize(docs.select(
        F.col(id_col).alias("id"), F.length(text).alias("chars"),
        F.unhex(F.sha2(without_white_space(text), 256)).alias("digest"))
        .withColumn("item", F.xxhash64("digest")), "digests")

    frequent = rows.agg(F.expr(f"approx_top_k(item, {HEAVY_ITEMS}, {TRACKED_ITEMS})")
                        .alias("top")).first()["top"] or []
    items = [r["item"] for r in frequent if r["count"] > 1]
    is_heavy = F.col("item").isin(items) if items else F.lit(False)

    rank = F.struct(-F.col("chars"), F.col("id").isNull(), F.col("id"))
    winners = (rows.filter(is_heavy)
               .groupBy("digest", rank.alias("rank")).agg(F.count(F.lit(1)).alias("n"))
               .groupBy("digest").agg(F.sum("n").alias("group_size"),
                                      F.min(F.struct("rank", "n")).alias("best")))
    heavy = rows.filter(is_heavy).join(F.broadcast(winners), "digest")

    group = Window.partitionBy("digest")
    rest = (rows.filter(~is_heavy).withColumn("rank", rank)
            .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("digest", "rank")))
            .withColumn("group_size", F.count(F.lit(1)).over(group))
            .withColumn("best", F.min(F.struct("rank", "n")).over(group)))
    columns = [F.col("id").alias(id_col), F.col("best.rank.id").alias("keep_id"),
               F.col("group_size"), rank.eqNullSafe(F.col("best.rank")).alias("kept"),
               F.col("best.n").alias("repeats"),
               F.lower(F.hex("digest")).alias("text_sha256"), F.col("chars")]
    return heavy.select(*columns).unionByName(rest.select(*columns))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns; repeated rows stay once.

    Rows are found again by id and text together, so ids may be null or shared.
    """
    stay = (mark_copies(docs, id_col, text_col).filter("kept")
            .groupBy(F.col(id_col).alias("stay_id"), F.col("text_sha256").alias("stay_digest"), F.col("chars").alias("stay_chars"))
            .agg(F.max("repeats").alias("repeats")))
    text = whole_text(text_col)
    table = as_rows(docs, id=F.col(id_col), chars=F.length(text), digest=F.sha2(without_white_space(text), 256))
    found = table.join(stay, F.col("id").eqNullSafe(F.col("stay_id")) & (F.col("chars") == F.col("stay_chars"))
                       & (F.col("digest") == F.col("stay_digest")))
    once, repeated = found.filter("repeats = 1"), found.filter("repeats > 1")
    return once.unionByName(repeated.dropDuplicates(["digest"])).select("row.*")
