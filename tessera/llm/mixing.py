"""Mixing sources to target weights.

The sources' token shares are raised to an exponent between 0 (all equal) and 1
(as they are) and normalised. The exponent is found by bisection as the
smallest one whose weights keep to a repetition limit, or reach a target
entropy. The mix is then laid out in blocks of a token budget: each block holds
every source in its weight, taken from seeded permutations of the source's
documents, one permutation per repetition.
"""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.scratch import as_rows, materialize, running_sums, whole_text

MAX_REPEATS = 2.0
BLOCK_TOKENS = 1 << 22
# Each pass over the sources tries 15 exponents, which is four halvings at once.
TRIED = 15
PASSES = 8


def source_exponent(sources: DataFrame, max_repeats: float | None = MAX_REPEATS,
                    entropy: float | None = None) -> float:
    """The exponent for a table of sources with ``tokens``.

    With ``entropy`` (a share of the largest possible entropy, 0 to 1): the
    largest exponent whose weights reach it. Otherwise the smallest exponent at
    which no source is repeated more than ``max_repeats`` times while the
    largest one is used once.
    """
    total = sources.filter("tokens > 0").agg(F.sum("tokens").alias("n"), F.max("tokens").alias("top"),
                                             F.min("tokens").alias("least"),
                                             F.count(F.lit(1)).alias("k")).first()
    if not total["k"]:
        return 1.0
    share = F.col("tokens") / float(total["top"])
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * i / (TRIED + 1) for i in range(1, TRIED + 1)]
        if entropy is None:
            # Repeats grow as the exponent falls; the smallest source is repeated most.
            fits = [(total["least"] / total["top"]) ** (a - 1.0) <= max_repeats for a in tried]
            above = next((i for i, ok in enumerate(fits) if ok), TRIED)
        else:
            sums = sources.filter("tokens > 0").agg(*[x for i, a in enumerate(tried) for x in (
                F.sum(F.pow(share, F.lit(a))).alias(f"s{i}"),
                F.sum(F.pow(share, F.lit(a)) * a * F.log(share)).alias(f"l{i}"))]).first()
            goal = entropy * log(total["k"])
            fits = [log(sums[f"s{i}"]) - sums[f"l{i}"] / sums[f"s{i}"] < goal for i in range(TRIED)]
            above = next((i for i, ok in enumerate(fits) if ok), TRIED)
        edges = [low, *tried, high]
        low, high = edges[above], edges[above + 1]
    return high if entropy is None else low


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        max_repeats: float | None = MAX_REPEATS, entropy: float | None = None,
        block_tokens: int = BLOCK_TOKENS, seed: int = 17) -> DataFrame:
    """One row per use of a document in the mix.

    Columns: the id, the source, ``tokens`` (words of the text plus one for its
    end), ``weight`` of the source, ``repeats`` (uses of each of its documents,
    a fraction where only some are used once more), ``epoch`` (which use this
    is, from 0), ``block`` and ``place`` (a number to sort a block by).

    The total budget uses the largest source exactly once, so every document is
    in the mix and small sources are repeated. A null source is a source; null
    and empty texts count one token; repeated rows are repeated documents.
    """
    text = whole_text(text_col)
    rows = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        (F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")) + 1).cast("long").alias("tokens")), "mix-documents")
    sources = materialize(rows.groupBy("source").agg(F.sum("tokens").alias("tokens")), "mix-sources")
    power = source_exponent(sources, max_repeats, entropy)
    top, parts = sources.agg(F.max("tokens"), F.sum(F.pow(F.col("tokens"), F.lit(power)))).first()
    weights = sources.select(
        F.col("source").alias("_source"), F.col("tokens").alias("source_tokens"),
        (F.pow("tokens", F.lit(power)) / F.lit(parts or 1.0)).alias("weight"),
        F.pow(F.col("tokens") / F.lit(float(top or 1)), F.lit(power - 1.0)).alias("repeats"))

    used = (rows.join(weights, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil(F.col("repeats") - 1e-9).cast("int") - 1)))
            .withColumn("draw", F.xxhash64("id", "epoch", F.lit(seed)))
            .withColumn("tie", F.coalesce(F.xxhash64("id", F.lit(seed + 1)), F.lit(0))))
    placed = running_sums(used, ["source", "epoch"], ["draw", "tie"], {"before": F.col("tokens")})
    # Tokens of this source ahead of the document; the last permutation ends at the budget.
    ahead = F.col("epoch") * F.col("source_tokens") + F.col("before")
    return (placed.withColumn("ahead", ahead)
            .filter(F.col("ahead") < F.col("repeats") * F.col("source_tokens"))
            .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "tokens", "weight",
                    "repeats", "epoch",
                    F.floor(F.col("ahead") / (F.col("weight") * block_tokens)).alias("block"),
                    F.xxhash64("id", "epoch", F.lit(seed + 2)).alias("place")))


def apply_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
              **options) -> DataFrame:
    """The documents as often as the mix uses them, with all their columns.

    Ids may be null or shared. Rows that repeat id, text and source are used as
    often as all of them together, each time with the other columns of one of them.
    """
    key = F.xxhash64(id_col, text_col, source_col)
    uses = mix(docs.select(key.alias("id"), F.col(text_col).alias("text"), F.col(source_col).alias("source")), "id",
               **options).groupBy(F.col("id").alias("key")).agg(
        F.count(F.lit(1)).cast("int").alias("uses"), F.count_if(F.col("epoch") == 0).alias("rows"))
    found = as_rows(docs, key=key).join(uses, "key")
    once, repeated = found.filter("rows = 1"), found.filter("rows > 1")
    return (once.unionByName(repeated.dropDuplicates(["key"]))
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("uses")))).select("row.*"))
