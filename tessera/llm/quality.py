"""Quality rules: fixed limits on repetition and length, then robust outliers.

Documents that pass the fixed limits are described by a few transformed
statistics. For each language and source a minimum-covariance-determinant
estimate (the mean and covariance of the most compact share of the documents,
found by repeated concentration steps) says what is usual there; documents at
too large a Mahalanobis distance are rejected. The fewer documents a group has,
the more its estimate leans on that of its language, and that on all documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.scratch import as_rows, materialize, whole_text, words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Share of a group's documents that the estimate rests on.
CORE_SHARE = 0.75
CONCENTRATION_STEPS = 4
# A group of this many documents counts as much as the language or the table around it.
EQUAL_WEIGHT = 200
# Median of the chi-squared distribution with as many degrees as there are features.
CHI2_MEDIAN = 3.357
# Squared distance beyond which a document is rejected.
MAX_DISTANCE = 30.0
# Smallest standard deviation of each feature: differences below it mean nothing.
FEATURES = {"word_length": 0.10, "symbols": 0.10, "repeated_lines": 0.05,
            "repeated_words": 0.05}


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    keep: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Counts of words, symbols, repeated lines and repeated words of each whole text."""
    text = whole_text(text_col)
    parts = docs.select(F.col(id_col), *keep, text.alias("_text")).select(
        id_col, *keep, "_text", words(F.col("_text")).alias("_words"),
        F.filter(F.split("_text", "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")).alias("_lines"))
    n = F.size("_words")
    # One hash per three-word window, in text order.
    hashes = F.transform(F.slice("_words", 1, F.greatest(n - 2, F.lit(0))),
                         lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))
    counted = parts.select(
        id_col, *keep, n.cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        hashes.alias("_hashes"))

    # Equal hashes become neighbours when sorted; texts without any skip the sort.
    windows = F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), F.sort_array(
        F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    counted = counted.withColumn("_windows", windows)

    def again(w, i):
        return F.coalesce((w["h"] == F.get("_windows", i - 1)["h"])
                          | (w["h"] == F.get("_windows", i + 1)["h"]), F.lit(False))
    starts = F.sort_array(F.transform(F.filter("_windows", again), lambda w: w["i"]))
    rows = counted.withColumn("_starts", starts)
    # Each start covers three words, or fewer when the next start follows sooner.
    covered = F.aggregate(
        F.transform("_starts", lambda s, i: F.least(F.coalesce(F.get("_starts", i + 1) - s, F.lit(3)),
                                                    F.lit(3))),
        F.lit(0).cast("long"), lambda total, x: total + x)
    return (rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))
            .drop("_hashes", "_windows", "_starts"))


def features(stats: DataFrame) -> DataFrame:
    """Add the transformed statistics that distances are measured on.

    Shares are taken with a few words added below the line, so the chance
    variation of short texts stays small.
    """
    def share(part: str, whole: str, more: float) -> Column:
        return F.col(part) / (F.col(whole) + more)

    return stats.withColumns({
        "word_length": F.log((F.col("word_chars") + 100.0) / (F.col("n_words") + 20.0)),
        "symbols": F.sqrt(share("n_symbols", "n_words", 50.0)),
        "repeated_lines": share("n_dup_lines", "n_lines", 5.0),
        "repeated_words": share("n_repeat_words", "n_words", 50.0)})


def _distance(rows: DataFrame) -> DataFrame:
    """Add ``distance``: the squared Mahalanobis distance, by forward substitution
    through the group's Cholesky factor ``l_i_j`` around its centre ``m_i``."""
    names = list(FEATURES)
    for i, name in enumerate(names):
        rest = reduce(lambda t, j: t - F.col(f"l_{i}_{j}") * F.col(f"z_{j}"), range(i),
                      F.col(name) - F.col(f"m_{i}"))
        rows = rows.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    total = reduce(lambda a, b: a + b, [F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(len(names))])
    return rows.withColumn("distance", total).drop(*[f"z_{i}" for i in range(len(names))])


def _factor(moments: DataFrame) -> DataFrame:
    """Cholesky factor of each group's covariance ``c_i_j``, whose diagonal is raised by
    the square of the feature's smallest deviation."""
    floor = list(FEATURES.values())
    for j in range(len(floor)):
        for i in range(j, len(floor)):
            left = reduce(lambda t, k: t - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}"), range(j),
                          F.col(f"c_{i}_{j}") + (floor[j] ** 2 if i == j else 0.0))
            value = F.sqrt(F.greatest(left, F.lit(floor[j] ** 2))) if i == j else left / F.col(f"l_{j}_{j}")
            moments = moments.withColumn(f"l_{i}_{j}", value)
    return moments


def _pool(*columns: str) -> Column:
    """Name of the documents that share the values of ``columns``."""
    return F.to_json(F.struct(F.lit(len(columns)).alias("level"), *columns))


_POOLS = [(), ("lang",), ("lang", "source")]


def _lean(own: DataFrame, pools: DataFrame, mix) -> DataFrame:
    """Mix each pool's row of ``own`` with the mixed row of the pool around it.

    ``mix`` takes the weight of the pool's own values and two functions that
    give its own and the outer columns, and returns the mixed columns.
    """
    columns = [c for c in own.columns if c != "pool"]
    own = own.join(pools, "pool")
    weight = F.col("n") / (F.col("n") + EQUAL_WEIGHT)
    levels = [own.filter("level = 0").select("pool", *columns)]
    for level in range(1, len(_POOLS)):
        outer = levels[-1].select(F.col("pool").alias("around"), *[F.col(c).alias(f"outer_{c}") for c in columns])
        levels.append(own.filter(F.col("level") == level).join(outer, "around").select(
            "pool", *[value.alias(c) for c, value in mix(weight, F.col, lambda c: F.col(f"outer_{c}")).items()]))
    return reduce(DataFrame.unionByName, levels)


def _mixed_moments(weight: Column, own, outer) -> dict[str, Column]:
    """Centre and covariance of a mixture; it covers the way between the two centres."""
    d = range(len(FEATURES))
    apart = [own(f"m_{i}") - outer(f"m_{i}") for i in d]
    return ({f"m_{i}": outer(f"m_{i}") + weight * apart[i] for i in d}
            | {f"c_{i}_{j}": weight * own(f"c_{i}_{j}") + (1 - weight) * outer(f"c_{i}_{j}")
               + weight * (1 - weight) * apart[i] * apart[j] for i in d for j in range(i + 1)})


def outlier_distances(rows: DataFrame) -> DataFrame:
    """Add ``distance`` to rows that hold ``FEATURES``, ``lang`` and ``source``.

    Each language and source, each language and the whole table get an estimate.
    It starts from medians and quartile ranges, then repeats concentration steps:
    keep the closest ``CORE_SHARE`` of the documents and estimate again from
    those. Distances are scaled so that their median is that of the
    chi-squared law. Only one small row per group is passed between steps.
    """
    names = list(FEATURES)
    d = range(len(names))
    moments = [*[f"m_{i}" for i in d], *[f"c_{i}_{j}" for i in d for j in range(i + 1)]]
    around = [F.struct(F.lit(k).alias("level"), _pool(*c).alias("pool"), _pool(*_POOLS[max(k - 1, 0)]).alias("around"))
              for k, c in enumerate(_POOLS)]
    pools = materialize(rows.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
                        .select("n", F.inline(F.array(*around)))
                        .groupBy("level", "pool", "around").agg(F.sum("n").alias("n")), "quality-groups")
    members = materialize(rows.select(*names, F.explode(F.array(*[_pool(*c) for c in _POOLS])).alias("pool")),
                          "quality-features")
    quartiles = members.groupBy("pool").agg(*[
        F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(f"q_{i}") for i, n in enumerate(names)])
    state = _factor(quartiles.select(
        "pool", *[F.col(f"q_{i}")[1].alias(f"m_{i}") for i in d],
        *[(F.pow((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349, F.lit(2.0)) if i == j
           else F.lit(0.0)).alias(f"c_{i}_{j}") for i in d for j in range(i + 1)]))
    for _ in range(CONCENTRATION_STEPS):
        state = materialize(state, "quality-estimate")
        measured = _distance(members.join(F.broadcast(state), "pool"))
        cuts = measured.groupBy("pool").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("cut"))
        core = measured.join(F.broadcast(cuts), "pool").filter("distance <= cut")
        state = _factor(core.groupBy("pool").agg(
            *[F.avg(n).alias(f"m_{i}") for i, n in enumerate(names)],
            *[F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i in d for j in range(i + 1)]))
    state = materialize(state.select("pool", *moments), "quality-estimate")
    state = materialize(_factor(_lean(state, pools, _mixed_moments)), "quality-estimate")
    middles = materialize(_distance(members.join(F.broadcast(state), "pool")).groupBy("pool").agg(
        F.percentile_approx("distance", 0.5, 1000).alias("middle")), "quality-scale")
    scale = _lean(middles, pools, lambda weight, own, outer: {
        "middle": weight * own("middle") + (1 - weight) * outer("middle")})
    measured = _distance(rows.withColumn("pool", _pool(*_POOLS[-1])).join(F.broadcast(state.join(scale, "pool")), "pool"))
    return (measured
            .withColumn("distance", F.col("distance") / F.greatest(F.col("middle") / CHI2_MEDIAN, F.lit(1.0)))
            .select(*rows.columns, "distance"))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          source_col: str = "source") -> DataFrame:
    """One row per document with its statistics, ``base_failed`` and ``kept``.

    Texts under ``MIN_WORDS`` words (also null and empty ones) and texts with
    more than ``MAX_REPEAT_PERCENT`` percent of repeated words fail the fixed
    limits; the estimates are fitted on the others. Null languages and sources
    form groups of their own. ``distance`` is null where the limits failed.
    """
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                      F.col(lang_col).cast("string").alias("lang"),
                      F.col(source_col).cast("string").alias("source"))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    rows = materialize(features(text_statistics(own, "id")).withColumn("base_failed", failed),
                       "quality-statistics")
    passed = outlier_distances(rows.filter("not base_failed"))
    result = passed.unionByName(rows.filter("base_failed").withColumn("distance", F.lit(None).cast("double")))
    return (result.withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE))
            .withColumnRenamed("id", id_col))


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
              source_col: str = "source") -> DataFrame:
    """The documents that pass, with all their columns.

    Each is judged by itself, so ids may be null or shared; repeated rows stay repeated.
    """
    key = F.xxhash64(id_col, text_col, lang_col, source_col)
    judged = judge(docs.select(key.alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
                               F.col(source_col).alias("source")), "id")
    good = judged.filter("kept").select(F.col("id").alias("key")).distinct()
    return as_rows(docs, key=key).join(good, "key", "left_semi").select("row.*")
