"""Toxicity scores from the nearest labelled examples.

A bounded sample of labelled texts is indexed by TF-IDF vectors over words and
their first letters, so that inflected forms meet. Terms weigh more the better
they tell the two labels apart, and those that differ no more than by chance
are left out: cosines over all of them follow the topic of a text instead. The nearest examples of a text are found exactly by
cosine through an inverted index in blocks: the largest weight of each term in
each block bounds what the block can hold, and blocks that cannot reach the
nearest found so far are skipped. The neighbours' votes, weighted by
similarity, are calibrated to probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.scratch import materialize
from tessera.llm.tokens import find_words, mix, no_nulls, pieces, ranges

# Labelled texts that are learned from, at most, per label.
MAX_EXAMPLES = 4_000
# How many examples must hold a term of the vectors.
MIN_EXAMPLES = 3
# A term tells the labels apart if its shares differ by this factor and so many standard errors.
MIN_RATIO, MIN_GAP = 4.0, 1.6
NEIGHBOURS = 15
BLOCK = 512
PREFIXES = (4, 5, 6)


# A table over the leading bits of term hashes rules out most unknown terms at once.
_FILTER_BITS = 20


def _leading(terms: np.ndarray) -> np.ndarray:
    return terms >> np.uint64(64 - _FILTER_BITS)


def text_terms(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, count) of a piece of texts; terms are hashed words and word beginnings.

    With ``known``, a sorted array of terms, others are left out.
    """
    words = find_words(texts, marks_apart=True)
    length = words.end - words.start
    maybe = None
    if known is not None:
        maybe = np.zeros(1 << _FILTER_BITS, bool)
        maybe[_leading(known)] = True
    rows, terms = [], []
    for n in (0, *PREFIXES):
        term = mix(words.prefix_hash(n) + np.uint64(n)) if n else words.hash
        use = length > n
        if maybe is not None:
            use &= maybe[_leading(term)]
        rows.append(words.row[use])
        terms.append(term[use])
    row, term = np.concatenate(rows), np.concatenate(terms)
    if known is not None:
        use = np.isin(term, known)
        row, term = row[use], term[use]
    order = np.lexsort((term, row))
    row, term = row[order], term[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (term[1:] != term[:-1])
    at = np.flatnonzero(new)
    return row[at], term[at], np.diff(np.append(at, len(row)))


def _term_counts(batches):
    """In how many texts of each label a term occurs, summed within the task."""
    terms, counts = np.empty(0, np.uint64), np.empty((0, 2), np.int64)
    for batch in batches:
        labels = np.asarray(batch.column("label")).astype(np.int64)
        for first, part in pieces(no_nulls(batch.column("text"))):
            row, term, _ = text_terms(part)
            distinct, back = np.unique(np.concatenate([terms, term]), return_inverse=True)
            total = np.zeros((len(distinct), 2), np.int64)
            total[back[:len(terms)]] = counts
            np.add.at(total, (back[len(terms):], labels[first + row]), 1)
            terms, counts = distinct, total
    yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts[:, 0]), pa.array(counts[:, 1])],
                                     ["term", "clean", "toxic"])


def _text_counts(terms: np.ndarray):
    """In how many texts each of the given terms occurs, summed within the task."""
    def run(batches):
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for _, part in pieces(no_nulls(batch.column("text"))):
                total += np.bincount(np.searchsorted(terms, text_terms(part, terms)[1]), minlength=len(terms))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["number", "texts"])
    return run


def _vectors(texts: pa.Array, terms: np.ndarray, idf: np.ndarray):
    """Unit TF-IDF vectors of a piece of texts as (row, term number, weight), and their lengths before."""
    row, term, count = text_terms(texts, terms)
    number = np.searchsorted(terms, term)
    weight = (1 + np.log(count)) * idf[number]
    norm = np.sqrt(np.bincount(row, weight ** 2, len(texts)))
    return row, number, weight / norm[row], norm


@dataclass
class BlockIndex:
    """Inverted index of unit vectors: postings per block of examples, with each term's largest weight."""

    postings: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    peaks: np.ndarray
    labels: np.ndarray

    @staticmethod
    def build(row: np.ndarray, number: np.ndarray, weight: np.ndarray, labels: np.ndarray, n_terms: int) -> BlockIndex:
        n_blocks = -(-len(labels) // BLOCK)
        peaks = np.zeros((n_terms, n_blocks), np.float64)
        np.maximum.at(peaks, (number, row // BLOCK), weight)
        postings = []
        for b in range(n_blocks):
            mine = row // BLOCK == b
            order = np.argsort(number[mine], kind="stable")
            term = number[mine][order]
            postings.append((np.searchsorted(term, np.arange(n_terms + 1)).astype(np.int32),
                             (row[mine][order] % BLOCK).astype(np.int16), weight[mine][order]))
        return BlockIndex(postings, peaks, labels)

    def nearest(self, number: np.ndarray, weight: np.ndarray, k: int = NEIGHBOURS, without: int = -1
                ) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of largest positive cosine, ties to the lower example: (example, cosine)."""
        bounds = weight @ self.peaks[number]
        best = np.empty(0, np.int64)
        cosine = np.empty(0)
        for b in np.argsort(-bounds, kind="stable"):
            if bounds[b] <= 0 or len(best) == k and bounds[b] < cosine[-1] - 1e-12:
                break
            starts, rows, weights = self.postings[b]
            first, length = starts[number], starts[number + 1] - starts[number]
            at = ranges(first, length)
            dots = np.bincount(rows[at], np.repeat(weight, length) * weights[at], BLOCK)
            hit = np.flatnonzero(dots > 0)
            best = np.append(best, b * BLOCK + hit)
            cosine = np.append(cosine, dots[hit])
            keep = best != without
            best, cosine = best[keep], cosine[keep]
            order = np.lexsort((best, -np.round(cosine, 12)))[:k]
            best, cosine = best[order], cosine[order]
        return best, cosine


def _evidence(labels: np.ndarray, best: np.ndarray, cosine: np.ndarray, norm: float) -> tuple[float, float, float]:
    """Vote of the neighbours between -1 and 1, the same times their mean similarity, and times
    how much the text's terms tell: a few weak ones can be close to an example too."""
    if not len(best):
        return 0.0, 0.0, 0.0
    signed = cosine * (2.0 * labels[best] - 1)
    vote = signed.sum() / cosine.sum()
    return vote, signed.sum() / NEIGHBOURS, vote * np.log1p(norm)


def _fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression with a small ridge, by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    ridge = 1e-3 * weight.sum() * np.eye(len(w))
    ridge[0, 0] = 1e-9
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        grad = x.T @ (weight * (p - y)) + ridge @ w
        w -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, grad)
    return w


def toxicity_scores(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """One row per document: the id, ``score`` (0 to 1), ``neighbours`` (ids of the
    nearest examples, closest first) and ``similarities``.

    ``labelled`` holds ids and 0/1 labels of some documents; up to
    ``max_examples`` of each label, chosen by a hash of the id, are learned
    from. Every document is scored from its whole text. A document without any
    telling term, such as an empty or null text, has no neighbours and gets the
    share that such examples have. Without examples of both labels the score is
    the share of toxic ones, or 0.
    """
    spark = docs.sparkSession
    named = labelled.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")) \
        .filter("id is not null and label in (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
    totals = {r["label"]: r["count"] for r in named.groupBy("label").count().collect()}
    picked = [named.filter(F.col("label") == v).orderBy(F.xxhash64("id"), "id").limit(max_examples) for v in (0, 1)]
    table = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = table.schema["id"].dataType.simpleString()
    examples = materialize(table.join(F.broadcast(picked[0].unionByName(picked[1])), "id"), "labelled-texts")

    sizes = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    n = [max(sizes.get(v, 0), 1) for v in (0, 1)]
    # How far a term's share differs between the labels, in standard errors.
    share = (F.col("clean") + F.col("toxic")) / float(sum(n))
    toxic, clean = F.col("toxic") / n[1], F.col("clean") / n[0]
    telling = F.greatest(toxic, clean) >= MIN_RATIO * F.least(toxic, clean)
    gap = F.abs(toxic - clean) / F.sqrt(share * (1.0001 - share) * (1 / n[0] + 1 / n[1]))
    chosen = (examples.select("text", "label").mapInArrow(_term_counts, "term long, clean long, toxic long")
              .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .filter(F.col("clean") + F.col("toxic") >= MIN_EXAMPLES).withColumn("gap", gap)
              .filter(telling & (F.col("gap") >= MIN_GAP)).select("term", "gap").toArrow())
    terms = np.asarray(chosen["term"]).view(np.uint64)
    order = np.argsort(terms)
    terms = terms[order]
    texts = (table.select("text").mapInArrow(_text_counts(terms), "number long, texts long")
             .groupBy("number").agg(F.sum("texts").alias("texts")).toArrow())
    known = np.ones(len(terms))
    known[np.asarray(texts["number"])] = np.asarray(texts["texts"])
    idf = (np.log(table.count() / known) + 1) * np.asarray(chosen["gap"])[order] ** 2

    def example_vectors(batches):
        for batch in batches:
            for first, part in pieces(no_nulls(batch.column("text"))):
                row, number, weight, norm = _vectors(part, terms, idf)
                ends = np.append(0, np.cumsum(np.bincount(row, minlength=len(part)))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(first, len(part)), batch.column("label").slice(first, len(part)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(number.astype(np.int64))),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(weight)), pa.array(norm)],
                    ["id", "label", "terms", "weights", "norm"])

    vectors = (examples.mapInArrow(example_vectors, f"id {kind}, label int, terms array<long>, weights array<double>, norm double")
               .orderBy("label", "id").toArrow().combine_chunks())
    labels = np.asarray(vectors["label"])
    ids = vectors["id"].combine_chunks()
    lists = vectors["terms"].combine_chunks()
    row = np.repeat(np.arange(len(labels)), np.diff(np.asarray(lists.offsets)))
    number, weight = np.asarray(lists.flatten()), np.asarray(vectors["weights"].combine_chunks().flatten())
    index = BlockIndex.build(row, number, weight, labels, len(terms))
    cuts = np.searchsorted(row, np.arange(len(labels) + 1))
    norms = np.asarray(vectors["norm"])
    told = np.array([_evidence(labels, *index.nearest(number[a:b], weight[a:b], without=i), norms[i]) if b > a else (0.0,) * 3
                     for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))]).reshape(-1, 3)
    # Examples stand for all labelled rows of their label.
    stand_for = np.array([totals.get(v, 0) / n[v] for v in (0, 1)])
    if len(set(labels.tolist())) == 2:
        model = _fit(told, labels, stand_for[labels])
    else:
        model = np.array([30.0 if len(labels) and labels[0] else -30.0, 0.0, 0.0, 0.0])
    shared = spark.sparkContext.broadcast((terms, idf, index, ids, {v: i for i, v in enumerate(ids.to_pylist())}, model))

    def score(batches):
        terms, idf, index, ids, row_of, model = shared.value
        for batch in batches:
            # An example has no say in its own score.
            own = [row_of.get(v, -1) for v in batch.column("id").to_pylist()]
            for first, part in pieces(no_nulls(batch.column("text"))):
                row, number, weight, norm = _vectors(part, terms, idf)
                cuts = np.searchsorted(row, np.arange(len(part) + 1))
                told = np.zeros((len(part), 3))
                found = [(np.empty(0, np.int64), np.empty(0))] * len(part)
                for i in np.flatnonzero(np.diff(cuts)):
                    a, b = cuts[i], cuts[i + 1]
                    found[i] = index.nearest(number[a:b], weight[a:b], without=own[first + i])
                    told[i] = _evidence(index.labels, *found[i], norm[i])
                ends = pa.array(np.append(0, np.cumsum([len(f[0]) for f in found])).astype(np.int32))
                logit = np.clip(model[0] + told @ model[1:], -30, 30)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(first, len(part)), pa.array(1 / (1 + np.exp(-logit))),
                    pa.ListArray.from_arrays(ends, ids.take(pa.array(np.concatenate([f[0] for f in found])))),
                    pa.ListArray.from_arrays(ends, pa.array(np.concatenate([f[1] for f in found])))],
                    ["id", "score", "neighbours", "similarities"])

    return table.mapInArrow(score, f"id {kind}, score double, neighbours array<{kind}>, similarities array<double>") \
        .withColumnRenamed("id", id_col)
