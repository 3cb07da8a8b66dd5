"""Hard negatives: rows of other labels that are nearly as close to an anchor as its positives.

All scores are inner products of vectors scaled to integers. The vectors are
dealt into shards, and each shard has an inverted multi-index: both halves of
the vectors have a codebook, and a cell holds the vectors with the same pair of
entries. For an anchor, the best possible score of a cell is the sum of two
bounds, one for each half, of the entry's score plus the entry's radius times
the length of the anchor's half. A heap over the two sorted lists of bounds
gives the cells from the best one down. The search ends when no cell that is
left can change the result, so the result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.scratch import materialize
from tessera.llm.vectors import as_matrix, fits_double, is_complete, scaled

SCALE = 256
# Entries of each half's codebook, and the vectors that the codebooks are learned from, at most.
HALF_ENTRIES = 16
SAMPLE = 4_096
# Vectors of a shard and anchors that meet them in one task, at most about.
SHARD_ROWS = 65_536
ANCHOR_ROWS = 65_536


def _learn_entries(points: np.ndarray, size: int = HALF_ENTRIES, rounds: int = 8) -> np.ndarray:
    """Centres of a k-means clustering that starts from evenly spaced sample rows."""
    centres = points[np.linspace(0, len(points) - 1, min(size, len(points))).astype(int)].astype(np.float64)
    for _ in range(rounds if len(centres) else 0):
        found = _nearest(points, centres)
        for i in np.unique(found):
            centres[i] = points[found == i].mean(0)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * points @ centres.T).argmin(1)


@dataclass
class MultiIndex:
    """Vectors sorted by cell, with both halves' entries and their radii."""

    vectors: np.ndarray
    order: np.ndarray
    edges: np.ndarray
    books: list[np.ndarray]
    radii: list[np.ndarray]

    @staticmethod
    def build(vectors: np.ndarray, books: list[np.ndarray]) -> MultiIndex:
        half = books[0].shape[1]
        codes, used, radii = [], [], []
        for points, book in zip((vectors[:, :half], vectors[:, half:]), books):
            entries, code = np.unique(_nearest(points, book), return_inverse=True)
            away = np.sqrt(((points - book[entries][code]) ** 2).sum(1))
            radius = np.zeros(len(entries))
            np.maximum.at(radius, code, away)
            codes.append(code)
            used.append(book[entries])
            radii.append(radius)
        cell = codes[0] * len(used[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        edges = np.searchsorted(cell[order], np.arange(len(used[0]) * len(used[1]) + 1))
        return MultiIndex(vectors[order], order, edges, used, radii)

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Cells with their first and last row, from the greatest bound of their scores down."""
        half = self.books[0].shape[1]
        bounds = [book @ a + radius * np.sqrt(a @ a)
                  for book, radius, a in zip(self.books, self.radii, (anchor[:half], anchor[half:]))]
        ranked = [np.argsort(-b, kind="stable") for b in bounds]
        left, right = (b[r].tolist() for b, r in zip(bounds, ranked))
        first, second = (r.tolist() for r in ranked)
        edges, width = self.edges, len(right)
        heap = [(-left[0] - right[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < width:
                heapq.heappush(heap, (-left[i] - right[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(left):
                heapq.heappush(heap, (-left[i + 1] - right[0], i + 1, 0))
            cell = first[i] * width + second[j]
            a, b = edges[cell], edges[cell + 1]
            if a < b:
                yield -bound * (1 + 1e-12) + 1e-3, a, b

    def scored(self, anchor: np.ndarray, least: int = 512) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """(rows, scores, bound of all scores that come later), in ever larger groups of cells."""
        parts, size = [], 0
        for bound, a, b in self.cells(anchor):
            if size >= least:
                yield *self._scores(anchor, parts), bound
                parts, size, least = [], 0, 2 * least
            parts.append((a, b))
            size += b - a
        if parts:
            yield *self._scores(anchor, parts), -np.inf

    def _scores(self, anchor: np.ndarray, parts: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
        rows = np.concatenate([np.arange(a, b) for a, b in parts])
        return self.order[rows], (self.vectors[rows] @ anchor).astype(np.int64)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """The k highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def _positives(index: MultiIndex, anchor: np.ndarray, own: int, ids: np.ndarray, same: np.ndarray, k: int):
    found, score = np.empty(0, np.int64), np.empty(0, np.int64)
    for rows, scores, rest in index.scored(anchor):
        use = same[rows] & (rows != own)
        found, score = np.append(found, rows[use]), np.append(score, scores[use])
        best = _best(ids[found], score, k)
        found, score = found[best], score[best]
        if len(found) == k and rest < score[-1]:
            break
    return found, score


def _negatives(index: MultiIndex, anchor: np.ndarray, ids: np.ndarray, other: np.ndarray,
               windows: list[tuple[int, int]], k: int):
    """For each window of hundredfold scores, its k best rows."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in windows]
    open_windows = {w for w, (low, high) in enumerate(windows) if low <= high}
    if not open_windows:
        return found
    for rows, scores, rest in index.scored(anchor):
        rows, scores = rows[other[rows]], scores[other[rows]]
        for w in list(open_windows):
            low, high = windows[w]
            use = (100 * scores >= low) & (100 * scores <= high)
            row, score = np.append(found[w][0], rows[use]), np.append(found[w][1], scores[use])
            best = _best(ids[row], score, k)
            found[w] = row[best], score[best]
            if 100 * rest < low or len(best) == k and rest < found[w][1][-1]:
                open_windows.remove(w)
        if not open_windows:
            break
    return found


def _search(books: list[np.ndarray], visit, names: list[str], id_type: pa.DataType):
    """A function of (anchors, shard) that calls ``visit`` for every anchor and collects its finds."""
    width = sum(b.shape[1] for b in books)

    def run(anchors: pa.Table, shard: pa.Table) -> pa.Table:
        columns: list[list] = [[] for _ in names]
        if anchors.num_rows and shard.num_rows:
            vectors, wanted = as_matrix(shard["vector"], width), as_matrix(anchors["vector"], width)
            largest = max(np.abs(vectors).max(), np.abs(wanted).max())
            if fits_double(largest, width):
                vectors, wanted = vectors.astype(np.float64), wanted.astype(np.float64)
            index = MultiIndex.build(vectors, books)
            # Ids and labels of any type are compared by their rank.
            ids = shard["id"].combine_chunks()
            rank = np.empty(len(ids), np.int64)
            rank[np.asarray(pc.array_sort_indices(ids))] = np.arange(len(ids))
            labels = pc.dictionary_encode(shard["label"].combine_chunks())
            label_of = {v: i for i, v in enumerate(labels.dictionary.to_pylist())}
            number = np.asarray(labels.indices)
            row_of = {v: i for i, v in enumerate(ids.to_pylist())}
            for i, anchor in enumerate(anchors.drop_columns(["vector"]).to_pylist()):
                same = number == label_of.get(anchor["label"], -1)
                for found in visit(index, wanted[i], row_of.get(anchor["id"], -1), rank, same, anchor):
                    rows, scores, extra = found
                    columns[0] += [anchor["id"]] * len(rows)
                    columns[1] += ids.take(pa.array(rows)).to_pylist()
                    columns[2] += scores.tolist()
                    for column, value in zip(columns[3:], extra):
                        column += [value] * len(rows)
        kinds = [id_type, id_type, pa.int64(), id_type, pa.int64()]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)
    return run


def mine(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding",
         label_col: str = "label", scale: int = SCALE, positives: int = 5, negatives: int = 10,
         window: tuple[int, int] = (30, 90)) -> DataFrame:
    """Negatives for every anchor and positive: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    ``anchors`` is a condition that picks the anchors from the rows. The score
    of a row is its inner product with the anchor, each component x counting as
    the integer ``floor(scale * x)``; higher scores come first, ties by the
    smaller id. An anchor's positives are the first ``positives`` other rows of
    its label. The negatives of each are the first ``negatives`` rows of other
    labels whose score lies within ``window``, in hundredths of the positive's.

    Rows with a null id, label or vector and rows with null or non-finite
    components take no part. Of rows that share an id, the one with the least
    label and vector counts. An anchor without positives, or a positive without
    negatives in its window, gives no row.
    """
    spark = vectors.sparkSession
    known = vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & is_complete(F.col(vector_col))) \
        .select(F.col(id_col).alias("id"), F.struct(F.col(label_col).alias("label"),
                                                    scaled(F.col(vector_col), scale).alias("vector"),
                                                    F.coalesce(anchors, F.lit(False)).alias("anchor")).alias("row"))
    table = materialize(known.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "scaled-vectors")
    kind = table.schema["id"].dataType.simpleString()

    sample = table.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("id", "vector").toArrow()
    width = len(sample["vector"][0]) if len(sample) else 2
    points = as_matrix(sample["vector"], width).astype(np.float64)
    books = [_learn_entries(p) for p in np.split(points, [width // 2], axis=1)]

    size = table.agg(F.count(F.lit(1)).alias("rows"), F.count_if("anchor").alias("anchors")).first()
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), ceil(size["rows"] / SHARD_ROWS))
    blocks = max(1, ceil(size["anchors"] / ANCHOR_ROWS))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    shard = table.select("id", "label", "vector", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"),
                         every(blocks).alias("block")).groupBy("shard", "block")
    asked = table.filter("anchor").select("id", "label", "vector")

    def meet(questions: DataFrame, visit, names: dict[str, str]) -> DataFrame:
        dealt = questions.select("*", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                                 every(shards).alias("shard")).groupBy("shard", "block")
        return dealt.cogroup(shard).applyInArrow(_search(books, visit, list(names), sample.schema.field("id").type),
                                                 ", ".join(f"{n} {t}" for n, t in names.items()))

    def best(found: DataFrame, keys: list[str], name: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(f"{name}_score"), f"{name}_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    def visit_positives(index, vector, own, ids, same, anchor):
        yield *_positives(index, vector, own, ids, same, positives), ()

    def visit_negatives(index, vector, own, ids, same, anchor):
        windows = [(window[0] * p["positive_score"], window[1] * p["positive_score"]) for p in anchor["positives"]]
        for p, found in zip(anchor["positives"], _negatives(index, vector, ids, ~same, windows, negatives)):
            yield *found, (p["positive_id"], p["positive_score"])

    first = best(meet(asked, visit_positives, {"anchor_id": kind, "positive_id": kind, "positive_score": "long"}),
                 ["anchor_id"], "positive", positives)
    lists = first.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    questions = materialize(asked.join(lists, "id"), "anchors")
    found = meet(questions, visit_negatives, {"anchor_id": kind, "negative_id": kind, "negative_score": "long",
                                              "positive_id": kind, "positive_score": "long"})
    return best(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
