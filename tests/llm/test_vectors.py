"""Vector codes and hard negatives against brute force. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives, vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int, row int, codes int"


@pytest.fixture(scope="module")
def vectors():
    """Clusters, repeated vectors and ties; ids are out of order."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    points = np.round(centres[rng.integers(0, 12, 700)] + 0.2 * rng.normal(size=(700, 8)), 2)
    points[100:160] = points[100]
    return rng.permutation(2000)[:700], points, rng.integers(0, 4, 700)


@pytest.fixture(scope="module")
def table(spark, vectors):
    ids, points, labels = vectors
    odd = [(-1, None, 1, 0, 0), (-2, [float("nan")] * 8, 1, 0, 0), (-3, [None] * 8, 1, 0, 0), (-4, [float("inf")] * 8, 1, 0, 0)]
    rows = [(int(i), p.tolist(), int(c), 0, 0) for i, p, c in zip(ids, points, labels)]
    return spark.createDataFrame(rows + odd, SCHEMA).repartition(3).cache()


def test_codes_equal_plain_k_means(table, vectors):
    ids, points, labels = vectors
    whole = np.floor(1024 * points).astype(int)
    start = whole[np.argsort(ids)[:16]]
    coded, books = vector_codes.compress(table, keep=["label"], entries=16)
    got = {r["vec_id"]: r for r in coded.collect()}
    assert sorted(got) == sorted(ids.tolist()) and coded.columns == ["vec_id", "label", "codes", "error"]
    error = np.zeros(len(ids), int)
    for p in range(4):
        part, book = whole[:, 2 * p:2 * p + 2], start[:, 2 * p:2 * p + 2].copy()
        for last in (False, False, False, False, True):
            away = ((part[:, None] - book) ** 2).sum(-1)
            nearest = away.argmin(1)
            for e in () if last else np.unique(nearest):
                book[e] = part[nearest == e].sum(0) // (nearest == e).sum()
        assert (books[p] == book).all()
        assert [got[i]["codes"][p] for i in ids.tolist()] == nearest.tolist()
        error += away.min(1)
    assert [got[i]["error"] for i in ids.tolist()] == error.tolist()
    codes = np.array([got[i]["codes"] for i in ids.tolist()])
    assert (((vector_codes.restore(codes, books) * 1024 - whole) ** 2).sum(1) == error).all()


def test_short_lists_keep_the_nearest_entry():
    rng = np.random.default_rng(1)
    low = rng.integers(-50, 50, (40, 3))
    high = low + rng.integers(0, 20, (40, 3))
    book = rng.integers(-60, 60, (30, 3))
    lists = vector_codes.short_lists(low, high, book)
    for a, b, allowed in zip(low, high, lists):
        points = rng.integers(a, b + 1, (50, 3))
        assert allowed[((points[:, None] - book) ** 2).sum(-1).argmin(1)].all()
    assert lists.mean() < 0.5


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(np.arange(16), np.arange(16)), -1).reshape(-1, 2)
    walk = grid[np.argsort(vector_codes.hilbert_keys(grid))]
    assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()


def test_hard_negatives_equal_brute_force(table, vectors):
    ids, points, labels = vectors
    order = np.argsort(ids)
    ids, whole, labels = ids[order], np.floor(256 * points[order]).astype(int), labels[order]
    want = []
    for a in np.flatnonzero(ids % 20 == 0):
        score = whole @ whole[a]
        best = np.argsort(-score, kind="stable")
        for p in [i for i in best if labels[i] == labels[a] and i != a][:5]:
            near = [i for i in best if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            want += [(ids[a], ids[p], r, ids[n], score[p], score[n]) for r, n in enumerate(near[:10], 1)]
    repeated = table.unionByName(table.filter("vec_id % 3 = 0"))
    found = [tuple(r) for r in hard_negatives.mine(repeated, F.col("vec_id") % 20 == 0).collect()]
    assert len(want) > 100 and sorted(found) == sorted(want)


def test_empty_tables(table):
    empty = table.filter("vec_id < 0")
    coded, books = vector_codes.compress(empty)
    assert coded.count() == 0 and books.size == 0
    assert hard_negatives.mine(empty, F.lit(True)).count() == 0
