"""Near-duplicate components against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from tessera.llm import minhash_dedup

SCHEMA = "doc_id long, text string, node string, place long"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return frozenset(tuple(words[i:i + 3]) for i in range(max(len(words) - 2, 1))) if words else frozenset()


def expected(rows):
    """Smallest id that links lead to, by comparing all pairs."""
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= 85 * (len(a) + len(sets[j]) - both):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    return {r[0]: (len(sets[i]), min(rows[j][0] for j in range(len(rows)) if root[j] == root[i])) for i, r in enumerate(rows)}


@pytest.fixture(scope="module")
def rows():
    """A large family of edited copies, chains of edits, short, empty and repeated texts."""
    rng = random.Random(2)
    def text(n):
        return ["".join(rng.choices("abcdefgh", k=4)) for _ in range(n)]
    base, found = text(120), [None, "", " \n", "one", "one two", "two one", "one two"]
    for _ in range(150):
        copy = list(base)
        for place in rng.sample(range(120), rng.randint(0, 5)):
            copy[place] = "new" + str(rng.random())
        found.append(" ".join(copy))
    chain = text(100)
    for i in range(12):
        chain[i * 8] = f"edit{i}"
        found.append(" ".join(chain))
    found += [" ".join(text(rng.randint(3, 60))) for _ in range(60)]
    ids = rng.sample(range(1000), len(found))
    return list(zip(ids, found))


def test_components_equal_brute_force(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(4)
    got = {r["doc_id"]: r for r in minhash_dedup.near_duplicates(docs).collect()}
    want = expected(rows)
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == want
    assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items())
    assert len({c for _, c in want.values()}) < len(rows) - 100


def test_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d", "", 0), (3, "a b c d", "", 0), (3, "a b c d", "", 0), (None, None, "", 0)], SCHEMA)
    got = sorted(((r["doc_id"], r["component_id"], r["kept"]) for r in minhash_dedup.near_duplicates(docs).collect()), key=str)
    assert got == [(3, 3, True), (3, 3, True), (None, 3, False), (None, None, True)]
    assert minhash_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_pairs_at_the_threshold_survive():
    """The chance to drop a pair stays small: least shares of equal values rise towards the threshold."""
    limits = minhash_dedup.least_equal(0.85)
    assert [n for n, _ in limits] == [25, 50, 75, 100, 125, 150]
    assert all(0.5 < m / n < 0.85 for n, m in limits) and limits[0][1] / 25 < limits[-1][1] / 150
