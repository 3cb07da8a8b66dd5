"""Column expressions on small rows built here, including odd ones."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tessera.functions import arrays, encoding, splits


def test_hash_unit_matches_md5_definition(spark):
    df = spark.createDataFrame([(k,) for k in [0, 1, 17, 892, 10**12]], "id bigint")
    got = {r["id"]: r["u"] for r in df.select("id", splits.hash_unit("id").alias("u")).collect()}
    for k, u in got.items():
        want = int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) / 2**32
        assert u == pytest.approx(want, abs=0)


def test_three_way_split_is_disjoint_complete_and_partition_free(spark):
    df = spark.range(2000).withColumnRenamed("id", "key")
    a = df.select("key", splits.three_way_split("key").alias("s"))
    b = df.repartition(7).select("key", splits.three_way_split("key").alias("s"))
    rows_a, rows_b = dict(a.collect()), dict(b.collect())
    assert rows_a == rows_b and len(rows_a) == 2000
    share = sum(v == "train" for v in rows_a.values()) / 2000
    assert 0.75 < share < 0.85


def test_binary_flag_is_exact(spark):
    df = spark.createDataFrame([("male",), ("Male",), (None,), (" male",)], "sex string")
    assert [r[0] for r in df.select(encoding.binary_flag("sex", "male")).collect()] == [1, 0, 0, 0]


def test_port_code_and_indicators(spark):
    df = spark.createDataFrame([("C",), ("Q",), ("S",), ("X",), (None,), ("",)], "e string")
    inds = encoding.fixed_indicators("e", ["C", "Q"])
    rows = df.select(encoding.category_code("e", {"C": 1, "Q": 2}, 3), *inds).collect()
    assert [tuple(r) for r in rows] == [(1, 1, 0, 0), (2, 0, 1, 0), (3, 0, 0, 1), (3, 0, 0, 1),
                                        (3, 0, 0, 0), (3, 0, 0, 0)]


def test_fill_zero(spark):
    df = spark.createDataFrame([(None,), (7.5,), (0.0,)], "fare double")
    assert [r[0] for r in df.select(encoding.fill_zero("fare")).collect()] == [0.0, 7.5, 0.0]


def test_learned_indicators_unseen_and_null_give_zeros(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("z",)], "c string")
    rows = df.select(*encoding.learned_indicators("c", ["a", "b"])).collect()
    assert [tuple(r) for r in rows] == [(0.0, 1.0), (1.0, 0.0), (0.0, 0.0), (0.0, 0.0)]


def test_url_host(spark):
    urls = ["http://WWW.Example.com/a?b", "https://h.test:8080/x", "http://q.test?x=1",
            "http://plain.test"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r[0] for r in df.select(encoding.url_host("url")).collect()] == [
        "www.example.com", "h.test", "q.test", "plain.test"]


def test_reshape_row_major_and_wrong_length(spark):
    df = spark.createDataFrame([(list(range(784)),)], "v array<int>")
    img = df.select(arrays.reshape(F.col("v")).alias("m")).first()["m"]
    assert len(img) == 28 and all(img[r][c] == 28 * r + c for r in range(28) for c in range(28))
    bad = spark.createDataFrame([(list(range(783)),)], "v array<int>")
    with pytest.raises(Exception):
        bad.select(arrays.reshape(F.col("v"))).collect()


def test_invalid_pixels_lists_only_bad_entries(spark):
    df = spark.createDataFrame([([0, None, 256, -1, 255],)], "v array<int>")
    row = df.select(arrays.invalid_pixels(F.col("v")).alias("bad"),
                    arrays.has_invalid_pixel(F.col("v")).alias("any")).first()
    assert [(s["pixel"], s["value"]) for s in row["bad"]] == [(1, None), (2, 256), (3, -1)]
    assert row["any"] is True


def test_weighted_split_matches_three_way(spark):
    df = spark.range(3000).withColumnRenamed("id", "key")
    a = df.select(splits.three_way_split("key").alias("s"))
    b = df.select(splits.weighted_split("key", {"train": 8, "validation": 1, "test": 1})
                  .alias("s"))
    assert [r[0] for r in a.collect()] == [r[0] for r in b.collect()]
