"""Readers and upload parsing on small files and lines built here."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.plans.page import drop_sentinel_rows
from tessera.sources import text, uploads

HEADER = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"


def write(lines: list[str], suffix: str, newline: str = "\r\n") -> str:
    folder = tempfile.mkdtemp(prefix="tessera-read-")
    path = os.path.join(folder, f"part{suffix}")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(newline.join(lines) + newline)
    return folder


def test_read_csv_quotes_and_repeated_header(spark):
    # Made-up passenger lines for the test.
    folder = write([HEADER,
                    '1,0,3,"Doe, Ms. A (Bee"")""",female,22,1,0,A/5 21171,7.25,,S',
                    HEADER,
                    '2,1,1,"Roe, Mr. B ",male,,0,0,PC 17599,71.2833,C85,C'], ".csv")
    schema = ("passenger_id bigint, survived int, pclass int, name string, sex string, "
              "age double, sibsp int, parch int, ticket string, fare double, cabin string, "
              "embarked string")
    rows = text.read_csv(spark, folder, schema).orderBy("passenger_id").collect()
    assert len(rows) == 2
    assert rows[0]["name"] == 'Doe, Ms. A (Bee")"'
    assert rows[1]["name"] == "Roe, Mr. B " and rows[1]["age"] is None


def test_read_tsv_keeps_sentinel_columns_as_text(spark):
    folder = write(["id\tscore\tratio", "1\t0.5\t1.5", "2\t?\t2.5"], ".tsv", newline="\n")
    df = text.read_tsv(spark, folder)
    types = dict(df.dtypes)
    assert types["score"] == "string" and types["ratio"] == "double"


def test_sentinel_filter_exact_match_only(spark):
    df = spark.createDataFrame(
        [(1, "http://a.test/?q", "x"), (2, "http://b.test", "?"), (3, None, "y"),
         (4, "?", None)], "id int, url string, cat string")
    kept = [r["id"] for r in drop_sentinel_rows(df).orderBy("id").collect()]
    assert kept == [1, 3]


def classify(spark, rows):
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string, "
                                     "uploaded_at timestamp_ntz")
    return uploads.classify(df)


def test_upload_passenger_lines(spark):
    import datetime
    t = datetime.datetime(2026, 5, 1)
    f = "incoming/passengers_train/a.csv"
    # Made-up upload lines: BOM header, CR endings, a repeated header, a blank,
    # quoted commas, a field too many and text in a number.
    rows = [(f, 1, "﻿" + HEADER + "\r", t),
            (f, 2, '5,1,2,"Is, Miss. X ""Y""",female,48,0,0,W 1,9.15,,S\r', t),
            (f, 3, HEADER + "\r", t),
            (f, 4, "\r", t),
            (f, 5, '6,abc,1,3,"A, Mr. B",male,1,1,0,CA 1,13.0,,S', t),
            (f, 6, '7,0,3,"A, Mr. C",male,unknown,0,0,X,1.0,,S', t),
            (f, 7, '8,0,3,"A, Mr. D",male,,0,0,X,,,', t)]
    lines = classify(spark, rows)
    kinds = {r["line_no"]: r["kind"] for r in lines.collect()}
    assert kinds == {1: "header", 2: "good", 3: "header", 4: "blank", 5: "bad", 6: "bad",
                     7: "good"}
    good = {r["line_no"]: r for r in uploads.good_passengers(lines).collect()}
    assert good[2]["name"] == 'Is, Miss. X "Y"' and good[2]["fare"] == pytest.approx(9.15)
    assert good[7]["age"] is None and good[7]["embarked"] is None
    bad = {r["line_no"]: r["line"] for r in uploads.bad_lines(lines).collect()}
    assert bad[5].startswith("6,abc")
    report = uploads.file_report(lines).first()
    assert (report["lines"], report["header_lines"], report["blank_lines"],
            report["good_lines"], report["bad_lines"]) == (7, 2, 1, 2, 2)


def test_upload_digit_lines(spark):
    import datetime
    t = datetime.datetime(2026, 5, 1)
    f = "incoming/digits_train/d.csv"
    header = "label," + ",".join(f"pixel{j}" for j in range(784))
    ok = "3," + ",".join(str(j % 256) for j in range(784))
    short = "3," + ",".join("0" for _ in range(783))
    out_of_range = "3," + ",".join("300" if j == 5 else "0" for j in range(784))
    bad_label = "12," + ",".join("0" for _ in range(784))
    rows = [(f, i + 1, line, t) for i, line in enumerate([header, ok, short, out_of_range,
                                                          bad_label])]
    lines = classify(spark, rows)
    assert {r["line_no"]: r["kind"] for r in lines.collect()} == {
        1: "header", 2: "good", 3: "bad", 4: "bad", 5: "bad"}
    digit = uploads.good_digits(lines).first()
    assert digit["label"] == 3 and digit["pixels"][:3] == [0, 1, 2] and len(digit["pixels"]) == 784


def test_upload_page_line_keeps_json_text(spark):
    import datetime
    t = datetime.datetime(2026, 5, 1)
    f = "incoming/pages_train/p.tsv"
    names = [n for n, _ in uploads.PAGE_COLUMNS]
    header = "\t".join(f'"{n}"' for n in names)
    values = {n: "1" for n in names}
    values.update(url="http://x.test/a", urlid="42", alchemy_category="?",
                  alchemy_category_score="?", is_news="?", news_front_page="0",
                  boilerplate='{""title"": ""A \\u00e9"", ""body"": ""b""}', avglinksize="2.5")
    line = "\t".join(f'"{values[n]}"' for n in names)
    bad = line.replace('"2.5"', '"abc"')
    lines = classify(spark, [(f, 1, header, t), (f, 2, line, t), (f, 3, bad, t)])
    assert {r["line_no"]: r["kind"] for r in lines.collect()} == {1: "header", 2: "good",
                                                                  3: "bad"}
    page = uploads.good_pages(lines).first()
    assert page["boilerplate"] == '{"title": "A \\u00e9", "body": "b"}'
    assert page["alchemy_category"] == "?" and page["urlid"] == 42


def test_folder_of(spark):
    df = spark.createDataFrame([("incoming/pages_train/x/y.tsv",)], "f string")
    assert df.select(uploads.folder_of(F.col("f"))).first()[0] == "pages_train"
