"""Upload ingestion against an independent line-by-line parser in plain Python."""

from __future__ import annotations

import csv
import os
import re

import pytest
from pyspark.sql import functions as F

from tessera.plans import uploads
from tessera.sources import uploads as U

INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$")


def fields(text: str, sep: str):
    return next(csv.reader([text], delimiter=sep, quotechar='"', doublequote=True,
                           strict=False))


def passenger_ok(text: str, train: bool) -> bool:
    names = U.PASSENGER_TRAIN_FIELDS if train else U.PASSENGER_SCORE_FIELDS
    try:
        f = fields(text, ",")
    except csv.Error:
        return False
    if len(f) != len(names) or text.count('"') % 2:
        return False
    for name, v in zip(names, f):
        if name in U.PASSENGER_REQUIRED_INTS and not (INT.match(v) and abs(int(v)) < 2**31):
            return False
        if name in U.PASSENGER_OPTIONAL_DECIMALS and v and not DEC.match(v):
            return False
    return True


def page_ok(text: str) -> bool:
    try:
        f = fields(text, "\t")
    except csv.Error:
        return False
    if len(f) != len(U.PAGE_COLUMNS):
        return False
    for (name, kind), v in zip(U.PAGE_COLUMNS, f):
        if name in ("urlid", "label") and not INT.match(v):
            return False
        if kind != "string" and not DEC.match(v):
            return False
    return True


def digit_ok(text: str, train: bool) -> bool:
    parts = text.split(",")
    if len(parts) != 784 + train or not all(INT.match(p) for p in parts):
        return False
    vals = [int(p) for p in parts]
    pixels = vals[1:] if train else vals
    return all(0 <= v <= 255 for v in pixels) and (not train or 0 <= vals[0] <= 9)


def independent_kinds(rows):
    headers = {}
    for f, n, line in rows:
        if n == 1:
            clean = line[:-1] if line.endswith("\r") else line
            headers[f] = clean[1:] if clean.startswith("﻿") else clean
    out = {}
    for f, n, line in rows:
        clean = line[:-1] if line.endswith("\r") else line
        if n == 1:
            out[(f, n)] = "header"
            continue
        if clean == headers.get(f):
            out[(f, n)] = "header"
        elif clean == "":
            out[(f, n)] = "blank"
        else:
            folder = f.split("incoming/")[1].split("/")[0]
            ok = {"passengers_train": lambda t: passenger_ok(t, True),
                  "passengers_score": lambda t: passenger_ok(t, False),
                  "pages_train": page_ok,
                  "digits_train": lambda t: digit_ok(t, True),
                  "digits_score": lambda t: digit_ok(t, False)}.get(folder, lambda t: False)
            out[(f, n)] = "good" if ok(clean) else "bad"
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_line_kinds_match_independent_parser(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    raw = [(r["file_name"], r["line_no"], r["line"]) for r in
           spark.read.parquet(os.path.join(root, "upload_lines.parquet")).collect()]
    want = independent_kinds(raw)
    got = {(r["file_name"], r["line_no"]): r["kind"] for r in
           uploads.classified(spark, root).select("file_name", "line_no", "kind").collect()}
    assert got == want


def test_typed_passengers_match_independent_parser(spark, sf):
    raw = {(r["file_name"], r["line_no"]): r["line"] for r in
           spark.read.parquet(os.path.join(sf, "upload_lines.parquet")).collect()}
    for r in uploads.ingest_passenger_files(spark, sf).collect():
        line = raw[(r["file_name"], r["line_no"])]
        line = line[:-1] if line.endswith("\r") else line
        f = fields(line, ",")
        train = "/passengers_train/" in r["file_name"]
        if not train:
            f.insert(1, "")
        assert r["passenger_id"] == int(f[0]) and r["name"] == (f[3] or None)
        assert r["survived"] == (int(f[1]) if train else None)
        assert r["age"] == (float(f[5]) if f[5] else None)
        assert r["ticket"] == (f[8] or None) and r["embarked"] == (f[11] or None)


def test_each_line_is_split_once_by_its_own_format(spark, sf, capsys):
    spark.catalog.clearCache()  # show the plan itself, not a table cached by an earlier query
    uploads.classified(spark, sf).filter("kind = 'good'").explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical")[0]
    assert plan.lower().count("csvtostructs") + plan.lower().count("from_csv") == 3


def test_page_counts_may_be_written_as_decimals(spark):
    # Lines made up for this test: a count as 12.0, and an id as 7.0, which is not allowed.
    def line(urlid, links):
        values = {"urlid": urlid, "numberoflinks": links}
        return "\t".join(f'"{values.get(name, "?" if kind == "string" else "1")}"'
                         for name, kind in U.PAGE_COLUMNS)
    name = "incoming/pages_train/a.tsv"
    header = "\t".join(n for n, _ in U.PAGE_COLUMNS)
    rows = [(name, i + 1, text) for i, text in
            enumerate([header, line("7", "12.0"), line("7.0", "12"), line("8", "many")])]
    lines = U.classify(spark.createDataFrame(rows, "file_name string, line_no int, line string")
                       .selectExpr("*", "timestamp_ntz'2026-05-01' AS uploaded_at"))
    assert [(r["line_no"], r["numberoflinks"]) for r in U.good_pages(lines).collect()] == [(2, 12)]
    assert [r["line_no"] for r in U.bad_lines(lines).orderBy("line_no").collect()] == [3, 4]


@pytest.mark.parametrize("ingest, folders", [
    (uploads.ingest_passenger_files, ["passengers_train", "passengers_score"]),
    (uploads.ingest_page_files, ["pages_train"]),
    (uploads.ingest_digit_files, ["digits_train", "digits_score"])])
def test_ingestion_writes_tables_and_quarantine(spark, sf, tmp_path, ingest, folders):
    out = str(tmp_path / "out")
    result = ingest(spark, sf, out)
    kinds = (uploads.classified(spark, sf).filter(F.col("folder").isin(folders))
             .groupBy("folder", "kind").count().collect())
    found = {(r["folder"], r["kind"]): r["count"] for r in kinds}
    for folder in folders:
        assert spark.read.parquet(f"{out}/{folder}").count() == found[folder, "good"] > 0
    assert result.count() == sum(found[f, "good"] for f in folders)
    assert spark.read.parquet(f"{out}/quarantine").count() == sum(found.get((f, "bad"), 0) for f in folders)
