"""Ingestion of uploaded passenger, page and digit files, with a quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.common import (join_path, output_dir, persist, releases_caches, save_report,
                                  write_output)
from tessera.sources import uploads as U
from tessera.sources.tables import read_table


def classified(spark: SparkSession, root: str) -> DataFrame:
    return U.classify(read_table(spark, root, "upload_lines"))


def _ingest(spark: SparkSession, root: str, job: str, folders: tuple[str, ...], typed,
            out: str | None) -> DataFrame:
    """Write one typed table per folder and the quarantine of their bad lines.

    Returns the typed rows of all ``folders``, read back from what was written.
    """
    raw = read_table(spark, root, "upload_lines")
    lines = persist(U.classify(raw.filter(U.folder_of(F.col("file_name")).isin(*folders))))
    base = output_dir(spark, job, out)
    tables = [write_output(spark, typed(lines.filter(F.col("folder") == folder)),
                           join_path(base, folder)) for folder in folders]
    write_output(spark, U.bad_lines(lines), join_path(base, "quarantine"))
    return reduce(DataFrame.unionByName, tables)


@releases_caches
def ingest_passenger_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write typed passenger rows of uploaded train and score CSV files; quarantine bad lines."""
    return _ingest(spark, root, "ingest_passenger_files", ("passengers_train", "passengers_score"),
                   U.good_passengers, out)


@releases_caches
def ingest_page_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write typed page rows of uploaded TSV files, '?' kept as text; quarantine bad lines."""
    return _ingest(spark, root, "ingest_page_files", ("pages_train",), U.good_pages, out)


@releases_caches
def ingest_digit_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write label (null for score files) and pixels of digit CSV files; quarantine bad lines."""
    return _ingest(spark, root, "ingest_digit_files", ("digits_train", "digits_score"),
                   U.good_digits, out)


@releases_caches
def upload_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line that fails parsing or validation, as stored."""
    return U.bad_lines(classified(spark, root))


@releases_caches
def upload_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Header, blank, good and bad line counts per uploaded file."""
    return U.file_report(classified(spark, root)).select(
        "file_name", "folder", "uploaded_at", "lines", "header_lines",
        F.col("blank_lines"), "good_lines", "bad_lines")


@releases_caches
def upload_volume_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Files, lines, good and bad lines per upload day and folder."""
    report = U.file_report(classified(spark, root))
    return (report.groupBy(F.to_date("uploaded_at").alias("day"), "folder")
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("lines").alias("n_lines"),
                 F.sum("good_lines").alias("good_lines"), F.sum("bad_lines").alias("bad_lines")))


def ingest_uploads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write typed passenger, page and digit tables and the quarantine; return the file report."""
    lines = persist(classified(spark, root))
    base = output_dir(spark, "ingest_uploads", out)
    good = U.good_passengers(lines)
    write_output(spark, good.filter(F.col("file_name").contains("/passengers_train/")),
                 join_path(base, "passengers_train"))
    write_output(spark, good.filter(F.col("file_name").contains("/passengers_score/")),
                 join_path(base, "passengers_score"))
    write_output(spark, U.good_pages(lines), join_path(base, "pages_train"))
    digits = U.good_digits(lines)
    write_output(spark, digits.filter(F.col("label").isNotNull()), join_path(base, "digits_train"))
    write_output(spark, digits.filter(F.col("label").isNull()), join_path(base, "digits_score"))
    write_output(spark, U.bad_lines(lines), join_path(base, "quarantine"))
    report = write_output(spark, U.file_report(lines), join_path(base, "file_report"))
    save_report(spark, {"files": report.count()}, join_path(base, "report"))
    lines.unpersist()
    return report
