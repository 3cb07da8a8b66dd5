"""Pieces shared by the task plans: lookups, reports, written outputs, timing."""

from __future__ import annotations

import json
import logging
import os
import time
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import persist, releases_caches, run_dir
from tessera.sources.tables import read_table

__all__ = ["class_descriptions", "finished", "join_path", "log", "output_dir", "persist",
           "releases_caches", "run_dir", "save_report", "stopwatch", "write_output"]

log = logging.getLogger("tessera")

def class_descriptions(spark: SparkSession, root: str, task: str) -> dict[int, str]:
    """class_id -> description for one task, read from ``class_names``.

    The table describes the classes of a model, one row each, and does not grow
    with the data.
    """
    rows = (read_table(spark, root, "class_names")
            .filter(F.col("task") == task).select("class_id", "description").collect())
    return {int(r["class_id"]): r["description"] for r in rows}


def finished(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Compute a result now, while the query's caches are alive: write it to the
    shared folder and return it read back."""
    return write_output(spark, df, run_dir(spark, "result"))


def write_output(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a result table as parquet and return it read back (lineage cut).

    The path must not exist yet: results never replace existing data.
    """
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def save_report(spark: SparkSession, report: dict, path: str) -> None:
    """Write a run report as one JSON document next to the job's outputs."""
    text = json.dumps(report, default=str, sort_keys=True)
    spark.createDataFrame([(text,)], "report string").coalesce(1) \
        .write.mode("errorifexists").text(path)
    log.info("report %s: %s", path, text)


def output_dir(spark: SparkSession, job: str, out: str | None) -> str:
    return out if out else run_dir(spark, job)


@contextmanager
def stopwatch():
    """Measure wall time: ``with stopwatch() as sw: ...; sw()`` gives seconds."""
    start = time.perf_counter()
    end: list[float] = []
    yield lambda: (end[0] if end else time.perf_counter()) - start
    end.append(time.perf_counter())


def join_path(*parts: str) -> str:
    return os.path.join(*parts)
