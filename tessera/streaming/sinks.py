"""Arriving files, per-batch idempotent sinks and saved job state for the streams."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


# State partitions that a new stream gets at most for every core of the cluster.
STATE_PER_CORE = 3
PARTITIONS = "spark.sql.shuffle.partitions"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _committed(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match a pattern and hold the marker of a finished write."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(pattern, "_SUCCESS"))
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().getParent().toString() for f in found or [])


def arriving(spark: SparkSession, schema: StructType | str, landing: str, files_per_batch: int,
             bytes_per_batch: int | None = None) -> DataFrame:
    """The parquet files of a landing folder as a stream.

    A micro-batch takes ``files_per_batch`` files, or with ``bytes_per_batch``
    as many as that size holds, and one at least. Every
    micro-batch costs several jobs, so a folder of many small files is drained
    faster by size.
    """
    limit = ("maxBytesPerTrigger", bytes_per_batch) if bytes_per_batch else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(*limit).parquet(landing)


def write_batch(df: DataFrame, base: str, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows below ``<base>/<table>/batch_id=<id>``, once.

    Every attempt writes a folder of its own. A replayed batch is skipped if an
    attempt was committed (it holds the ``_SUCCESS`` marker); readers pass over
    attempts without one, whatever files those left. Nothing is ever deleted.
    """
    batch = os.path.join(base, table, f"batch_id={batch_id}")
    if not _committed(df.sparkSession, os.path.join(batch, "attempt=*")):
        df.write.parquet(os.path.join(batch, f"attempt={uuid.uuid4().hex}"))


def read_batches(spark: SparkSession, base: str, table: str, schema: str) -> DataFrame:
    """Every committed batch of one output table (empty when nothing arrived yet)."""
    folders = _committed(spark, os.path.join(base, table, "batch_id=*", "attempt=*"))
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def save_state(spark: SparkSession, path: str, state: dict) -> None:
    """Save job state; a job does so only while ``load_state`` finds none."""
    spark.createDataFrame([(json.dumps(state),)], "v string").coalesce(1) \
        .write.mode("append").text(path)


def load_state(spark: SparkSession, path: str) -> dict | None:
    if not _exists(spark, os.path.join(path, "_SUCCESS")):
        return None
    row = spark.read.text(path).first()
    return json.loads(row[0]) if row else None


@contextmanager
def bounded_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in a few partitions per core at most.

    Every task of a stream with state reports on all its partitions, so what the
    driver receives grows with the square of their number. A stream that resumes
    keeps the number it began with.
    """
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, min(int(before), STATE_PER_CORE * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS, before)


def run_available(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its input, surfacing any failure."""
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(str(query.exception()))
