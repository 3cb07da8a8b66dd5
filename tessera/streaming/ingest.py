"""Continuous ingestion of uploaded files.

Each arriving parquet file of the landing folder holds whole uploaded files
(every line of a file together), so a file's header line is always in the
same micro-batch as its data lines. Every batch is parsed exactly as the
batch ingestion does and appended to the typed tables, the quarantine and
the per-file report.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import uploads as U
from tessera.streaming.sinks import arriving, read_batches, run_available, write_batch

UPLOAD_SCHEMA = "file_name string, line_no int, line string, uploaded_at timestamp_ntz"
REPORT_SCHEMA = ("file_name string, folder string, uploaded_at timestamp_ntz, lines bigint, "
                 "header_lines bigint, blank_lines bigint, good_lines bigint, bad_lines bigint")


def _ingest_batch(out: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        lines = U.classify(batch).persist()
        good = U.good_passengers(lines)
        write_batch(good.filter(F.col("file_name").contains("/passengers_train/")), out,
                    "passengers_train", batch_id)
        write_batch(good.filter(F.col("file_name").contains("/passengers_score/")), out,
                    "passengers_score", batch_id)
        write_batch(U.good_pages(lines), out, "pages_train", batch_id)
        digits = U.good_digits(lines)
        write_batch(digits.filter(F.col("label").isNotNull()), out, "digits_train", batch_id)
        write_batch(digits.filter(F.col("label").isNull()), out, "digits_score", batch_id)
        write_batch(U.bad_lines(lines), out, "quarantine", batch_id)
        write_batch(U.file_report(lines).select(*[c.split()[0] for c in
                                                  REPORT_SCHEMA.split(", ")]),
                    out, "file_report", batch_id)
        lines.unpersist()
    return run


def ingest_uploads_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                          files_per_batch: int = 1, bytes_per_batch: int | None = None) -> None:
    """Ingest every file now in ``landing`` (in arrival order) and stop; rerun to resume."""
    stream = arriving(spark, UPLOAD_SCHEMA, landing, files_per_batch, bytes_per_batch)
    query = (stream.writeStream.foreachBatch(_ingest_batch(out))
             .option("checkpointLocation", os.path.join(checkpoint, "ingest"))
             .trigger(availableNow=True).start())
    run_available(query)


def ingested_report(spark: SparkSession, out: str) -> DataFrame:
    """The per-file report over everything ingested so far."""
    return read_batches(spark, out, "file_report", REPORT_SCHEMA)
