"""Reading the raw tables and collapsing exact repeats.

Every table is read with ``spark.read.parquet`` so filters and column pruning
reach the scan. Exact repeats are collapsed with ``distinct()``: a hash
aggregate whose map-side partial step removes copies inside each task before
the shuffle, so a row repeated a million times crosses the network once per
task. Apply row filters before collapsing repeats, so the shuffle carries
only the rows and columns that survive.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Tables of the three classification tasks and their key columns.
KEYS = {
    "passengers": "passenger_id",
    "passengers_new": "passenger_id",
    "digits": "image_id",
    "digits_new": "image_id",
    "page_features": "urlid",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def drop_repeats(df: DataFrame) -> DataFrame:
    """One row per distinct full row (nulls compare equal).

    For tables whose rows sharing a key are copies this is also one row per key.
    """
    return df.distinct()
