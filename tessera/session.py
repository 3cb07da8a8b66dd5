"""Session helpers: the shared folder for checkpoints and outputs, and caching
scoped to one query."""

from __future__ import annotations

import functools
import os
import tempfile
import threading
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    The folder is read from the session. Only a local-mode session without the
    setting gets a fresh temporary folder of its own (as in tests); a cluster
    session without it is an error, because a machine-local folder would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder for "
                "checkpoints and outputs"
            )
        configured = tempfile.mkdtemp(prefix="tessera-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


_local = threading.local()


def _scopes() -> list[list[DataFrame]]:
    if not hasattr(_local, "scopes"):
        _local.scopes = []
    return _local.scopes


def persist(df: DataFrame) -> DataFrame:
    """Cache a table that several jobs read; lost blocks are recomputed from lineage.

    Inside a query decorated with ``releases_caches`` the cache is released
    when the query returns.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    scopes = _scopes()
    if scopes:
        scopes[-1].append(df)
    return df


def releases_caches(fn):
    """Release every table the query cached once it has returned its result.

    The returned DataFrame stays valid: read later, it is recomputed from the
    source instead of from the released cache.
    """
    @functools.wraps(fn)
    def wrapper(*args, **kwargs):
        scopes = _scopes()
        scopes.append([])
        try:
            return fn(*args, **kwargs)
        finally:
            for df in scopes.pop():
                df.unpersist(blocking=False)
    return wrapper
