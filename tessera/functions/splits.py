"""Reproducible splits from a seeded hash of the row key.

The unit value ``u`` of a key is the first 32 bits of ``md5('<seed>:<key>')``
divided by 2^32. It depends only on the key, so membership does not change
with partitioning, retries or row order, and it is the same in any engine
that has md5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_unit(key: Column | str, seed: int = 42) -> Column:
    """Uniform value in [0, 1) from the key and seed."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def three_way_split(key: Column | str, seed: int = 42, train: float = 0.8,
                    validation: float = 0.9) -> Column:
    """'train' below ``train``, 'validation' below ``validation``, else 'test'."""
    u = hash_unit(key, seed)
    return (F.when(u < train, F.lit("train"))
            .when(u < validation, F.lit("validation"))
            .otherwise(F.lit("test")))


def two_way_split(key: Column | str, seed: int = 42, train: float = 0.8) -> Column:
    """'train' with probability ``train``, else 'test'."""
    return F.when(hash_unit(key, seed) < train, F.lit("train")).otherwise(F.lit("test"))


def weighted_split(key: Column | str, weights: dict[str, float], seed: int = 42) -> Column:
    """Split names by cumulative weight, e.g. {'train': 8, 'validation': 1, 'test': 1}.

    Sizes are proportional to the weights in expectation; membership depends
    only on the key and seed.
    """
    total = float(sum(weights.values()))
    if total <= 0:
        raise ValueError("split weights must sum to a positive number")
    u = hash_unit(key, seed)
    names = list(weights)
    expr = None
    acc = 0.0
    for name in names[:-1]:
        acc += weights[name] / total
        expr = (F.when(u < acc, F.lit(name)) if expr is None
                else expr.when(u < acc, F.lit(name)))
    last = F.lit(names[-1])
    return expr.otherwise(last) if expr is not None else last
