"""Learned feature transforms: each ``fit`` runs one aggregate, and the fitted
model applies literal expressions that Catalyst folds into the scan's projection.

Fit on train rows only and apply the same model to every split and to new
rows, so test rows never change fitted state.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.encoding import learned_indicators


@dataclass
class MeanImputer:
    """Replace nulls with the mean of the present values seen at fit time."""

    means: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: list[str]) -> MeanImputer:
        row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns]).first()
        missing = [c for c in columns if row[c] is None]
        if missing:
            raise ValueError(f"no present values to impute from in {missing}")
        return cls({c: float(row[c]) for c in columns})

    def columns(self) -> dict[str, Column]:
        return {c: F.coalesce(F.col(c).cast("double"), F.lit(m)) for c, m in self.means.items()}

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.columns())


@dataclass
class StandardScaler:
    """(x - mean) / sample deviation; a constant (or single-row) column becomes 0."""

    means: dict[str, float]
    stddevs: dict[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: list[str]) -> StandardScaler:
        aggs = []
        for c in columns:
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_samp(x).alias(f"s_{c}")]
        row = df.agg(*aggs).first()
        return cls({c: row[f"m_{c}"] for c in columns}, {c: row[f"s_{c}"] for c in columns})

    def columns(self) -> dict[str, Column]:
        out = {}
        for c, m in self.means.items():
            s = self.stddevs[c]
            x = F.col(c).cast("double")
            out[c] = (x - F.lit(m)) / F.lit(s) if s and m is not None else \
                F.when(x.isNotNull(), F.lit(0.0))
        return out

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.columns())


@dataclass
class MinMaxScaler:
    """(x - min) / (max - min); 0 where max = min; nulls stay null; no clipping."""

    mins: dict[str, float | None]
    maxs: dict[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: list[str]) -> MinMaxScaler:
        row = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in columns],
                     *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in columns]).first()
        return cls({c: row[f"lo_{c}"] for c in columns}, {c: row[f"hi_{c}"] for c in columns})

    def columns(self) -> dict[str, Column]:
        out = {}
        for c, lo in self.mins.items():
            hi = self.maxs[c]
            x = F.col(c).cast("double")
            if lo is None or hi is None:
                out[c] = F.lit(None).cast("double")
            elif hi == lo or not math.isfinite(hi - lo):
                out[c] = F.when(x.isNotNull(), F.lit(0.0))
            else:
                out[c] = (x - F.lit(lo)) / F.lit(hi - lo)
        return out

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.columns())


@dataclass
class OneHotVocabulary:
    """One ``<column>_<value>`` indicator per value seen at fit time, in code-point
    order, none dropped; null and unseen values give all zeros."""

    column: str
    vocabulary: list[str]

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> OneHotVocabulary:
        rows = (df.select(column).filter(F.col(column).isNotNull()).distinct().collect())
        return cls(column, sorted(str(r[0]) for r in rows))

    @property
    def names(self) -> list[str]:
        return [f"{self.column}_{v}" for v in self.vocabulary]

    def transform(self, df: DataFrame) -> DataFrame:
        """Append the indicators after the existing columns and drop the source column."""
        inds = learned_indicators(self.column, self.vocabulary)
        return df.select(*[c for c in df.columns if c != self.column],
                         *[i.alias(n) for i, n in zip(inds, self.names)])


def assemble(columns: list[str]) -> Column:
    """Concatenate numeric columns into one array<double>, in the given order."""
    return F.array(*[F.col(f"`{c}`").cast("double") for c in columns])
