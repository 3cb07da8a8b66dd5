"""Scalar encodings of raw fields as Column expressions (JVM-side, codegen'd)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def binary_flag(c: Column | str, value: str) -> Column:
    """1 where the text equals ``value`` exactly (case and spaces matter), else 0; null gives 0."""
    return F.when(_c(c) == F.lit(value), F.lit(1)).otherwise(F.lit(0))


def present_text(c: Column | str) -> Column:
    """True where the text is neither null nor empty (white space counts as present)."""
    c = _c(c)
    return c.isNotNull() & (c != F.lit(""))


def category_code(c: Column | str, codes: Mapping[str, int], other: int) -> Column:
    """Map listed values to their codes and everything else, null included, to ``other``."""
    c = _c(c)
    expr = None
    for value, code in codes.items():
        expr = (F.when(c == F.lit(value), F.lit(code)) if expr is None
                else expr.when(c == F.lit(value), F.lit(code)))
    return expr.otherwise(F.lit(other)) if expr is not None else F.lit(other)


def fixed_indicators(c: Column | str, values: list[str]) -> list[Column]:
    """Indicators for each listed value plus one for any other non-empty value.

    A null or empty field gives all zeros, so the indicators sum to 0 or 1.
    """
    c = _c(c)
    present = present_text(c)
    out = [F.when(present & (c == F.lit(v)), F.lit(1)).otherwise(F.lit(0)) for v in values]
    listed = c.isin(*values) if values else F.lit(False)
    out.append(F.when(present & ~listed, F.lit(1)).otherwise(F.lit(0)))
    return out


def learned_indicators(c: Column | str, vocabulary: list[str]) -> list[Column]:
    """One 0/1 double per vocabulary value; null or unseen values give all zeros."""
    c = _c(c)
    return [F.when(c == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)) for v in vocabulary]


def fill_zero(c: Column | str) -> Column:
    """The value as a double, or 0 where it is null."""
    return F.coalesce(_c(c).cast("double"), F.lit(0.0))


def url_host(url: Column | str) -> Column:
    """Lower-cased host: the part after '://' up to the next '/', ':' or '?'."""
    return F.lower(F.regexp_extract(_c(url), r"://([^/:?]*)", 1))


def description_map(pairs: Mapping[int, str]) -> Column:
    """A map literal from class id to description, for small fixed lookups."""
    items: list[Column] = []
    for k, v in sorted(pairs.items()):
        items += [F.lit(int(k)), F.lit(v)]
    return F.create_map(*items) if items else F.create_map().cast("map<int,string>")
