"""Column selection and cleaning by name or position, for tables of any width."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def select_positions(df: DataFrame, *ranges: slice | int) -> DataFrame:
    """Keep columns by position: ints and slices over ``df.columns``, in the given order."""
    names: list[str] = []
    for r in ranges:
        names += df.columns[r] if isinstance(r, slice) else [df.columns[r]]
    return df.select(*[F.col(f"`{n}`") for n in names])


def label_first(df: DataFrame, skip: int = 3) -> DataFrame:
    """Move the last column to the front and drop the first ``skip`` columns."""
    cols = df.columns
    return df.select(*[F.col(f"`{c}`") for c in [cols[-1], *cols[skip:-1]]])


def extract_label(df: DataFrame, label: str, features: list[str] | None = None,
                  key: str | None = None) -> DataFrame:
    """(key, label as double, features as array<double>) from named columns."""
    feats = features if features is not None else [c for c in df.columns
                                                   if c not in (label, key)]
    out = [F.col(key)] if key else []
    return df.select(*out, F.col(label).cast("double").alias("label"),
                     F.array(*[F.col(f"`{c}`").cast("double") for c in feats]).alias("features"))


def filter_present(df: DataFrame, column: str) -> DataFrame:
    """Rows whose field is present: not null and, for text, not empty."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, T.StringType):
        return df.filter(c.isNotNull() & (c != ""))
    return df.filter(c.isNotNull())


# A decimal number, with white space around it allowed.
NUMBER = r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"


def check_numeric(df: DataFrame, columns: list[str]) -> None:
    """Raise a ValueError that names the columns in which text is no number.

    Nulls pass, empty text does not. One pass reads only the text columns.
    """
    text = [c for c in columns if isinstance(df.schema[c].dataType, T.StringType)]
    if not text:
        return
    bad = [F.min(F.when(~F.col(f"`{c}`").rlike(NUMBER), F.col(f"`{c}`"))).alias(f"b{i}")
           for i, c in enumerate(text)]
    found = {c: v for c, v in zip(text, df.agg(*bad).first()) if v is not None}
    if found:
        raise ValueError("text that is no number in " + ", ".join(
            f"column {c} (such as {v!r})" for c, v in found.items()))


def cast_numeric(df: DataFrame, columns: list[str], strict: bool = True) -> DataFrame:
    """Cast columns to double in one projection.

    Text that is no number raises an error before anything else is computed, or
    becomes null when not ``strict``.
    """
    if strict:
        check_numeric(df, columns)
    return df.select(*[F.trim(F.col(f"`{c}`").cast("string")).try_cast("double").alias(c)
                       if c in columns and isinstance(df.schema[c].dataType, T.StringType)
                       else F.col(f"`{c}`").cast("double").alias(c) if c in columns
                       else F.col(f"`{c}`") for c in df.columns])


def decode_label(prediction: Column, descriptions: dict[int, str]) -> Column:
    """Class id to description; an unknown id gives null."""
    items: list[Column] = []
    for k, v in sorted(descriptions.items()):
        items += [F.lit(int(k)), F.lit(v)]
    return F.try_element_at(F.create_map(*items), prediction.cast("int"))
