"""Readers for delimited text files with a header.

``read_csv`` parses real CSV (quoted fields may hold commas, and a doubled
quote inside quotes is one quote) and also removes header lines repeated
anywhere in the file, which ``header=True`` alone would keep as data.
``read_tsv`` reads tab-separated files and infers column types; a column
holding a non-numeric sentinel such as '?' stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def drop_header_rows(df: DataFrame) -> DataFrame:
    """Remove every row whose fields equal the column names (a repeated header)."""
    cond = None
    for c in df.columns:
        e = F.col(f"`{c}`").eqNullSafe(F.lit(c))
        cond = e if cond is None else cond & e
    return df if cond is None else df.filter(~cond)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             sep: str = ",") -> DataFrame:
    """Read delimited text with a header into named columns.

    Every field is read as text first so that repeated header lines can be
    recognised and dropped; then the columns are cast to ``schema`` (names
    taken from the file's header). Without a schema all columns stay text.
    """
    raw = (spark.read.option("header", True).option("sep", sep).option("quote", '"')
           .option("escape", '"').option("inferSchema", False).csv(path))
    raw = drop_header_rows(raw)
    if schema is None:
        return raw
    struct = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    return raw.select(*[F.col(f"`{name}`").cast(f.dataType).alias(f.name)
                        for name, f in zip(raw.columns, struct.fields)])


def read_tsv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read tab-separated text with a header, inferring column types."""
    return (spark.read.option("header", True).option("sep", "\t").option("quote", '"')
            .option("escape", '"').option("inferSchema", True)
            .option("multiLine", multiline).csv(path))
