"""Array expressions for pixel images."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pixel_columns(width: int = 784, prefix: str = "pixel") -> list[str]:
    return [f"{prefix}{j}" for j in range(width)]


def pixel_array(width: int = 784, prefix: str = "pixel", cast: str | None = None) -> Column:
    """Pack ``pixel0 .. pixel<width-1>`` into one array column, in that order.

    Built as one SQL expression so a wide row costs a single parse.
    """
    cols = pixel_columns(width, prefix)
    items = cols if cast is None else [f"CAST({c} AS {cast})" for c in cols]
    return F.expr("array(" + ", ".join(items) + ")")


def invalid_pixel(v: Column, low: int = 0, high: int = 255) -> Column:
    """True for a null pixel or one outside [low, high]."""
    return v.isNull() | (v < F.lit(low)) | (v > F.lit(high))


def has_invalid_pixel(arr: Column, low: int = 0, high: int = 255) -> Column:
    return F.exists(arr, lambda v: invalid_pixel(v, low, high))


def invalid_pixels(arr: Column, low: int = 0, high: int = 255) -> Column:
    """Array of (pixel, value) structs for the null or out-of-range entries only."""
    indexed = F.transform(arr, lambda v, i: F.struct(i.alias("pixel"), v.alias("value")))
    return F.filter(indexed, lambda s: invalid_pixel(s["value"], low, high))


def reshape(arr: Column, height: int = 28, width: int = 28) -> Column:
    """Row-major ``height`` x ``width`` matrix from a flat array; a wrong length raises."""
    rows = F.transform(F.sequence(F.lit(0), F.lit(height - 1)),
                       lambda r: F.slice(arr, r * width + 1, width))
    return F.when(F.size(arr) == F.lit(height * width), rows).otherwise(
        F.raise_error(F.lit(f"image must hold {height * width} values")))
