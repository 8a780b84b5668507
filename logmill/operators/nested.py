"""Flattening of arrays of structs (app usage uploads and similar nested records)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_struct_array(df: DataFrame, keep: Sequence[str], array: str) -> DataFrame:
    """One row per array element with ``keep`` columns repeated and the struct's fields as columns.

    NULL and empty arrays give no row; a NULL element gives one row of NULL fields.
    """
    return df.select(*keep, F.inline(F.col(array)))


def explode_field(df: DataFrame, keep: Sequence[str], array: str, field: str) -> DataFrame:
    """One row per element with that element's ``field`` (NULL for a NULL element or field)."""
    return df.select(*keep, F.explode(F.col(array).getField(field)).alias(field))


def expand_records(df: DataFrame, keep: Sequence[str], array: str, fields: Sequence[str]) -> DataFrame:
    """One row per non-NULL element, with ``fields`` read by name in the given order."""
    exploded = df.select(*keep, F.explode(F.col(array)).alias("_e")).where(F.col("_e").isNotNull())
    return exploded.select(*keep, *[F.col("_e").getField(f).alias(f) for f in fields])
