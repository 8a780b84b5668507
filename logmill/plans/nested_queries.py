"""Named queries over the nested ``app_usage`` table of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logmill.operators import nested
from logmill.plans.tables import table


def flatten_struct_array(spark: SparkSession, folder: str) -> DataFrame:
    """``id, activetime, package``: one row per usage element, the device id repeated."""
    return nested.flatten_struct_array(table(spark, folder, "app_usage"), ["id"], "data")


def explode_field(spark: SparkSession, folder: str) -> DataFrame:
    """``id, package``: one row per usage element with its package."""
    return nested.explode_field(table(spark, folder, "app_usage"), ["id"], "data", "package")


def expand_records(spark: SparkSession, folder: str) -> DataFrame:
    """``id, package, activetime``: one row per non-NULL usage element, fields read by name."""
    return nested.expand_records(table(spark, folder, "app_usage"), ["id"], "data", ["package", "activetime"])
