"""Readers for file datasets: text lines, delimited text, CSV, JSON, Parquet, ORC, catalog tables and SQL."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_text(spark: SparkSession, path: str | Sequence[str], line_end: str | None = None) -> DataFrame:
    """One row (``value string``) per line of the text files under ``path``.

    Lines end at ``\\n``, ``\\r`` or both, or only at ``line_end`` if given, for lines that hold these themselves.
    """
    return spark.read.text(path, lineSep=line_end)


def parse_delimited(lines: DataFrame, sep: str, schema: T.StructType | str, col: str = "value") -> DataFrame:
    """Split each line on the literal ``sep`` (no quoting, empty fields kept) into typed columns by position.

    String fields keep their text, so an empty field stays ``""``; other fields are cast with
    ``try_cast`` and an empty or unreadable field becomes NULL.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    parts = F.split(F.col(col), re.escape(sep), -1)
    staged = lines.select(parts.alias("_p"))
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.get(F.col("_p"), i)
        if isinstance(field.dataType, T.StringType):
            cols.append(raw.alias(field.name))
        else:
            cols.append(F.when(raw != "", raw.try_cast(field.dataType)).alias(field.name))
    return staged.select(*cols)


def scan_delimited(spark: SparkSession, path: str, sep: str, schema: T.StructType | str) -> DataFrame:
    """Pipe- or comma-separated text files to typed columns by position (see :func:`parse_delimited`)."""
    return parse_delimited(scan_text(spark, path), sep, schema)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str, header: bool = False,
             multi_line: bool = False, null_value: str = "") -> DataFrame:
    """CSV with a fixed schema (headerless by default); partition folders add their columns.

    ``multi_line`` reads values that hold line breaks; each file then goes to one task whole.  With ``null_value`` only
    that text is read as NULL, and empty strings stay; without it, they are NULL too.
    """
    return spark.read.schema(schema).options(header=header, nullValue=null_value, escape='"', multiLine=multi_line).csv(path)


def scan_csv_inferred(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """CSV with a header row and column types inferred from the data (one extra pass over the files).

    ``multi_line`` is as in :func:`scan_csv`.
    """
    return spark.read.options(header=True, inferSchema=True, escape='"', multiLine=multi_line).csv(path)


def scan_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON lines, flat or nested; the schema is inferred when not given (an extra pass)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_parquet(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """A Parquet dataset."""
    return spark.read.parquet(*([path] if isinstance(path, str) else path))


def scan_partitioned(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    fmt: str = "parquet",
    where: Mapping[str, str] | None = None,
) -> DataFrame:
    """A directory-partitioned dataset read with an explicit schema, filtered on partition columns.

    The explicit schema keeps partition values such as ``20260304`` as strings, and the equality filter
    on the partition column prunes the listing to the matching folders before any file is opened.
    """
    df = spark.read.format(fmt).schema(schema).load(path)
    for col, value in (where or {}).items():
        df = df.where(F.col(col) == F.lit(value))
    return df


def scan_orc(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """An ORC dataset, optionally with an explicit schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.orc(path)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by name."""
    return spark.table(name)


def sql_query(spark: SparkSession, sql: str, views: Mapping[str, DataFrame] | None = None, args: Mapping | None = None) -> DataFrame:
    """Run ``sql`` after registering ``views`` as temporary views; ``args`` binds named parameters."""
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(args) if args else None)
