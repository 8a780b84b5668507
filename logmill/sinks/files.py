"""Writers for file datasets and catalog tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_line(cols: Sequence[str | Column], sep: str = "\t", null_as: str = "") -> Column:
    """Columns joined by ``sep`` with NULLs written as ``null_as`` (``concat_ws`` alone would skip them)."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(null_as)) for c in cols]
    return F.concat_ws(sep, *parts)


def tuple_line(cols: Sequence[str]) -> Column:
    """``(a,b,...)`` text of the columns, NULL written as ``null``."""
    return F.concat(F.lit("("), text_line(cols, ",", "null"), F.lit(")"))


def write_text(df: DataFrame, path: str, line: Column, mode: str = "error", max_records_per_file: int | None = None) -> None:
    """Write one text line per row, computed by the column expression ``line``."""
    writer = df.select(line.alias("value")).write.mode(mode)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.text(path)


def write_parquet_partitioned(
    df: DataFrame,
    path: str,
    by: str | Sequence[str] = "day",
    codec: str = "gzip",
    dynamic: bool = False,
    fmt: str = "parquet",
    rebalance: bool = True,
) -> None:
    """Overwrite a directory-partitioned dataset.

    With ``dynamic=False`` every partition is replaced; with ``dynamic=True`` only the partitions present
    in ``df`` are, and others are left as they are, so rewriting the same batch is idempotent.

    With ``rebalance=True`` rows are first rebalanced on the partition columns: adaptive execution
    coalesces the result into files near its advisory size and splits an oversized partition (a hot
    day) over several tasks, so the dataset gets a few large files per partition instead of one small
    file per task and partition.  ``rebalance=False`` skips that shuffle, for inputs already laid out by
    the partition columns.
    """
    by = [by] if isinstance(by, str) else list(by)
    if rebalance:
        df = df.hint("rebalance", *by)
    writer = (
        df.write.mode("overwrite")
        .option("compression", codec)
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .partitionBy(*by)
    )
    writer.format(fmt).save(path)


def write_csv(df: DataFrame, path: str, by: str | Sequence[str] | None = None, mode: str = "error",
              rebalance: bool = True, header: bool = True, null_value: str = "") -> None:
    """CSV, optionally partitioned by ``by``, with every value as it is: spaces, quotes and line breaks stay.

    Values with line breaks need a reader with ``multi_line``.  Where empty and missing values must stay apart,
    ``null_value`` names the text of missing ones, and the reader must be told.

    A partitioned write is rebalanced on the partition columns first (see
    :func:`write_parquet_partitioned`), so each partition gets a few sized files.
    """
    if by:
        cols = [by] if isinstance(by, str) else list(by)
        if rebalance:
            df = df.hint("rebalance", *cols)
        writer = df.write.partitionBy(*cols)
    else:
        writer = df.write
    writer.mode(mode).options(header=header, nullValue=null_value, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def write_json(df: DataFrame, path: str, mode: str = "error", keep_nulls: bool = False) -> None:
    """JSON lines; fails if the path exists (default mode).  ``keep_nulls`` writes NULL fields as ``null``."""
    df.write.mode(mode).option("ignoreNullFields", not keep_nulls).json(path)


def write_table(df: DataFrame, name: str, fmt: str | None = None, mode: str = "error") -> None:
    """A managed catalog table in ``fmt`` (the session default when None)."""
    writer = df.write.mode(mode)
    if fmt:
        writer = writer.format(fmt)
    writer.saveAsTable(name)
