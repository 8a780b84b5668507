"""Projections, filters, joins, grouping and set operations over keyed tables.

These are thin, named compositions of DataFrame calls so that jobs read as the operations they perform;
Catalyst plans every one of them (partial aggregation, pushed filters, broadcast of small sides).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, *exprs: Column | str) -> DataFrame:
    """Select, rename and compute columns."""
    return df.select(*exprs)


def filter_rows(df: DataFrame, *conditions: Column | str) -> DataFrame:
    """Keep rows where every condition is true (a NULL comparison is not true)."""
    for c in conditions:
        df = df.where(c)
    return df


def filter_blank(df: DataFrame, col: str, tokens: Sequence[str] = ("", "null"), keep: bool = False) -> DataFrame:
    """Drop (or with ``keep=True`` keep only) rows whose ``col`` is exactly one of ``tokens``.

    The test is case-sensitive and does not trim.  A real NULL is neither blank nor non-blank, so it
    is dropped either way.
    """
    hit = F.col(col).isin(*tokens)
    return df.where(hit if keep else ~hit)


def filter_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Keep rows whose ``col`` starts with ``prefix`` exactly (case-sensitive; NULL dropped)."""
    return df.where(F.col(col).startswith(F.lit(prefix)))


# Salary band labels of the staff report: low, middle, high.
BAND_LABELS = ("小海贼", "一般海贼", "大海贼")


def band_values(
    df: DataFrame,
    col: str,
    low: float = 4000,
    high: float = 6000,
    labels: Sequence[str] = BAND_LABELS,
    out: str = "level",
) -> DataFrame:
    """Label ``col`` as ``labels[0]`` when <= low, ``labels[1]`` when strictly between, else ``labels[2]``.

    NULL falls in the last band.
    """
    c = F.col(col)
    band = F.when(c <= low, F.lit(labels[0])).when((c > low) & (c < high), F.lit(labels[1])).otherwise(F.lit(labels[2]))
    return df.withColumn(out, band)


def join_on(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str) -> DataFrame:
    """Equi-join on shared column names, keeping one copy of each key column.

    For outer joins the key is the non-NULL side's value.  Spark chooses broadcast or sort-merge by the
    sides' sizes, and adaptive execution splits skewed keys of sort-merge joins.
    """
    return left.join(right, on=on, how=how)


def join_self(df: DataFrame, key: str, left_cols: dict[str, str], right_cols: dict[str, str]) -> DataFrame:
    """Join two reads of ``df`` on ``key``; ``left_cols``/``right_cols`` map source columns to output names."""
    a = df.select(F.col(key), *[F.col(c).alias(n) for c, n in left_cols.items()])
    b = df.select(F.col(key).alias("_k"), *[F.col(c).alias(n) for c, n in right_cols.items()])
    return a.join(b, a[key] == b["_k"]).drop("_k")


def join_metrics(left: DataFrame, right: DataFrame, on: str | Sequence[str], fill: int = -1) -> DataFrame:
    """Full outer join of two keyed metric tables; a metric missing on one side becomes ``fill``."""
    keys = [on] if isinstance(on, str) else list(on)
    joined = left.join(right, on=keys, how="full")
    metrics = [c for c in joined.columns if c not in keys]
    return joined.select(*keys, *[F.coalesce(F.col(c), F.lit(fill)).alias(c) for c in metrics])


def group_count(df: DataFrame, keys: Sequence[str], out: str = "count") -> DataFrame:
    """Rows per key; NULL is its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def group_sum_avg(df: DataFrame, keys: Sequence[str], col: str, sum_name: str, avg_name: str) -> DataFrame:
    """Sum and mean of the non-NULL values of ``col`` per key (NULL when a group has none)."""
    return df.groupBy(*keys).agg(F.sum(col).alias(sum_name), F.avg(col).alias(avg_name))


def group_having(df: DataFrame, keys: Sequence[str], col: str, bound: float, out: str = "avg") -> DataFrame:
    """Groups whose mean of ``col`` exceeds ``bound``; groups without values are absent."""
    return df.groupBy(*keys).agg(F.avg(col).alias(out)).where(F.col(out) > F.lit(bound))


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns (NULLs equal to NULLs)."""
    return df.distinct()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Stack tables by position, duplicates kept."""
    dfs = list(dfs)
    out = dfs[0]
    for d in dfs[1:]:
        out = out.union(d)
    return out


def sort_within_partitions(df: DataFrame, order: Sequence[Column | str], partitions: int | None = None, by: Sequence[str] | None = None) -> DataFrame:
    """Sort inside each partition with no global order, optionally after repartitioning."""
    if partitions is not None:
        df = df.repartition(partitions, *(by or []))
    return df.sortWithinPartitions(*order)
