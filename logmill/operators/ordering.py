"""Global sorts with row positions, and global top-k.

A ``row_number`` over an unpartitioned window would move every row into one task.  Instead
:func:`sort_with_position` range-partitions and sorts the rows, saves the sorted result once to the
session's checkpoint folder (so both uses below see the same partitioning), counts rows per
partition, turns the counts into starting offsets (one row per partition) and adds each row's index
within its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmill.session import checkpoint_root


def sort_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Global sort (range-partitioned, then sorted within partitions)."""
    return df.orderBy(*order)


def sort_with_position(df: DataFrame, order: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """``df`` in global ``order`` with ``pos_col`` = 1-based position in that order.

    ``order`` should be total (end with a unique key) so positions are reproducible.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    staged = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id puts the partition index in the upper 31 bits and the row index
    # within the partition in the lower 33 bits.
    staged = staged.withColumn("_idx", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    counts = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    out = staged.join(F.broadcast(offsets), "_pid").withColumn(
        pos_col, F.coalesce(F.col("_off"), F.lit(0)) + F.col("_idx") + 1
    )
    return out.drop("_pid", "_mid", "_idx", "_off")


def limit_rows(df: DataFrame, n: int, order: Sequence[Column] | None = None, rank_col: str | None = None) -> DataFrame:
    """First ``n`` rows: arbitrary without ``order``; the global top-n with it.

    With an order Spark runs a per-task top-n and merges the survivors, so only n rows per task move.
    ``rank_col`` adds the 1-based rank (computed over the n survivors only).
    """
    if order is None:
        return df.limit(n)
    top = df.orderBy(*order).limit(n)
    if rank_col:
        top = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return top
