"""City lookup of IPv4 addresses in inclusive address ranges, and validation of the range table.

A plain ``between`` join has no equality key, so Spark would plan a nested-loop join.  Instead every
range is expanded to the /16 blocks it touches, and the join uses the block number as an equality key
plus the ``between`` test as a residual condition.  For non-overlapping ranges the expanded table has at
most (ranges + 65,536) rows whatever the log volume, so it is broadcast after a size check and the log
side is never shuffled.  The range table is first cut into disjoint segments, so even overlapping
ranges give every address at most one match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmill.functions.ip import ipv4_to_long
from logmill.operators.planning import DEFAULT_BROADCAST_ROWS
from logmill.session import checkpoint_root

MAX_IPV4 = 4294967295
BLOCK_BITS = 16


def range_blocks(ranges: DataFrame, start: str = "ip_start", end: str = "ip_end") -> DataFrame:
    """One row per (range, /16 block it touches); ranges are clamped to the IPv4 space first."""
    lo = F.greatest(F.col(start), F.lit(0))
    hi = F.least(F.col(end), F.lit(MAX_IPV4))
    return (
        ranges.withColumn("_lo", lo)
        .withColumn("_hi", hi)
        .where(F.col("_lo") <= F.col("_hi"))
        .withColumn(
            "_block",
            F.explode(F.sequence(F.shiftright("_lo", BLOCK_BITS), F.shiftright("_hi", BLOCK_BITS))),
        )
    )


def disjoint_segments(ranges: DataFrame) -> DataFrame:
    """The ranges cut into disjoint segments within /16 blocks: ``_block, _seg_lo, _seg_hi, _city``.

    Every address of a segment is covered by the same set of ranges; the segment takes the city of the
    covering range with the greatest start (then the greatest city name), so overlapping ranges still
    give each address exactly one city.  For non-overlapping ranges each segment is simply the part
    of one range inside one block.  All work is on the range table, partitioned by block.
    """
    blocks = range_blocks(ranges)
    block_lo = F.shiftleft(F.col("_block"), BLOCK_BITS)
    block_hi = block_lo + F.lit((1 << BLOCK_BITS) - 1)
    points = blocks.select(
        "_block",
        F.explode(F.array(F.greatest(F.col("_lo"), block_lo), F.least(F.col("_hi"), block_hi) + 1)).alias("_p"),
    )
    # Repeated points give empty segments, which the filter drops; everything stays keyed by block.
    nxt = F.lead("_p").over(Window.partitionBy("_block").orderBy("_p"))
    segs = points.select("_block", F.col("_p").alias("_seg_lo"), (nxt - 1).alias("_seg_hi")).where(
        F.col("_seg_hi") >= F.col("_seg_lo")
    )
    cover = blocks.select(
        F.col("_block").alias("_cb"), F.col("_lo").alias("_clo"), F.col("_hi").alias("_chi"),
        F.struct(F.col("ip_start"), F.col("city")).alias("_rank"),
    )
    covered = segs.join(
        cover,
        (F.col("_block") == F.col("_cb")) & (F.col("_clo") <= F.col("_seg_lo")) & (F.col("_chi") >= F.col("_seg_lo")),
    )
    return covered.groupBy("_block", "_seg_lo", "_seg_hi").agg(F.max("_rank").getField("city").alias("_city"))


def lookup_tables(ip_ranges: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> list[DataFrame]:
    """The join sides of :func:`enrich_city`: ``_r_block, _r_lo, _r_hi, _r_city``, each small enough to broadcast.

    One job over the range table counts its block rows and tests, block by block, whether any range
    starts before an earlier one ends.  Without overlaps the block rows are the lookup table as they
    are; with overlaps the table is cut into disjoint segments (:func:`disjoint_segments`) and saved to
    the checkpoint folder first.  A table of more than
    ``max_broadcast_rows`` is cut into slices of addresses, so the log is never shuffled for the lookup.
    """
    blocks = range_blocks(ip_ranges)
    earlier = Window.partitionBy("_block").orderBy("_lo", "_hi").rowsBetween(Window.unboundedPreceding, -1)
    stats = blocks.select((F.max("_hi").over(earlier) >= F.col("_lo")).alias("_overlap")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.max("_overlap"), F.lit(False)).alias("overlap")
    ).first()
    if stats["overlap"]:
        spark = ip_ranges.sparkSession
        checkpoint_root(spark)
        table = disjoint_segments(ip_ranges).select(
            F.col("_block").alias("_r_block"), F.col("_seg_lo").alias("_r_lo"),
            F.col("_seg_hi").alias("_r_hi"), F.col("_city").alias("_r_city"),
        ).checkpoint(eager=True)
        n = table.count()
    else:
        table = blocks.select(
            F.col("_block").alias("_r_block"), F.col("ip_start").alias("_r_lo"),
            F.col("ip_end").alias("_r_hi"), F.col("city").alias("_r_city"),
        )
        n = stats["n"]
    slices = -(-n // max_broadcast_rows) or 1
    cuts = sorted(set(table.approxQuantile("_r_block", [i / slices for i in range(1, slices)], 0.1 / slices))) if slices > 1 else []
    if not cuts:
        return [F.broadcast(table)]
    block = F.col("_r_block")
    inner = [table.where((block > a) & (block <= b)) for a, b in zip(cuts, cuts[1:])]
    return [F.broadcast(t) for t in [table.where(block <= cuts[0]), *inner, table.where(block > cuts[-1])]]


def enrich_city(
    df: DataFrame,
    ip_ranges: DataFrame,
    ip_col: str = "ip",
    city_col: str = "city",
    default: str = "unknown",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``city_col``: the city of the range holding ``ip_col``, else ``default``.

    Invalid addresses and addresses in no range get ``default``.  Where ranges overlap (see
    :func:`ip_range_problems`), the covering range with the greatest start wins, so every input row
    gives exactly one output row.
    """
    left = df.withColumn("_ipnum", ipv4_to_long(F.col(ip_col))).withColumn(
        "_block", F.shiftright("_ipnum", BLOCK_BITS)
    )
    cond = (F.col("_block") == F.col("_r_block")) & F.col("_ipnum").between(F.col("_r_lo"), F.col("_r_hi"))
    out_cols = [c for c in df.columns if c != city_col]
    cities = []
    for i, right in enumerate(lookup_tables(ip_ranges, max_broadcast_rows)):
        cities.append(f"_city_{i}")
        left = left.join(right, cond, "left").withColumnRenamed("_r_city", cities[-1]).drop("_r_block", "_r_lo", "_r_hi")
    return left.select(*[F.col(c) for c in out_cols], F.coalesce(*cities, F.lit(default)).alias(city_col))


def ip_range_problems(ranges: DataFrame) -> DataFrame:
    """Problems that make a range table unfit for :func:`enrich_city`.

    Returns ``reason, ip_start, ip_end, other_start``: ``reversed`` when start > end, ``bounds`` when
    either end lies outside 0..4294967295, and ``overlap`` once per unordered pair of distinct rows that
    share an address, listed under the row with the smaller start (then smaller end).

    Overlaps are found without comparing all pairs: a pair intersects exactly when the later range's
    first address falls inside the earlier range, so each range is matched only against the ranges
    covering the /16 block of its first address.
    """
    base = ranges.select("ip_start", "ip_end", "city")
    reversed_ = base.where(F.col("ip_start") > F.col("ip_end")).select(
        F.lit("reversed").alias("reason"), "ip_start", "ip_end", F.lit(None).cast("bigint").alias("other_start")
    )
    out_of_bounds = (
        (F.col("ip_start") < 0) | (F.col("ip_start") > MAX_IPV4) | (F.col("ip_end") < 0) | (F.col("ip_end") > MAX_IPV4)
    )
    bounds = base.where(out_of_bounds).select(
        F.lit("bounds").alias("reason"), "ip_start", "ip_end", F.lit(None).cast("bigint").alias("other_start")
    )

    # Identical rows are told apart by a copy number, so each row has a total order key.
    keyed = base.where(F.col("ip_start").isNotNull() & F.col("ip_end").isNotNull()).withColumn(
        "_copy",
        F.row_number().over(
            Window.partitionBy("ip_start", "ip_end", "city").orderBy("ip_start")
        ),
    )
    blocks = range_blocks(keyed)
    a = blocks.select(
        F.col("_block").alias("a_block"),
        F.col("_lo").alias("a_lo"),
        F.col("_hi").alias("a_hi"),
        F.col("ip_start").alias("a_start"),
        F.col("ip_end").alias("a_end"),
        F.col("city").alias("a_city"),
        F.col("_copy").alias("a_copy"),
    )
    b = (
        keyed.withColumn("_lo", F.greatest(F.col("ip_start"), F.lit(0)))
        .withColumn("_hi", F.least(F.col("ip_end"), F.lit(MAX_IPV4)))
        .where(F.col("_lo") <= F.col("_hi"))
        .select(
            F.shiftright("_lo", BLOCK_BITS).alias("b_block"),
            F.col("_lo").alias("b_lo"),
            F.col("ip_start").alias("b_start"),
            F.col("ip_end").alias("b_end"),
            F.col("city").alias("b_city"),
            F.col("_copy").alias("b_copy"),
        )
    )
    a_key = F.struct("a_start", "a_end", "a_city", "a_copy")
    b_key = F.struct("b_start", "b_end", "b_city", "b_copy")
    pairs = a.join(
        b,
        (F.col("a_block") == F.col("b_block"))
        & (F.col("b_lo") >= F.col("a_lo"))
        & (F.col("b_lo") <= F.col("a_hi"))
        & (a_key < b_key),
    )
    overlaps = pairs.select(
        F.lit("overlap").alias("reason"),
        F.col("a_start").alias("ip_start"),
        F.col("a_end").alias("ip_end"),
        F.col("b_start").alias("other_start"),
    )
    return reversed_.unionByName(bounds).unionByName(overlaps)
