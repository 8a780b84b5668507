"""Jobs over ``key value`` text lines: top values per key, bucket maxima, running sums, integer sums.

All work is keyed by a short text key that may be heavily skewed (one key can hold a large share of
the lines).  Each job therefore reduces map-side before shuffling (partial top-k, partial max/sum),
or, for the running sum, splits a key's ordered lines into fixed-size segments that are summed in
parallel and then offset by the totals of the segments before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmill.functions.text import MINUS_INT_PATTERN, SIGNED_INT_PATTERN, parse_long, split_keep, token
from logmill.operators.planning import materialize_row
from logmill.operators.ranking import top_n_per_group

# Lines per segment of one key in the running sum: large enough that per-segment totals are few,
# small enough that one segment sorts comfortably inside a task.
RUNNING_SEGMENT_LINES = 1 << 20


def parse_key_values(lines: DataFrame, col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """``key, value`` from ``key value`` lines split on single spaces (empty tokens kept).

    Lines with fewer than two tokens or a value that is not a whole, optionally signed 64-bit integer
    are dropped; later tokens are ignored.  ``keep`` lists input columns carried along.
    """
    toks = split_keep(F.col(col), " ")
    staged = lines.select(*keep, toks.alias("_t"))
    parsed = materialize_row(staged.select(
        *keep,
        F.size("_t").alias("_n"),
        token(F.col("_t"), 0).alias("key"),
        parse_long(token(F.col("_t"), 1), SIGNED_INT_PATTERN).alias("value"),
    ))
    return parsed.where((F.col("_n") >= 2) & F.col("value").isNotNull()).drop("_n")


def top_values_per_key(pairs: DataFrame, k: int = 3) -> DataFrame:
    """``key, value``: the k largest values of each key, equal values counted separately."""
    ranked = top_n_per_group(pairs, ["key"], [F.col("value").desc()], k, "_rank")
    return ranked.select("key", "value")


def top_values_list(pairs: DataFrame, k: int = 3) -> DataFrame:
    """``key, values``: the k largest values of each key as an ascending list."""
    top = top_values_per_key(pairs, k)
    return top.groupBy("key").agg(F.sort_array(F.collect_list("value")).alias("values"))


def sum_of_bucket_max(pairs: DataFrame, bucket: str, floor: int = 35) -> DataFrame:
    """``key, total``: per key, the sum over its buckets of ``max(floor, largest value in the bucket)``."""
    per_bucket = pairs.groupBy("key", bucket).agg(F.max("value").alias("_max"))
    return per_bucket.groupBy("key").agg(
        F.sum(F.greatest(F.lit(floor).cast("bigint"), F.col("_max"))).cast("bigint").alias("total")
    )


def running_total(
    pairs: DataFrame,
    order_cols: tuple[str, str] = ("src_file", "line_no"),
    segment_lines: int = RUNNING_SEGMENT_LINES,
) -> DataFrame:
    """Add ``running``: the sum of ``value`` over the key's rows up to this one in ``order_cols`` order.

    A window partitioned by key alone would sort a hot key's rows in one task.  Instead rows are
    grouped into segments of (key, first order column, second order column div ``segment_lines``),
    each segment is summed with its own window, segment totals (few rows) get a prefix sum per key,
    and every row adds the total of the segments before its own.
    """
    file_col, line_col = order_cols
    seg = pairs.withColumn("_seg", F.expr(f"`{line_col}` div {int(segment_lines)}"))
    seg_keys = ["key", file_col, "_seg"]
    within = Window.partitionBy(*seg_keys).orderBy(F.col(line_col)).rowsBetween(Window.unboundedPreceding, 0)
    local = seg.withColumn("_local", F.sum("value").over(within))
    totals = seg.groupBy(*seg_keys).agg(F.sum("value").alias("_seg_total"))
    before = Window.partitionBy("key").orderBy(file_col, "_seg").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*seg_keys, F.coalesce(F.sum("_seg_total").over(before), F.lit(0)).alias("_offset"))
    out = local.join(offsets, seg_keys)
    return out.withColumn("running", (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_seg", "_local", "_offset"
    )


def sum_valid_integers(lines: DataFrame, col: str = "value") -> DataFrame:
    """``total, valid, invalid, rejects`` over token 1 of each line (lines of one token ignored).

    A field is valid when it wholly matches an optional ``-`` and digits.  ``rejects`` lists the
    distinct invalid fields in code-point order, assembled in one row after a distributed ``groupBy``.  A
    valid integer that does not fit 64 bits is an error.
    """
    toks = split_keep(F.col(col), " ")
    staged = materialize_row(lines.select(F.size(toks).alias("_n"), token(toks, 1).alias("field")))
    fields = staged.where(F.col("_n") >= 2).select("field")
    valid = F.col("field").rlike(MINUS_INT_PATTERN)
    number = parse_long(F.col("field"), MINUS_INT_PATTERN)
    checked = F.when(valid, F.coalesce(number, F.raise_error(F.concat(F.lit("integer beyond 64 bits: "), F.col("field"))).cast("bigint")))
    # All valid fields share one group, so each task sends one row for them and one per distinct reject.
    groups = fields.select(F.when(~valid, F.col("field")).alias("reject"), checked.alias("_v")).groupBy("reject").agg(
        F.sum("_v").alias("_total"), F.count("_v").alias("_valid"), F.count("reject").alias("_invalid"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return groups.agg(total("_total").alias("total"), total("_valid").alias("valid"), total("_invalid").alias("invalid"),
                      F.sort_array(F.collect_list("reject")).alias("rejects"))
