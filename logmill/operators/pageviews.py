"""Page views (PV) and unique visitors (UV) per minute from tab-separated page-view lines.

A line is ``time, url, guid, session, referrer, province, area``.  PV and UV come from one aggregate
(``count`` beside ``count(DISTINCT guid)``), so no join of two metric tables is needed; Spark runs the
distinct count in two stages keyed by (minute, guid), which also spreads a visitor that recurs across
the whole log.  For very large logs :func:`unique_visitors_approx` uses HyperLogLog++ sketches, whose
partial aggregates are fixed-size per minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.functions.text import jvm_trim, split_drop_trailing, token
from logmill.operators.planning import materialize_row

PAGE_VIEW_FIELDS = 7
# Relative standard deviation of the HyperLogLog++ sketch: 2% keeps nearly every minute within 5%.
APPROX_RSD = 0.02


def valid_page_views(lines: DataFrame, col: str = "value") -> DataFrame:
    """``time, url, guid`` for each valid line (repeats kept); ``time`` is unstripped, URL and guid are stripped.

    Valid: exactly 7 tab fields after trailing empty fields are dropped, a time longer than 16
    characters once characters up to U+0020 are stripped, and a URL that is non-empty before stripping.
    """
    staged = lines.select(split_drop_trailing(F.col(col), "\t").alias("_f"))
    # The fence keeps the validity filter from re-deriving the split once per referenced field.
    fields = materialize_row(staged.select(
        F.size("_f").alias("_n"),
        token(F.col("_f"), 0).alias("time"),
        token(F.col("_f"), 1).alias("_url"),
        token(F.col("_f"), 2).alias("_guid"),
    ))
    valid = (
        (F.col("_n") == PAGE_VIEW_FIELDS)
        & (F.length(jvm_trim(F.col("time"))) > 16)
        & (F.length(F.col("_url")) > 0)
    )
    return fields.where(valid).select("time", jvm_trim(F.col("_url")).alias("url"), jvm_trim(F.col("_guid")).alias("guid"))


def clean_page_views(lines: DataFrame, col: str = "value") -> DataFrame:
    """``minute, url, guid`` of the :func:`valid_page_views`; ``minute`` is the first 16 characters of the unstripped time."""
    return valid_page_views(lines, col).select(F.substring("time", 1, 16).alias("minute"), "url", "guid")


def page_views(views: DataFrame) -> DataFrame:
    """``minute, pv``: valid lines per minute, empty guids included."""
    return views.groupBy("minute").agg(F.count(F.lit(1)).alias("pv"))


def unique_visitors(views: DataFrame) -> DataFrame:
    """``minute, uv``: distinct non-empty guids per minute; minutes without one are absent."""
    return views.where(F.col("guid") != "").groupBy("minute").agg(F.count_distinct("guid").alias("uv"))


def pv_uv(views: DataFrame, missing: int = -1) -> DataFrame:
    """``minute, pv, uv`` with ``uv = missing`` for a minute without any non-empty guid."""
    agg = views.groupBy("minute").agg(
        F.count(F.lit(1)).alias("pv"),
        F.count_distinct(F.nullif(F.col("guid"), F.lit(""))).alias("_uv"),
    )
    return agg.select(
        "minute", "pv", F.when(F.col("_uv") == 0, F.lit(missing).cast("bigint")).otherwise(F.col("_uv")).alias("uv")
    )


def unique_visitors_approx(views: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """``minute, uv_estimate``: HyperLogLog++ estimate of distinct non-empty guids per minute."""
    return (
        views.where(F.col("guid") != "")
        .groupBy("minute")
        .agg(F.approx_count_distinct("guid", rsd).cast("bigint").alias("uv_estimate"))
    )
