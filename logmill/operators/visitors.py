"""What single visitors do: sessions, videos opened by the same visitors, and returning visitors.

One visitor may account for a large share of all views (a monitoring probe, a shared address).  So no job
orders or pairs out all views of a visitor in one task: views are first reduced to one row per visitor
and slice of time, day or video, and what is left of a busy visitor is cut into pieces of bounded size.
"""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmill.functions.text import jvm_trim
from logmill.operators.ranking import top_n_per_group
from logmill.operators.weblog import SITE_PREFIX, extract_content
from logmill.session import checkpoint_root

#: Videos whose pairs with as many others are counted in one task.
PAIR_BLOCK = 1000


def _day(time: Column) -> Column:
    """The calendar day that a text starts with, or NULL."""
    return F.when(time.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.substring(time, 1, 10).try_cast("date"))


def _second(time: Column) -> Column:
    """Seconds since 1970 of a whole ``yyyy-MM-dd HH:mm:ss`` text, read without any time zone; else NULL."""
    part = lambda at: F.substring(time, at, 2).try_cast("bigint")
    whole = time.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    return F.when(whole, F.unix_date(_day(time)) * F.lit(86400).cast("bigint") + part(12) * 3600 + part(15) * 60 + part(18))


def _time(second: Column) -> Column:
    """The text that :func:`_second` reads as ``second``."""
    return (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=second)).cast("string")


def _numbered(df: DataFrame, window, gap: int) -> Column:
    """The number of the session each row belongs to, from 1, for rows with ``first`` and ``last`` second in order."""
    starts = F.coalesce((F.col("first") - F.lag("last").over(window) > gap).cast("bigint"), F.lit(1))
    return F.sum(starts).over(window.rowsBetween(Window.unboundedPreceding, 0))


def sessions(views: DataFrame, gap: int = 1800) -> DataFrame:
    """``guid, session_no, started, ended, views, entry_url, exit_url`` from ``time, url, guid``.

    A session ends where the visitor's next view comes more than ``gap`` seconds later.  Views without a visitor
    or with a time that isn't wholly an existing date and time are ignored.  Of several URLs in a session's first
    second the smallest is the entry, and of those in its last second the largest is the exit.

    Views are first put together in slices of time too short to hold two sessions.  Then only these slices, at most
    one per visitor and ``gap``, are put in order and joined to sessions.
    """
    second, width = _second(jvm_trim(F.col("time"))), max(int(gap), 0) + 1
    seen = views.select("guid", second.alias("second"), "url").where((F.col("guid") != "") & F.col("second").isNotNull())
    slices = (seen.groupBy("guid", F.floor(F.col("second") / width).alias("_slice"))
              .agg(F.min(F.struct("second", F.isnull("url").alias("none"), "url")).alias("start"), F.max(F.struct("second", "url")).alias("end"), F.count(F.lit(1)).alias("views"))
              .select("guid", F.col("start.second").alias("first"), F.col("end.second").alias("last"), F.col("start.url").alias("entry_url"), F.col("end.url").alias("exit_url"), "views"))
    numbered = slices.withColumn("session_no", _numbered(slices, Window.partitionBy("guid").orderBy("first"), gap))
    return numbered.groupBy("guid", "session_no").agg(
        _time(F.min("first")).alias("started"), _time(F.max("last")).alias("ended"), F.sum("views").alias("views"),
        F.min_by("entry_url", "first").alias("entry_url"), F.max_by("exit_url", "last").alias("exit_url"))


def retention(views: DataFrame) -> DataFrame:
    """``first_day, days_later, visitors, share``: how many of a day's new visitors have a view so many days later.

    ``share`` is taken of all visitors first seen on that day, so it is 1 for ``days_later`` 0.  Views without a visitor
    or whose time doesn't start with an existing date are ignored.
    """
    seen = views.select("guid", _day(jvm_trim(F.col("time"))).alias("day")).where((F.col("guid") != "") & F.col("day").isNotNull())
    # A visitor has at most one entry per calendar day, however many views.
    days = seen.groupBy("guid").agg(F.collect_set("day").alias("days")).withColumn("first_day", F.array_min("days"))
    counts = (days.select("first_day", F.explode("days").alias("day")).groupBy("first_day", F.date_diff("day", "first_day").alias("days_later"))
              .agg(F.count(F.lit(1)).alias("visitors")))
    new = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("share", F.col("visitors") / new)


def opened_content(views: DataFrame, content_type: str = "video", site_prefix: str = SITE_PREFIX) -> DataFrame:
    """``guid, content_id``: the distinct ids of one type that each visitor opened, from ``url, guid``."""
    named = extract_content(views.where(F.col("guid") != "").select("guid", "url"), "url", site_prefix)
    return named.where(F.col("content_ok") & (F.col("content_type") == content_type)).select("guid", "content_id").distinct()


def related_content(opened: DataFrame, k: int = 5, block: int = PAIR_BLOCK) -> DataFrame:
    """``content_id, related_id, shared, rnk``: per id, the k others with the most visitors in common, ties to the smaller id.

    ``opened`` has distinct ``guid, content_id``.  All visitors count.  The ids are dealt into blocks, and one task
    counts all pairs between two blocks.  So its counts are complete, and it passes on only the k best of each id.
    There are as many blocks as it takes for a task to hold about ``block`` times ``block`` pairs.
    """
    checkpoint_root(opened.sparkSession)
    opened = opened.checkpoint()
    ids = opened.agg(F.approx_count_distinct("content_id")).first()[0]
    met = opened.groupBy("guid").agg(F.count(F.lit(1)).alias("n")).agg(F.sum(F.col("n") * F.col("n"))).first()[0] or 0
    blocks = max(1, ceil(min(ids, sqrt(met)) / block))

    own = F.pmod(F.xxhash64("content_id"), F.lit(blocks)).cast("int")
    left = opened.groupBy("guid", own.alias("_a")).agg(F.collect_list("content_id").alias("_left"))
    right = left.withColumnsRenamed({"_a": "_b", "_left": "_right"})
    together = left.join(right, "guid").where("_a < _b OR _a = _b AND size(_left) > 1").select(
        F.expr("int(_b * (_b + 1) div 2 + _a)").alias("_task"), F.expr("_a < _b").alias("_apart"), "_left", "_right")
    dealt = together.repartitionById(blocks * (blocks + 1) // 2, F.col("_task"))
    pairs = (dealt.select("_task", "_apart", F.explode("_left").alias("a"), "_right").select("_task", "_apart", "a", F.explode("_right").alias("b"))
             .where("_apart OR a < b").groupBy("_task", "a", "b").agg(F.count(F.lit(1)).alias("shared")))
    both = pairs.select(F.inline(F.array(*[F.struct(F.col(x).alias("content_id"), F.col(y).alias("related_id"), "shared") for x, y in ("ab", "ba")])))
    ranked = top_n_per_group(both, ["content_id"], [F.col("shared").desc(), F.col("related_id").asc()], k)
    return ranked.withColumn("rnk", F.col("rnk").cast("int"))
