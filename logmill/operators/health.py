"""Health of the site's paths from raw server lines: load, server errors, slow responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmill.functions.text import split_keep, token
from logmill.functions.timefmt import log_clock_parts, log_clock_parts_to_wall, ntz_text
from logmill.operators.planning import materialize_row
from logmill.operators.weblog import RAW_MIN_TOKENS


def requests(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """``hour, path, status, seconds`` of each raw server line with a readable clock and a three-digit status.

    ``hour`` is ``yyyy-MM-dd HH`` in UTC and ``path`` the requested one without its query.  ``seconds`` is the line's last
    token, NULL where that is no plain number.
    """
    value = F.col(value_col)
    # Only the first 12 tokens and the last matter, so long agent strings are never split.
    tokens = lines.select(split_keep(F.substring_index(value, " ", RAW_MIN_TOKENS), " ").alias("_t"), F.substring_index(value, " ", -1).alias("_last"))
    t = lambda i: token(F.col("_t"), i)
    fields = tokens.select(
        F.size("_t").alias("_n"), log_clock_parts(F.concat_ws(" ", t(3), t(4))).alias("_clock"), F.substring_index(t(6), "?", 1).alias("path"), t(8).alias("status"),
        F.when(F.col("_last").rlike(r"^[0-9]+(\.[0-9]+)?\z"), F.col("_last").try_cast("double")).alias("seconds"))
    timed = materialize_row(fields.select("_n", ntz_text(log_clock_parts_to_wall(F.col("_clock"))).alias("_time"), "path", "status", "seconds"))
    good = (F.col("_n") >= RAW_MIN_TOKENS) & F.col("_time").isNotNull() & F.col("status").rlike(r"^[0-9]{3}\z")
    return timed.where(good).select(F.substring("_time", 1, 13).alias("hour"), "path", "status", "seconds")


def endpoint_health(lines: DataFrame, percent: int = 95) -> DataFrame:
    """``hour, path, requests, errors, p95_seconds``: requests, those with status 500 to 599, and slow response times.

    The last is the smallest response time that at least ``percent`` of the group's don't exceed, exactly; NULL if
    no line has one.  Equal response times are counted before the shuffle, so a busy path costs a row per
    distinct time and task, and its rank is found by a running sum over the counts.
    """
    counted = requests(lines).groupBy("hour", "path", "seconds").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.startswith("status", F.lit("5"))).alias("errors"))
    group = Window.partitionBy("hour", "path")
    timed = F.when(F.col("seconds").isNotNull(), F.col("n")).otherwise(0)
    ranked = counted.select("*", F.sum(timed).over(group.orderBy("seconds").rowsBetween(Window.unboundedPreceding, 0)).alias("_upto"), F.sum(timed).over(group).alias("_all"))
    enough = F.col("seconds").isNotNull() & (100 * F.col("_upto") >= percent * F.col("_all"))
    return ranked.groupBy("hour", "path").agg(
        F.sum("n").alias("requests"), F.sum("errors").alias("errors"), F.min(F.when(enough, F.col("seconds"))).alias("p95_seconds"))
