"""Continuous cleaning of server log lines: access rows, rejects and daily totals, each exactly once.

One micro-batch feeds three outputs.  Each keeps the batch's rows in a folder named after the batch, so a
batch that is delivered again after a stop, however far it had come, replaces what it had written and adds
nothing.  Totals are kept per batch and added up when read, so a late line counts for its own day without
any state, and the order and size of batches don't matter.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logmill.operators import weblog
from logmill.streaming.streams import read_file_table, start_foreach_batch

TOTALS_SCHEMA = "day string, content_id bigint, times bigint, traffics bigint, batch long"


def batch_writer(ip_ranges: DataFrame, out: str, site_prefix: str = weblog.SITE_PREFIX, content_type: str = "video"):
    """A ``foreachBatch`` function that cleans raw server lines (``value``) into the three outputs under ``out``.

    ``access`` is partitioned by day, then batch; ``rejects`` has ``line, reason``; ``totals`` has each day's visits and
    traffic by content id, for one content type.
    """
    def write(lines: DataFrame, batch: int) -> None:
        classified = weblog.classify_raw_log(lines, site_prefix=site_prefix).persist(StorageLevel.DISK_ONLY)
        try:
            accepted = classified.where("reason is null")
            (weblog.accepted_access(classified, ip_ranges).withColumn("batch", F.lit(batch)).hint("rebalance", "day")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(f"{out}/access"))
            weblog.rejected_lines(classified).write.mode("overwrite").parquet(f"{out}/rejects/batch={batch}")
            (accepted.where(F.col("content_type") == content_type).groupBy("day", "content_id")
             .agg(F.count(F.lit(1)).alias("times"), F.sum("traffic").alias("traffics")).write.mode("overwrite").parquet(f"{out}/totals/batch={batch}"))
        finally:
            classified.unpersist()

    return write


def stream_log_ingest(lines: DataFrame, ip_ranges: DataFrame, out: str, checkpoint: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Start or resume the cleaning of a stream of raw server lines; see :func:`batch_writer` for the outputs."""
    return start_foreach_batch(lines, batch_writer(ip_ranges, out), checkpoint, trigger)


def read_totals(spark: SparkSession, out: str) -> DataFrame:
    """``day, content_id, times, traffics`` over all batches so far."""
    return read_file_table(spark, f"{out}/totals", TOTALS_SCHEMA).groupBy("day", "content_id").agg(
        F.sum("times").alias("times"), F.sum("traffics").alias("traffics"))


def read_ingested(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """The access rows and the rejects (``line, reason``) of all batches so far."""
    access = read_file_table(spark, f"{out}/access", f"{weblog.ACCESS_SCHEMA}, batch long")
    return access.select(*weblog.ACCESS_COLUMNS), read_file_table(spark, f"{out}/rejects", "line string, reason string, batch long").drop("batch")
