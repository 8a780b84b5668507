"""Named traffic queries: page views and visitors per minute, busiest vehicles per hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.operators import pageviews, routes, visitors
from logmill.operators.relational import join_metrics
from logmill.plans.tables import table
from logmill.sinks import files as file_sinks
from logmill.session import checkpoint_root, work_path


def clean_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """``minute, url, guid`` of the valid page-view lines."""
    return pageviews.clean_page_views(table(spark, folder, "page_view_lines"))


def pv_uv(spark: SparkSession, folder: str) -> DataFrame:
    """``minute, pv, uv`` per minute, also written as tab-separated text lines."""
    checkpoint_root(spark)
    out = pageviews.pv_uv(pageviews.clean_page_views(table(spark, folder, "page_view_lines"))).checkpoint()
    file_sinks.write_text(out, work_path(spark, "pv-uv"), file_sinks.text_line(["minute", "pv", "uv"]))
    return out


def unique_visitors_approx(spark: SparkSession, folder: str) -> DataFrame:
    """``minute, uv_estimate``: sketch-based distinct visitors per minute."""
    return pageviews.unique_visitors_approx(pageviews.clean_page_views(table(spark, folder, "page_view_lines")))


def page_view_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``minute, pv`` and ``minute, uv`` joined as full outer metrics (the two-table form of pv_uv)."""
    views = pageviews.clean_page_views(table(spark, folder, "page_view_lines"))
    return join_metrics(pageviews.page_views(views), pageviews.unique_visitors(views), "minute").select(
        "minute", F.col("pv").cast("bigint"), F.col("uv").cast("bigint")
    )


def visitor_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Each visitor's page views as sessions parted by more than ``gap_minutes`` without a view."""
    return visitors.sessions(pageviews.valid_page_views(table(spark, folder, "page_view_lines")), 60 * gap_minutes)


def related_videos(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For each video, the ``k`` others that most of its visitors also opened."""
    opened = visitors.opened_content(pageviews.valid_page_views(table(spark, folder, "page_view_lines")))
    return visitors.related_content(opened, k)


def visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each day's new visitors come back on each later day."""
    return visitors.retention(pageviews.valid_page_views(table(spark, folder, "page_view_lines")))


def taxi_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Position reports and kilometres covered by each taxi."""
    return routes.distances(table(spark, folder, "taxi_points"))
