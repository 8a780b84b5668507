"""Named web-log queries over a table folder holding ``weblog_raw``, ``access_lines`` and ``ip_ranges``.

Each function takes ``(spark, folder)`` and returns a DataFrame.  Jobs whose purpose includes writing
a dataset write it under the session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.text import split_keep, token
from logmill.operators import health, iprange, ranking, weblog
from logmill.plans import access_jobs
from logmill.plans.tables import table
from logmill.session import checkpoint_root, work_path


def access_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted, city-enriched rows of the formatted log lines."""
    accepted, _ = weblog.clean_access_log(table(spark, folder, "access_lines"), table(spark, folder, "ip_ranges"))
    return accepted


def access_from_raw(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Accepted, city-enriched rows of the raw server lines, times in ``zone``."""
    classified = weblog.classify_raw_log(table(spark, folder, "weblog_raw"), zone=zone)
    return weblog.accepted_access(classified, table(spark, folder, "ip_ranges"))


def city_top_content(spark: SparkSession, folder: str) -> DataFrame:
    """The three most visited videos in each city on each day, from the formatted log."""
    return ranking.city_top_content(access_from_lines(spark, folder))


def city_top_content_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The three most visited videos per city and day, straight from raw server lines (UTC days)."""
    return ranking.city_top_content(access_from_raw(spark, folder))


def content_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per day and video id, most visited first, every id kept."""
    return ranking.content_visits(access_from_lines(spark, folder))


def content_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic per day and video id, largest first, every id kept."""
    return ranking.content_traffic(access_from_lines(spark, folder))


def access_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines and lines per reject reason of the formatted-log cleaning."""
    classified = weblog.classify_access_lines(table(spark, folder, "access_lines"))
    return weblog.access_reject_summary(classified)


def access_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """``line, reason`` of every formatted line the cleaning rejects, repeats kept."""
    return weblog.rejected_lines(weblog.classify_access_lines(table(spark, folder, "access_lines")))


def extract_content_exact(spark: SparkSession, folder: str) -> DataFrame:
    """``url, content_type, content_id`` of accepted lines when only two-segment paths name content."""
    classified = weblog.classify_access_lines(table(spark, folder, "access_lines"), exact=True)
    return classified.where(F.col("reason").isNull()).select("url", "content_type", "content_id")


def enrich_city(spark: SparkSession, folder: str) -> DataFrame:
    """``ip, city`` for every formatted line with at least four tab fields."""
    lines = table(spark, folder, "access_lines")
    fields = split_keep(F.col("value"), "\t")
    ips = lines.select(fields.alias("_f")).where(F.size("_f") >= 4).select(token(F.col("_f"), 3).alias("ip"))
    return iprange.enrich_city(ips, table(spark, folder, "ip_ranges")).select("ip", "city")


def ip_range_overlap_check(spark: SparkSession, folder: str) -> DataFrame:
    """Reversed, out-of-range and overlapping rows of the IP range table."""
    return iprange.ip_range_problems(table(spark, folder, "ip_ranges"))


def access_log_format(spark: SparkSession, folder: str) -> DataFrame:
    """Raw server lines reduced to ``time, url, traffic, ip`` (UTC) and written as tab-separated text."""
    return access_jobs.format_log_job(table(spark, folder, "weblog_raw"), work_path(spark, "access-format"))


def _clean_lines_to_dataset(spark: SparkSession, folder: str, fmt: str = "parquet") -> tuple[DataFrame, str]:
    path = work_path(spark, "access")
    out = access_jobs.clean_log_job(
        table(spark, folder, "access_lines"), table(spark, folder, "ip_ranges"), path,
        work_path(spark, "access-rejects"), fmt=fmt,
    )
    return out, path


def access_log_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Formatted lines cleaned into the day-partitioned access dataset (rejects quarantined), read back."""
    return _clean_lines_to_dataset(spark, folder)[0]


def scan_partitioned_day(spark: SparkSession, folder: str, day: str = "20260304") -> DataFrame:
    """One day of the day-partitioned access dataset, read by pruning to that day's folder."""
    _, path = _clean_lines_to_dataset(spark, folder)
    return access_jobs.read_access(spark, path, day)


def scan_orc_access(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned access dataset written as day-partitioned ORC and read back with the explicit schema."""
    return _clean_lines_to_dataset(spark, folder, fmt="orc")[0]


def access_day_upsert(spark: SparkSession, folder: str, days: tuple[str, ...] = ("20260304", "20260305")) -> DataFrame:
    """Replace two days of the formatted-log dataset with the raw-log rows of those days."""
    _, path = _clean_lines_to_dataset(spark, folder)
    batch = access_from_raw(spark, folder).where(F.col("day").isin(*days))
    return access_jobs.upsert_days(batch, path)


def scratch_database(spark: SparkSession, name: str) -> tuple[str, dict]:
    """URL and properties of a new in-process (embedded, in-memory) database for one run."""
    db = work_path(spark, name).rsplit("/", 1)[-1].replace("-", "_")
    return f"jdbc:derby:memory:{db};create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def daily_reports(spark: SparkSession, folder: str, day: str = "20260304") -> DataFrame:
    """Video visits, top three videos per city and video traffic of one day, replaced in three tables."""
    _, path = _clean_lines_to_dataset(spark, folder)
    url, props = scratch_database(spark, "reports")
    return access_jobs.daily_reports_job(spark, path, url, day, props)


def daily_reports_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The daily reports of every day in the access dataset, each day replaced in the three tables."""
    _, path = _clean_lines_to_dataset(spark, folder)
    url, props = scratch_database(spark, "reports")
    return access_jobs.daily_reports_job(spark, path, url, None, props)


def trending_videos(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` videos of each day whose visits rose most since the day before."""
    checkpoint_root(spark)
    visits = ranking.content_visits(access_from_lines(spark, folder), sort=False).checkpoint()
    return ranking.trending_content(visits, k)


def endpoint_health(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, server errors and the 95th percentile of response times per hour and requested path."""
    return health.endpoint_health(table(spark, folder, "weblog_raw"))
