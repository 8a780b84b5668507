"""Command-line entry for the end-to-end jobs, usable with ``python -m logmill`` or ``spark-submit``.

Examples::

    python -m logmill etl --src hdfs:///logs/raw --ranges hdfs:///ref/ip_ranges --out hdfs:///wh/access
    python -m logmill clean --src hdfs:///logs/formatted --ranges hdfs:///ref/ip_ranges --out hdfs:///wh/access
    python -m logmill reports --access hdfs:///wh/access --jdbc-url jdbc:mysql://db/stats --day 20260304
    python -m logmill pvuv --src hdfs:///logs/pageviews --out hdfs:///out/pvuv
    python -m logmill wordcount --src hdfs:///corpus --out hdfs:///out/words
    python -m logmill taxi-top --src hdfs:///taxi/csv --out hdfs:///out/taxi_top

Text inputs are read line by line; the IP range table is Parquet with ``ip_start, ip_end, city``.
Database credentials come from ``--jdbc-user`` / ``--jdbc-password`` or the URL.
"""

from __future__ import annotations

import argparse
import sys

from logmill.session import make_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="logmill", description=__doc__.split("\n\n")[0])
    p.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = p.add_subparsers(dest="job", required=True)

    for name, help_text in (("etl", "raw server log text to the day-partitioned access dataset"),
                            ("clean", "formatted log text to the day-partitioned access dataset")):
        s = sub.add_parser(name, help=help_text)
        s.add_argument("--src", required=True)
        s.add_argument("--ranges", required=True, help="Parquet IP range table")
        s.add_argument("--out", required=True)
        s.add_argument("--rejects", default=None, help="rejects dataset (default: <out>_rejects)")
        s.add_argument("--site-prefix", default=None)
        s.add_argument("--exact", action="store_true", help="only a path of exactly two segments names content")
        s.add_argument("--zone", default="UTC", help="zone of the days of raw lines")
        s.add_argument("--format", default="parquet", choices=("parquet", "orc"))

    s = sub.add_parser("reports", help="daily video reports replaced in three database tables")
    s.add_argument("--access", required=True)
    s.add_argument("--jdbc-url", required=True)
    s.add_argument("--jdbc-user", default=None)
    s.add_argument("--jdbc-password", default=None)
    s.add_argument("--jdbc-driver", default=None)
    s.add_argument("--day", default=None, help="yyyyMMdd; every day when omitted")
    s.add_argument("--format", default="parquet", choices=("parquet", "orc"))

    for name, help_text in (("pvuv", "page views and unique visitors per minute as text lines"),
                            ("wordcount", "word counts as (word,count) text lines"),
                            ("taxi-top", "four busiest taxis per hour as CSV partitioned by hour")):
        s = sub.add_parser(name, help=help_text)
        s.add_argument("--src", required=True)
        s.add_argument("--out", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from pyspark.sql import SparkSession

    owned = SparkSession.getActiveSession() is None
    spark = make_session(args.master, app_name=f"logmill-{args.job}")
    try:
        if args.job in ("etl", "clean"):
            from logmill.operators.weblog import SITE_PREFIX
            from logmill.plans import access_jobs
            from logmill.sources.files import scan_parquet, scan_text

            ranges = scan_parquet(spark, args.ranges)
            access_jobs.clean_log_job(
                scan_text(spark, args.src), ranges, args.out, args.rejects or f"{args.out.rstrip('/')}_rejects",
                args.site_prefix or SITE_PREFIX, raw=args.job == "etl", fmt=args.format, exact=args.exact, zone=args.zone,
            )
        elif args.job == "reports":
            from logmill.plans import access_jobs

            props = {k: v for k, v in (("user", args.jdbc_user), ("password", args.jdbc_password),
                                       ("driver", args.jdbc_driver)) if v}
            access_jobs.daily_reports_job(spark, args.access, args.jdbc_url, args.day, props, args.format)
        elif args.job == "pvuv":
            from logmill.operators import pageviews
            from logmill.sinks.files import text_line, write_text
            from logmill.sources.files import scan_text

            out = pageviews.pv_uv(pageviews.clean_page_views(scan_text(spark, args.src)))
            write_text(out, args.out, text_line(["minute", "pv", "uv"]), mode="overwrite")
        elif args.job == "wordcount":
            from logmill.plans.text_queries import word_count_job

            word_count_job(spark, args.src, args.out)
        elif args.job == "taxi-top":
            from logmill.plans.io_queries import hourly_top_vehicles_job

            hourly_top_vehicles_job(spark, args.src, args.out)
    finally:
        if owned:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
