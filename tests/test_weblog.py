"""Log parsing, validation and city lookup on small hand-built lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from logmill.operators import iprange, weblog

RANGES = [(184549376, 184614911, "harbour")]  # 11.0.0.0/16
SITE = "http://www.example.com/"


def line(time="2026-02-28 23:59:59", url=SITE + "video/81", traffic="90", ip="11.0.200.9"):
    """A formatted log line; each test sets the field it is about."""
    return "\t".join([time, url, traffic, ip])


def raw(clock="05/Mar/2026:07:08:09 +0800", ip="11.0.200.9"):
    """A raw server line with the given clock."""
    return f'{ip} - - [{clock}] "GET /v HTTP/1.1" 200 512 "www.example.com" "{SITE}video/81"'


def _ranges(spark):
    return spark.createDataFrame(RANGES, "ip_start long, ip_end long, city string")


def _one(spark, line, exact=False):
    lines = spark.createDataFrame([(line,)], "value string")
    c = weblog.classify_access_lines(lines, exact=exact)
    rej = c.where(F.col("reason").isNotNull()).select("reason").collect()
    if rej:
        return rej[0][0]
    return weblog.accepted_access(c, _ranges(spark)).collect()[0]


def test_fields_of_an_accepted_line(spark):
    r = _one(spark, line())
    assert (r.content_type, r.content_id, r.traffic, r.city, r.day) == ("video", 81, 90, "harbour", "20260228")


def test_path_variants(spark):
    kind = lambda path, exact=False: (lambda r: (r.content_type, r.content_id))(_one(spark, line(url=SITE + path), exact))
    assert kind("video/81/") == ("video", 81)
    assert kind("article/5/2") == ("article", 5)
    assert kind("article/5/2", exact=True) == ("", 0)
    assert kind("help") == ("", 0)


def test_reject_reasons(spark):
    assert _one(spark, line(url=SITE + "video/new")) == "content_id"
    assert _one(spark, line(url=SITE + "video/81?from=mail")) == "content_id"
    assert _one(spark, line(url="-")) == "url"
    assert _one(spark, line(traffic="-")) == "traffic"
    assert _one(spark, line(traffic=" 90")) == "traffic"
    assert _one(spark, line(time="2026")) == "time"
    assert _one(spark, "2026-02-28 23:59:59\tu\t1") == "fields"
    # The first failing test wins: a bad traffic field hides a bad URL.
    assert _one(spark, line("2026", "-", "-", "x")) == "traffic"


def test_signed_traffic_and_unknown_city(spark):
    r = _one(spark, line(traffic="+7", ip="11.1.0.0"))
    assert (r.traffic, r.city) == (7, "unknown")
    assert _one(spark, line(ip="11.0.0.256")).city == "unknown"


def test_accepted_plus_rejected_is_input(spark, data_dir):
    lines = spark.read.parquet(str(data_dir / "sf0.01" / "access_lines.parquet"))
    c = weblog.classify_access_lines(lines)
    accepted = weblog.accepted_access(c, spark.read.parquet(str(data_dir / "sf0.01" / "ip_ranges.parquet")))
    assert accepted.count() + weblog.rejected_lines(c).count() == lines.count()


def test_format_raw_line_in_two_zones(spark):
    lines = spark.createDataFrame([(raw(),)], "value string")
    utc = weblog.format_access_log(lines, zone="UTC").collect()[0]
    assert (utc.time, utc.url, utc.traffic, utc.ip) == ("2026-03-04 23:08:09", SITE + "video/81", "512", "11.0.200.9")
    assert weblog.format_access_log(lines, zone="Asia/Shanghai").collect()[0].time == "2026-03-05 07:08:09"


def test_bad_clocks_give_null_time(spark):
    bad = ["30/Feb/2026:07:08:09 +0800", "5/Mar/2026:07:08:09 +0800", "05/MAR/2026:07:08:09 +0800", "05/Mar/2026:25:08:09 +0800", "never"]
    lines = spark.createDataFrame([(raw(b + " x" * (" " not in b)),) for b in bad], "value string")
    assert [r.time for r in weblog.format_access_log(lines).collect()] == [None] * len(bad)


def test_short_raw_lines_are_dropped_or_rejected(spark):
    lines = spark.createDataFrame([("11.0.0.1 - -",), ("",)], "value string")
    assert weblog.format_access_log(lines).count() == 0
    assert [r.reason for r in weblog.classify_raw_log(lines).collect()] == ["fields", "fields"]


def test_range_problems(spark):
    rows = [(10, 20, "a"), (15, 30, "b"), (40, 35, "c"), (-5, 3, "d"), (50, 60, "e"), (50, 60, "e")]
    df = spark.createDataFrame(rows, "ip_start long, ip_end long, city string")
    got = sorted(tuple(r) for r in iprange.ip_range_problems(df).collect())
    assert got == sorted([
        ("overlap", 10, 20, 15),
        ("reversed", 40, 35, None),
        ("bounds", -5, 3, None),
        ("overlap", 50, 60, 50),
    ])


def test_city_join_is_not_nested_loop(spark, data_dir):
    lines = spark.read.parquet(str(data_dir / "sf0.01" / "access_lines.parquet"))
    ranges = spark.read.parquet(str(data_dir / "sf0.01" / "ip_ranges.parquet"))
    accepted, _ = weblog.clean_access_log(lines, ranges)
    plan = accepted._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan


def test_extract_content_alone(spark):
    urls = ["http://www.example.com/video/81/", "http://www.example.com/video/81/0", "http://www.example.com/about",
            "http://www.example.com/video/x", "http://other.example.org/video/1"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    loose = [(r.content_type, r.content_id, r.content_ok) for r in weblog.extract_content(df).collect()]
    assert loose == [("video", 81, True), ("video", 81, True), ("", 0, True), ("video", None, False), (None, None, False)]
    strict = [(r.content_type, r.content_id) for r in weblog.extract_content(df, exact=True).collect()]
    assert strict[1] == ("", 0)


def test_clock_text_does_not_pass_through_the_session_zone(spark):
    # 02:30 on 8 March 2026 does not exist in New York; the UTC text must still be 02:30.
    lines = spark.createDataFrame([(raw("08/Mar/2026:10:30:00 +0800"),)], "value string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert weblog.format_access_log(lines).collect()[0].time == "2026-03-08 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_overlapping_ranges_give_one_city_per_address(spark):
    # An outer /16 with a nested range, plus a range crossing a block boundary.
    rows = [(167837696, 167903231, "outer"), (167837796, 167837805, "inner"), (167903200, 167969000, "cross")]
    ranges = spark.createDataFrame(rows, "ip_start long, ip_end long, city string")
    ips = ["10.1.0.99", "10.1.0.100", "10.1.0.109", "10.1.0.110", "10.1.255.255", "10.2.0.5", "10.3.1.0", "x"]
    df = spark.createDataFrame([(i,) for i in ips], "ip string")
    got = [(r.ip, r.city) for r in iprange.enrich_city(df, ranges).collect()]
    assert sorted(got) == sorted([
        ("10.1.0.99", "outer"), ("10.1.0.100", "inner"), ("10.1.0.109", "inner"), ("10.1.0.110", "outer"),
        ("10.1.255.255", "cross"), ("10.2.0.5", "cross"), ("10.3.1.0", "unknown"), ("x", "unknown"),
    ])


def test_large_range_table_leaves_the_log_in_place(spark, data_dir):
    folder = data_dir / "sf0.01"
    lines = spark.read.parquet(str(folder / "access_lines.parquet"))
    ranges = spark.read.parquet(str(folder / "ip_ranges.parquet"))
    ips = lines.select(F.get(F.split("value", "\t", -1), 3).alias("ip")).where(F.col("ip").isNotNull())
    sliced = iprange.enrich_city(ips, ranges, max_broadcast_rows=1000)
    rows = sliced.collect()
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") > 1 and "SortMergeJoin" not in plan and "hashpartitioning(_block" not in plan
    assert sorted(rows) == sorted(iprange.enrich_city(ips, ranges).collect())
