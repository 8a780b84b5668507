"""Busy visitors and vehicles cut into pieces.  All views are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from logmill.operators import health, routes, visitors


def test_sessions_join_across_slices(spark):
    """One visitor views a page every 25 minutes for two days, then after exactly 30 minutes, then after a second more."""
    start = dt.datetime(2024, 2, 28, 23, 50)
    times = [start + dt.timedelta(minutes=25 * i) for i in range(115)]
    times += [times[-1] + dt.timedelta(minutes=30), times[-1] + dt.timedelta(minutes=60, seconds=1)]
    rows = [(f" {t:%Y-%m-%d %H:%M:%S}", f"u{i}", "busy") for i, t in enumerate(times)]
    rows += [rows[0][:1] + ("a", "busy"), ("2024-02-30 10:00:00", "x", "busy"), ("2024-02-28 24:00:00", "x", "busy"), ("2024-02-28 10:00", "x", "busy"), (rows[0][0], "x", "")]
    got = sorted(map(tuple, visitors.sessions(spark.createDataFrame(rows, "time string, url string, guid string")).collect()))
    text = lambda t: f"{t:%Y-%m-%d %H:%M:%S}"
    assert got == [("busy", 1, text(times[0]), text(times[-2]), 117, "a", "u115"), ("busy", 2, text(times[-1]), text(times[-1]), 1, "u116", "u116")]


def test_sessions_shuffle_views_once_and_slices_once(spark):
    """Missing URLs give way to others of the same second; before 1970 and in year 0 time runs on as ever."""
    rows = [("1969-12-31 23:59:59", None, "a"), ("1969-12-31 23:59:59", "u", "a"), ("1970-01-01 00:29:59", None, "a"), ("1970-01-01 01:00:00", "v", "a"),
            ("0000-01-01 00:00:00", None, "b"), ("0000-01-01 00:00:00", None, "b"), (None, "w", "b"), ("1970-01-01 00:00:00", "w", None)]
    sessions = visitors.sessions(spark.createDataFrame(rows, "time string, url string, guid string"))
    assert sessions._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert sorted(map(tuple, sessions.collect())) == [
        ("a", 1, "1969-12-31 23:59:59", "1970-01-01 00:29:59", 3, "u", None), ("a", 2, "1970-01-01 01:00:00", "1970-01-01 01:00:00", 1, "v", "v"),
        ("b", 1, "0000-01-01 00:00:00", "0000-01-01 00:00:00", 2, None, None)]


def test_related_content_of_visitors_who_open_everything(spark):
    pick = random.Random(1)
    opened = {f"v{i}": set(pick.sample(range(40), pick.randint(1, 6))) for i in range(60)} | {"all": set(range(40)), "most": set(range(35))}
    shared = Counter(p for ids in opened.values() for a, b in combinations(ids, 2) for p in ((a, b), (b, a)))
    want = {}
    for (a, b), n in shared.items():
        want.setdefault(a, []).append((-n, b))
    df = spark.createDataFrame([(g, i) for g, ids in opened.items() for i in ids], "guid string, content_id long")
    got = {(r.content_id, r.rnk): (-r.shared, r.related_id) for r in visitors.related_content(df, k=3, block=7).collect()}
    assert got == {(a, i + 1): x for a, xs in want.items() for i, x in enumerate(sorted(xs)[:3])}


def test_related_content_passes_on_no_pair_before_it_is_counted(spark):
    """Repeated rows count again; rows without a visitor or an id don't."""
    rows = [("a", 1), ("a", 2), ("a", 3), ("b", 1), ("b", 2), ("b", 2), (None, 1), (None, 3), ("b", None), ("c", 3)]
    related = visitors.related_content(spark.createDataFrame(rows, "guid string, content_id long"), k=1, block=1)
    assert {tuple(r) for r in related.collect()} == {(1, 2, 3, 1), (2, 1, 3, 1), (3, 1, 1, 1)}
    plan = related._jdf.queryExecution().executedPlan().toString()
    counted = plan[plan.index("functions=[count(1)]"):]
    assert "Exchange" not in counted[:counted.index("explode")]
    assert not visitors.related_content(spark.createDataFrame([], "guid string, content_id long")).collect()


def test_distance_joins_minutes(spark):
    rows = [(1, "0", str(i), f"{i // 60:02d}{i % 60:02d}00") for i in range(0, 170, 10)] + [(1, "0", "10", "001000"), (2, "5", "5", "000000"), (2, "91", "5", "000100"), (3, None, "1", "000000")]
    got = {r.tid: (r.points, round(r.km, 6)) for r in routes.distances(spark.createDataFrame(rows, "tid long, lan string, len string, time string")).collect()}
    assert got == {1: (18, round(160 * 3.141592653589793 * 6371 / 180, 6)), 2: (1, 0.0)}


def test_response_times_rank_exactly(spark):
    """Made-up log lines: of 20 response times 1 to 20, 19 is the smallest that 95 percent don't exceed."""
    line = lambda path, status, last: f'1.2.3.4 - - [02/Mar/2026:08:00:00 +0800] "GET {path} HTTP/1.1" {status} 5 "h" "u" - {last}'
    rows = [line("/a?q=1", 200 + 300 * (i > 17), i) for i in range(1, 21)] + [line("/a", 404, "-"), line("/b", 599, "x"), line("/b", 60, 1), "short line"]
    got = {(r.hour, r.path): (r.requests, r.errors, r.p95_seconds) for r in health.endpoint_health(spark.createDataFrame([(r,) for r in rows], "value string")).collect()}
    assert got == {("2026-03-02 00", "/a"): (21, 3, 19.0), ("2026-03-02 00", "/b"): (1, 1, None)}
