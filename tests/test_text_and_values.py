"""Word counts, token histograms, key-value jobs, page views and nested records on built rows."""

from __future__ import annotations

from collections import Counter

import pytest

from logmill.operators import keyvalues, nested, pageviews, text


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def _as_dict(df, k, v):
    return {r[k]: r[v] for r in df.collect()}


def _java_split(s: str, sep: str) -> list[str]:
    parts = s.split(sep)
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if s != "" and all(p == "" for p in parts):
        return []
    return parts


# Made-up corpus lines with doubled, leading and trailing spaces, tabs and an empty line.
ODD_LINES = ["a a b", " lead", "tail  ", "   ", "", "x  y", "tab\there", "Ünï cödé", None, "a-b a_b"]


def test_word_count_matches_brute_force(spark):
    got = _as_dict(text.word_count(_lines(spark, ODD_LINES), sort=False), "word", "count")
    want = Counter(w for s in ODD_LINES if s is not None for w in _java_split(s, " "))
    assert got == dict(want)


def test_salted_equals_plain_under_repartition(spark):
    lines = _lines(spark, ODD_LINES * 7).repartition(5)
    plain = _as_dict(text.word_count(lines, sort=False), "word", "count")
    for salts in (1, 3, 10):
        assert _as_dict(text.salted_word_count(lines, salts=salts, sort=False), "word", "count") == plain


def test_clean_word_count_example(spark):
    got = _as_dict(text.word_count_clean(_lines(spark, ["it's well-made -- its."]), sort=False), "word", "count")
    assert got == {"its": 2, "wellmade": 1, "": 1}


def test_token_histogram_merges_tables(spark):
    # A blank and an empty token, a repeated one, and a padded one that stays as it is.
    first, second = _lines(spark, ["red,green", "red,red,", None]), _lines(spark, ["green, ,blue", " red"])
    assert _as_dict(text.token_histogram(first, second), "token", "count") == {"red": 3, "green": 2, "blue": 1, " red": 1}


def test_salts_spread_equal_lines(spark, monkeypatch):
    seen = []
    own = text.salt_of
    monkeypatch.setattr(text, "salt_of", lambda *c, salts: seen.append(c) or own(*c, salts=salts))
    lines = _lines(spark, ["same"] * 1000)
    assert _as_dict(text.salted_word_count(lines, salts=10), "word", "count") == {"same": 1000}
    from pyspark.sql import functions as F

    ids = lines.select(F.monotonically_increasing_id().alias("_row"), F.lit(0).alias("_pos"))
    assert ids.select(own(*seen[0], salts=10)).distinct().count() == 10


def test_top_values_keep_duplicates(spark):
    lines = _lines(spark, ["aa 9", "aa 9", "aa 9", "aa 2", "bb 5", "bb", "cc x", "cc +7", "dd 1 extra", ""])
    got = sorted(tuple(r) for r in keyvalues.top_values_per_key(keyvalues.parse_key_values(lines)).collect())
    assert got == [("aa", 9), ("aa", 9), ("aa", 9), ("bb", 5), ("cc", 7), ("dd", 1)]


def test_sum_of_bucket_max_example(spark):
    rows = [("1 3", 0), ("1 2", 0), ("1 3", 0), ("1 34", 1), ("1 4", 1), ("2 3", 1)]
    df = spark.createDataFrame(rows, "value string, bucket int")
    pairs = keyvalues.parse_key_values(df, keep=("bucket",))
    assert _as_dict(keyvalues.sum_of_bucket_max(pairs, "bucket", 35), "key", "total") == {"1": 70, "2": 35}
    assert _as_dict(keyvalues.sum_of_bucket_max(pairs, "bucket", 1), "key", "total") == {"1": 37, "2": 3}


def test_running_total_across_segments(spark):
    rows = [("f1", i, f"k {v}") for i, v in enumerate([3, 5, 4, 1, 2], start=1)] + [("f0", 7, "k 6"), ("f1", 9, "j 2")]
    df = spark.createDataFrame(rows, "src_file string, line_no long, value string")
    pairs = keyvalues.parse_key_values(df, keep=("src_file", "line_no"))
    # Tiny segments force the segment offsets to do the work.
    got = {(r.src_file, r.line_no): r.running for r in keyvalues.running_total(pairs, segment_lines=2).collect()}
    assert got == {("f0", 7): 6, ("f1", 1): 9, ("f1", 2): 14, ("f1", 3): 18, ("f1", 4): 19, ("f1", 5): 21, ("f1", 9): 2}


def test_sum_valid_integers(spark):
    # Valid: a plain, a negative and a zero-padded number.  A double space leaves an empty field; "k" has none.
    lines = _lines(spark, ["k 17", "k -4", "k 0007", "k 0x1", "k +3", "k +3", "k 12.0", "k  5", "k"])
    r = keyvalues.sum_valid_integers(lines).collect()[0]
    assert (r.total, r.valid, r.invalid, r.rejects) == (20, 3, 5, ["", "+3", "0x1", "12.0"])
    with pytest.raises(Exception, match="beyond 64 bits"):
        keyvalues.sum_valid_integers(_lines(spark, ["k 99999999999999999999"])).collect()


def test_page_views_fixture(spark):
    # Made-up page-view lines: short times, an empty URL and an empty last field.
    rows = [
        "2024-01-01 10:00:01\t/a\tu1\tx\tx\tx\tx",
        "2024-01-01 10:00:20\t/b\tu1\tx\tx\tx\tx",
        "2024-01-01 10:00:59\t/a\tu2\tx\tx\tx\tx",
        "2024-01-01 10:01:00\t/a\t\tx\tx\tx\tx",
        "2024-01-01 10:02\t/a\tu3\tx\tx\tx\tx",
        "2024-01-01 10:03:00\t\tu3\tx\tx\tx\tx",
        "2024-01-01 10:04:00\t/a\tu3\tx\tx\tx\t",
        "\t\t\t\t\t\t",
        "",
    ]
    views = pageviews.clean_page_views(_lines(spark, rows))
    got = sorted(tuple(r) for r in pageviews.pv_uv(views).collect())
    assert got == [("2024-01-01 10:00", 3, 2), ("2024-01-01 10:01", 1, -1)]


def test_approximate_visitors_within_bound(spark, data_dir):
    lines = spark.read.parquet(str(data_dir / "sf0.01" / "page_view_lines.parquet"))
    views = pageviews.clean_page_views(lines)
    exact = _as_dict(pageviews.unique_visitors(views), "minute", "uv")
    approx = _as_dict(pageviews.unique_visitors_approx(views), "minute", "uv_estimate")
    assert set(exact) == set(approx)
    close = sum(abs(approx[m] - e) <= max(1, 0.05 * e) for m, e in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(approx[m] - e) <= 0.15 * e + 1 for m, e in exact.items())


def test_nested_records(spark):
    schema = "id long, data array<struct<activetime:long,package:string>>"
    rows = [(1, [(5, "p"), None, (None, "q")]), (2, []), (3, None)]
    df = spark.createDataFrame(rows, schema)
    flat = Counter(tuple(r) for r in nested.flatten_struct_array(df, ["id"], "data").collect())
    assert flat == Counter([(1, 5, "p"), (1, None, None), (1, None, "q")])
    field = Counter((r.id, r.package) for r in nested.explode_field(df, ["id"], "data", "package").collect())
    assert field == Counter([(1, "p"), (1, None), (1, "q")])
    expanded = Counter(tuple(r) for r in nested.expand_records(df, ["id"], "data", ["package", "activetime"]).collect())
    assert expanded == Counter([(1, "p", 5), (1, "q", None)])
