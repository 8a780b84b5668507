"""Limits that follow each group of documents.  All texts are made up for the tests."""

from __future__ import annotations

import pytest

from logmill.llm import quality


def text(i, symbols):
    """Sixty different words of five letters, some of them followed by a symbol."""
    return " ".join(f"w{(i * 60 + j) % 10_000:04d}" + ("#" if j < symbols else "") for j in range(60))


def kept(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")
    verdicts = {r.doc_id: r.kept for r in quality.quality_verdicts(df).collect()}
    assert {r.doc_id for r in quality.keep_good(df).collect()} == {k for k, v in verdicts.items() if v}
    return verdicts


def test_groups_that_differ_have_different_limits(spark):
    """The same share of symbols is usual in one source, and rejected in the other."""
    rows = [(i, "en", "code" if i % 2 else "news", text(i, i % 20 if i % 2 else 0)) for i in range(1200)]
    verdicts = kept(spark, [*rows, (5000, "en", "code", text(5000, 19)), (5001, "en", "news", text(5001, 19))])
    assert verdicts.pop(5000) and not verdicts.pop(5001) and all(verdicts.values())


def test_limits_move_little_as_a_group_grows(spark):
    def limit(n):
        rows = [(i, "en", "small" if i < n else "large", text(i, i % 20 if i < n else 0)) for i in range(1000)]
        df = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")
        return {r._source: r.symbol_share_limit for r in quality.group_limits(quality.measure(df)).collect()}["small"]

    assert abs(limit(200) - limit(199)) < 0.005 < limit(200) - limit(20)


@pytest.mark.parametrize("column", ["lang", "source", "text"])
def test_odd_rows_keep_all_their_columns(spark, column):
    rows = [(i, "en", "s", text(i, 0)) for i in range(5)] + [(7, None, None, None), (8, "", "", ""), (9, "xx", None, text(9, 0)), (9, "xx", None, text(9, 0)), (None, None, "s", text(10, 0))]
    df = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string").selectExpr("*", "1 as _q", "2 as _doc", "3 as n_words", f"{column} as _lang")
    want = sorted((tuple(r) for r in df.collect() if r.text), key=str)
    assert sorted(map(tuple, quality.keep_good(df).collect()), key=str) == want


def test_no_rows(spark):
    assert kept(spark, []) == {}
