"""Text, tuple and JSON writers on small built rows."""

from __future__ import annotations

import tempfile

from logmill.sinks import files as sinks
from logmill.sources import files as sources


def test_text_lines_write_nulls_as_empty_fields(spark):
    path = tempfile.mkdtemp(prefix="logmill-text-") + "/out"
    df = spark.createDataFrame([(None, "u", "1", "ip"), ("t", None, "2", None)], "time string, url string, traffic string, ip string")
    sinks.write_text(df, path, sinks.text_line(["time", "url", "traffic", "ip"]))
    got = sorted(r.value for r in sources.scan_text(spark, path).collect())
    assert got == ["\tu\t1\tip", "t\t\t2\t"]


def test_tuple_lines(spark):
    path = tempfile.mkdtemp(prefix="logmill-tuple-") + "/out"
    df = spark.createDataFrame([("a", 3), ("", 1), (None, 2)], "word string, count long")
    sinks.write_text(df, path, sinks.tuple_line(["word", "count"]))
    got = sorted(r.value for r in sources.scan_text(spark, path).collect())
    assert got == ["(,1)", "(a,3)", "(null,2)"]


def test_json_keeps_or_omits_null_fields(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "id long, name string")
    kept = tempfile.mkdtemp(prefix="logmill-json-") + "/kept"
    dropped = tempfile.mkdtemp(prefix="logmill-json-") + "/dropped"
    sinks.write_json(df, kept, keep_nulls=True)
    sinks.write_json(df, dropped)
    assert sorted(r.value for r in spark.read.text(kept).collect()) == ['{"id":1,"name":null}', '{"id":2,"name":"x"}']
    assert sorted(r.value for r in spark.read.text(dropped).collect()) == ['{"id":1}', '{"id":2,"name":"x"}']
    back = sources.scan_json(spark, dropped, "id long, name string")
    assert sorted(tuple(r) for r in back.collect()) == [(1, None), (2, "x")]


def test_writers_refuse_existing_targets(spark):
    import uuid

    import pytest
    from pyspark.errors import AnalysisException

    df = spark.createDataFrame([(1,)], "id long")
    name = "t_" + uuid.uuid4().hex[:8]
    sinks.write_table(df, name)
    with pytest.raises(AnalysisException):
        sinks.write_table(df, name)
    assert sources.scan_table(spark, name).count() == 1
    path = tempfile.mkdtemp(prefix="logmill-json-") + "/once"
    sinks.write_json(df, path)
    with pytest.raises(AnalysisException):
        sinks.write_json(df, path)


def test_sql_query_binds_views_and_parameters(spark):
    df = spark.createDataFrame([(1, 10.0), (1, 30.0), (2, 5.0)], "k int, v double")
    out = sources.sql_query(spark, "SELECT k, avg(v) AS a FROM t GROUP BY k HAVING avg(v) > :bound",
                            views={"t": df}, args={"bound": 10.0})
    assert [tuple(r) for r in out.collect()] == [(1, 20.0)]


def test_orc_and_csv_readers_with_explicit_schemas(spark):
    df = spark.createDataFrame([(1, "a", "20260301"), (2, None, "20260302")], "id long, name string, day string")
    orc = tempfile.mkdtemp(prefix="logmill-orc-") + "/t"
    sinks.write_parquet_partitioned(df, orc, "day", codec="zlib", fmt="orc")
    back = sources.scan_orc(spark, orc, "id long, name string, day string")
    assert dict(back.dtypes)["day"] == "string"
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a", "20260301"), (2, None, "20260302")]
    csv = tempfile.mkdtemp(prefix="logmill-csv-") + "/t"
    sinks.write_csv(df, csv, by="day")
    back = sources.scan_csv(spark, csv, "id long, name string, day string", header=True)
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a", "20260301"), (2, None, "20260302")]
