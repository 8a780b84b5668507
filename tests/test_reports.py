"""Daily reports replaced in a database, and lossless CSV and JSON relay values."""

from __future__ import annotations

import pytest
from logmill.sinks import files as file_sinks
from logmill.sources import files as file_sources
from logmill.streaming import streams


def _access(spark, rows):
    return spark.createDataFrame(
        [("u", kind, i, traffic, "ip", city, "t", day) for kind, i, traffic, city, day in rows],
        "url string, content_type string, content_id long, traffic long, ip string, city string, time string, day string")


def test_csv_keeps_every_value(spark, tmp_path):
    values = [" 12.5", "a\"b", "back\\slash", "two\nlines", "c,d", "tail ", None]
    df = spark.createDataFrame(list(enumerate(values)), "n int, v string")
    file_sinks.write_csv(df, str(tmp_path / "csv"))
    back = file_sources.scan_csv(spark, str(tmp_path / "csv"), "n int, v string", header=True, multi_line=True)
    assert sorted(tuple(r) for r in back.collect()) == list(enumerate(values))


def test_relay_takes_whole_objects_only(spark):
    bad = ['{"a":"x"} trailing', '{"a":1}{"a":2}', '{"a":1}]', "{'a':'x'}", "[1]", "null", "", None, '{"a":']
    good = ['{"a":"x\\ty","b":1}', ' {"a":12345678901234567890.5} ', '{"b":{"c":[1,2]}}']
    df = spark.createDataFrame([(v,) for v in bad + good], "value string")
    got = {r.value for r in streams.json_relay_values(df, 0, fields=("a", "b")).collect()}
    assert got == {"0\tx\ty\t1", "0\t12345678901234567890.5\tnull", '0\tnull\t{"c":[1,2]}'}


def test_relay_keeps_long_numbers_order_and_repeated_names(spark):
    df = spark.createDataFrame([('{"a":' + "9" * 50 + '}',), ('{"a":{"z":1,"b":2}}',), ('{"a":"x","b":1,"b":1}',)], "value string")
    assert {r.value for r in streams.json_relay_values(df, 0, fields=("a",)).collect()} == {"0\t" + "9" * 50, '0\t{"z":1,"b":2}', "0\tx"}


def test_lines_may_hold_line_breaks(spark, tmp_path):
    lines = ["a\rb c", "d\ne", ""]
    spark.createDataFrame([(v,) for v in lines], "value string").write.text(str(tmp_path / "text"), lineSep="\x1e\n")
    assert sorted(r.value for r in file_sources.scan_text(spark, str(tmp_path / "text"), "\x1e\n").collect()) == sorted(lines)
