"""Property checks of the JVM-style split and trim helpers against plain-Python statements of them."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logmill.functions.text import jvm_trim, parse_long, split_drop_trailing, split_keep


def java_split(s: str, sep: str) -> list[str]:
    """String.split with a literal separator: trailing empty tokens dropped; only separators gives []."""
    parts = s.split(sep)
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if s and all(p == "" for p in parts):
        return []
    return parts


def java_trim(s: str) -> str:
    lo, hi = 0, len(s)
    while lo < hi and ord(s[lo]) <= 0x20:
        lo += 1
    while hi > lo and ord(s[hi - 1]) <= 0x20:
        hi -= 1
    return s[lo:hi]


TEXT = st.lists(st.text(alphabet=st.sampled_from(list("ab ,\t/|-é\x00\x1f")), max_size=12), min_size=1, max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=TEXT)
def test_split_and_trim_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(
        "v",
        split_drop_trailing("v", " ").alias("sp"),
        split_drop_trailing("v", "\t").alias("tab"),
        split_drop_trailing("v", "|").alias("pipe"),
        split_keep("v", ",").alias("keep"),
        jvm_trim("v").alias("trim"),
    ).collect()
    for r in rows:
        assert r.sp == java_split(r.v, " ")
        assert r.tab == java_split(r.v, "\t")
        assert r.pipe == java_split(r.v, "|")
        assert r.keep == r.v.split(",")
        assert r.trim == java_trim(r.v)


def test_parse_long_rejects_padding_and_overflow(spark):
    vals = ["12", "+12", "-7", " 12", "12 ", "1.0", "9223372036854775807", "9223372036854775808", "", "0x1", "٣"]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in vals], "v string").select(parse_long(F.col("v"))).collect()]
    assert got == [12, 12, -7, None, None, None, 9223372036854775807, None, None, None, None]


def test_double_text_is_plain_decimal(spark):
    from logmill.functions.text import double_text

    vals = [1000.0, 81.25, 1e7, 123456789.25, 0.0001, -2.5e-5, 0.5, 1e300]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in vals], "x double").select(double_text(F.col("x"))).collect()]
    assert got[:7] == ["1000.0", "81.25", "10000000.0", "123456789.25", "0.0001", "-0.000025", "0.5"]
    assert got[7] == "1" + "0" * 300 + ".0"
    edge = [1e-19, 1e20, 0.00012345678901234567, -1.2345e10, float("nan")]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in edge], "x double").select(double_text(F.col("x"))).collect()]
    assert got == ["0." + "0" * 18 + "1", "1" + "0" * 20 + ".0", "0.00012345678901234567", "-12345000000.0", "NaN"]
