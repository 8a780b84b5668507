"""Round trips through files, the catalog and a database, and the shape of the main plans."""

from __future__ import annotations

import tempfile
from logmill.sources import files as file_sources


def _access(spark, data_dir):
    folder = data_dir / "sf0.01"
    lines = spark.read.parquet(str(folder / "access_lines.parquet"))
    ranges = spark.read.parquet(str(folder / "ip_ranges.parquet"))
    return lines, ranges


def test_delimited_text_keeps_empty_strings(spark):
    path = tempfile.mkdtemp(prefix="logmill-pipe-") + "/staff"
    spark.createDataFrame([("1|Ann|30|1.5|2",), ("2||x||",)], "value string").write.text(path)
    got = file_sources.scan_delimited(spark, path, "|", "empno long, name string, age int, salary double, deptno int").collect()
    assert sorted(tuple(r) for r in got) == [(1, "Ann", 30, 1.5, 2), (2, "", None, None, None)]


def test_staff_filters_reach_the_scan(spark, data_dir):
    from logmill.plans import staff_queries

    plan = staff_queries.filter_rows(spark, str(data_dir / "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(salary), IsNotNull(deptno), GreaterThan(salary,4000.0), EqualTo(deptno,2)]" in plan


def test_top_values_limit_before_shuffle(spark, data_dir):
    from logmill.plans import text_queries

    plan = text_queries.top_values_per_key(spark, str(data_dir / "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_pv_uv_equals_joined_metrics(spark, data_dir):
    from logmill.plans import traffic_queries

    folder = str(data_dir / "sf0.01")
    one_pass = traffic_queries.pv_uv(spark, folder)
    joined = traffic_queries.page_view_counts(spark, folder)
    assert one_pass.exceptAll(joined).count() == 0 and joined.exceptAll(one_pass).count() == 0


def test_static_overwrite_replaces_every_partition(spark):
    from logmill.sinks.files import write_parquet_partitioned

    path = tempfile.mkdtemp(prefix="logmill-static-") + "/t"
    first = spark.createDataFrame([(1, "20260301"), (2, "20260302")], "v int, day string")
    second = spark.createDataFrame([(3, "20260302")], "v int, day string")
    write_parquet_partitioned(first, path)
    write_parquet_partitioned(second, path)
    got = sorted(tuple(r) for r in spark.read.schema("v int, day string").parquet(path).collect())
    assert got == [(3, "20260302")]
    write_parquet_partitioned(first.where("day = '20260301'"), path, dynamic=True)
    got = sorted(tuple(r) for r in spark.read.schema("v int, day string").parquet(path).collect())
    assert got == [(1, "20260301"), (3, "20260302")]
