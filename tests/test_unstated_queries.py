"""Queries without an SQL statement, checked against brute-force Python over the same rows."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from logmill.plans import staff_queries


def _half_up(x: float, scale: int) -> float:
    return float(Decimal(x).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP))


def test_dept_salary_means_brute_force(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    staff = spark.read.parquet(f"{folder}/staff.parquet").select("deptno", "salary").collect()
    groups = defaultdict(list)
    for r in staff:
        groups[r.deptno].append(r.salary)
    got = {r.deptno: r for r in staff_queries.dept_salary_means(spark, folder).collect()}
    assert set(got) == set(groups)
    for dept, values in groups.items():
        vals = [v for v in values if v is not None]
        row = got[dept]
        if not vals:
            assert row.avg_salary is None and row.self_avg is None and row.double_avg is None
            continue
        mean = row.avg_salary
        assert abs(mean - sum(vals) / len(vals)) < 1e-6 * max(1.0, abs(mean))
        assert abs(row.self_avg - mean) < 1e-9 * max(1.0, abs(mean))
        assert row.double_avg == _half_up(mean, 2)
        assert row.num_avg == _half_up(mean, 4)


def test_sort_within_partitions_orders_each_partition(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    out = staff_queries.sort_within_partitions(spark, folder)
    rows = out.withColumn("_p", F.spark_partition_id()).collect()
    by_part = defaultdict(list)
    for r in rows:
        by_part[r._p].append(r)

    def key(r):
        return (r.salary is None, -(r.salary or 0), r.age is None, r.age or 0, r.empno)

    for part in by_part.values():
        assert [key(r) for r in part] == sorted(key(r) for r in part)
    staff = spark.read.parquet(f"{folder}/staff.parquet")
    assert sorted(r.empno for r in rows) == sorted(r.empno for r in staff.select("empno").collect())
