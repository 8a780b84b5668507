"""Joins, grouping, ordering and labels on the small staff and department tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from logmill.functions import sqlfuncs
from logmill.operators import ordering, relational

# Rows for the cases that joins and rankings must settle: equal pay at different ages, no salary, no
# department, a department without a name (30) and one without staff (40).
STAFF = [
    (11, "Ines", 41, 3000.0, 10), (12, "Omar", 29, 3000.0, 10), (13, "Lu", 35, None, 10),
    (14, "Pia", 52, 1250.5, 20), (15, "Tove", 52, 8000.25, 20), (16, "Raj", 30, 4500.0, 30), (17, "Kim", None, 3000.0, None),
]


def _staff(spark):
    return spark.createDataFrame(STAFF, "empno long, name string, age int, salary double, deptno int")


def _dept(spark):
    return spark.createDataFrame([(10, "north"), (20, "south"), (40, "spare")], "deptno int, deptname string")


def test_joins_keep_the_rows_of_their_side(spark):
    s, d = _staff(spark).select("empno", "deptno"), _dept(spark)
    rows = lambda how: {(r.empno, r.deptno, r.deptname) for r in relational.join_on(s, d, "deptno", how).collect()}
    both = {(11, 10, "north"), (12, 10, "north"), (13, 10, "north"), (14, 20, "south"), (15, 20, "south")}
    only_staff, only_dept = {(16, 30, None), (17, None, None)}, {(None, 40, "spare")}
    assert rows("inner") == both
    assert rows("left") == both | only_staff
    assert rows("right") == both | only_dept
    assert rows("full") == both | only_staff | only_dept
    assert {r.deptno for r in relational.join_on(d, s.select("deptno"), "deptno", "left_semi").collect()} == {10, 20}


def test_salary_sums_and_bands(spark):
    got = {r.deptno: (r.s, r.a) for r in relational.group_sum_avg(_staff(spark), ["deptno"], "salary", "s", "a").collect()}
    assert got == {10: (6000.0, 3000.0), 20: (9250.75, 4625.375), 30: (4500.0, 4500.0), None: (3000.0, 3000.0)}
    banded = relational.band_values(_staff(spark), "salary", labels=("l", "m", "h")).collect()
    assert {r.empno: r.level for r in banded} == {11: "l", 12: "l", 13: "h", 14: "l", 15: "h", 16: "m", 17: "l"}


def test_sums_of_tiny_huge_and_infinite_values(spark):
    df = spark.createDataFrame([(1, 1e-11), (2, 1e29), (3, float("inf")), (4, None)], "k int, x double")
    got = {r.k: r.s for r in relational.group_sum_avg(df, ["k"], "x", "s", "a").collect()}
    assert got == {1: 1e-11, 2: 1e29, 3: float("inf"), 4: None}


def test_sort_with_position_is_global(spark):
    order = [F.col("salary").desc_nulls_last(), F.col("age").asc_nulls_last(), F.col("empno")]
    got = sorted((r.pos, r.name) for r in ordering.sort_with_position(_staff(spark).repartition(3), order).collect())
    assert got == list(enumerate(["Tove", "Raj", "Omar", "Ines", "Kim", "Pia", "Lu"], start=1))


def test_filters_projection_and_limit_by_hand(spark, tmp_path):
    from logmill.plans import staff_queries as q

    rows = [(1, "Mo", 30, 4000.01, 2), (2, " Mo", 31, 4000.0, 2), (3, "", 32, 9000.0, 2), (4, "null", 33, None, 3), (5, None, None, 5000.0, 3), (6, "mia", 20, 5000.0, None)]
    spark.createDataFrame(rows, "empno long, name string, age int, salary double, deptno int").write.parquet(str(tmp_path / "staff.parquet"))
    ids = lambda df: sorted(r.empno for r in df.collect())
    assert ids(q.filter_rows(spark, str(tmp_path))) == [1, 3]
    assert ids(q.filter_blank(spark, str(tmp_path))) == [1, 2, 6]
    assert ids(q.filter_prefix(spark, str(tmp_path))) == [1]
    assert {r.empno: r.age_plus_10 for r in q.project_staff(spark, str(tmp_path)).collect()} == {1: 40, 2: 41, 3: 42, 4: 43, 5: None, 6: 30}
    assert [r.empno for r in q.limit_rows(spark, str(tmp_path), 3).collect()] == [3, 5, 6]
    assert ids(q.join_self(spark, str(tmp_path))) == [1, 2, 3, 4, 5, 6]


def test_labels_in_sql_and_dataframe(spark):
    name = sqlfuncs.register_level_function(spark)
    got = spark.sql(f"SELECT {name}(1), {name}(4), {name}(9), {name}(CAST(NULL AS INT))").collect()[0]
    assert tuple(got) == ("第一战力", "宠物", "菜鸡", None)
    df = spark.createDataFrame([(3,), (None,)], "d int")
    assert [r.level for r in sqlfuncs.label_codes(df, "d").collect()] == ["打酱油", None]


def test_exact_half_up_rounding(spark):
    df = spark.createDataFrame([(2.675,), (1.005,), (0.125,), (None,)], "x double")
    exact = [r[0] for r in df.select(sqlfuncs.round_half_up(F.col("x"), 2)).collect()]
    assert exact == [2.67, 1.0, 0.13, None]
    builtin = [r[0] for r in df.select(sqlfuncs.round_half_up(F.col("x"), 2, exact=False)).collect()]
    assert builtin[:3] == [2.68, 1.01, 0.13]


def test_rounding_of_large_values(spark):
    df = spark.createDataFrame([(1e25,), (-1.7e308,)], "x double")
    assert [r[0] for r in df.select(sqlfuncs.round_half_up(F.col("x"), 4)).collect()] == [1e25, -1.7e308]
    assert sqlfuncs.round_half_up_value(1e25, 4) == 1e25


def test_means_by_three_routes(spark):
    # 55 / 3 has no end in decimals; 1.5 is exact; the last group has no value.
    df = spark.createDataFrame([("a", 10), ("a", 20), ("a", 25), ("b", 1), ("b", 2), ("b", None), ("c", None)], "k string, v int")
    means = df.groupBy("k").agg(sqlfuncs.mergeable_mean("v").alias("m"), F.avg("v").alias("a"))
    assert all(r.m == r.a for r in means.collect())
    assert {r.k: r.r for r in means.select("k", sqlfuncs.round_half_up(F.col("m"), 4).alias("r")).collect()} == {"a": 18.3333, "b": 1.5, "c": None}
    sqlfuncs.register_mean_function(spark)
    df.createOrReplaceTempView("means_input")
    assert {r[0]: r[1] for r in spark.sql("SELECT k, self_avg(CAST(v AS DOUBLE)) FROM means_input GROUP BY k").collect()} == {"a": 55 / 3, "b": 1.5, "c": None}


def test_metrics_join_fills_missing_side(spark):
    pv = spark.createDataFrame([("m1", 3), ("m2", 1)], "minute string, pv long")
    uv = spark.createDataFrame([("m1", 2)], "minute string, uv long")
    got = {r.minute: (r.pv, r.uv) for r in relational.join_metrics(pv, uv, "minute").collect()}
    assert got == {"m1": (3, 2), "m2": (1, -1)}


def test_union_all_keeps_duplicates_by_position(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([("y", 2)], "v string, k int").select("k", "v")
    c = spark.createDataFrame([(1, "x")], "n int, w string")
    got = sorted(tuple(r) for r in relational.union_all([a, b, c]).collect())
    assert got == [(1, "x"), (1, "x"), (2, "y")]


def test_group_having_binds_parameter(spark, data_dir):
    from logmill.plans import staff_queries

    strict = staff_queries.group_having(spark, str(data_dir / "sf0.01"), bound=1e12).count()
    assert strict == 0
