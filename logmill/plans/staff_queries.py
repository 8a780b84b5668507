"""Named relational queries over the ``staff`` and ``dept`` tables of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions import sqlfuncs
from logmill.functions.text import double_text
from logmill.operators import ordering, ranking, relational
from logmill.plans.tables import table
from logmill.sources.files import sql_query

STAFF_COLUMNS = ["empno", "name", "age", "salary", "deptno"]


def _staff(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "staff").select(*STAFF_COLUMNS)


def _dept(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "dept").select("deptno", "deptname")


def _pay_order() -> list:
    """Salary descending, then age ascending, then employee id; NULLs last."""
    return [F.col("salary").desc_nulls_last(), F.col("age").asc_nulls_last(), F.col("empno").asc()]


def project_staff(spark: SparkSession, folder: str) -> DataFrame:
    """``empno, name, age_plus_10, salary``."""
    s = _staff(spark, folder)
    return relational.project(s, "empno", "name", (F.col("age") + 10).alias("age_plus_10"), "salary")


def filter_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Staff with salary above 4000 in department 2."""
    return relational.filter_rows(_staff(spark, folder), F.col("salary") > 4000, F.col("deptno") == 2)


def filter_blank(spark: SparkSession, folder: str) -> DataFrame:
    """Staff whose name is not NULL, not empty and not the word ``null``."""
    return relational.filter_blank(_staff(spark, folder), "name", ("", "null"))


def filter_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Staff whose name starts with ``M``."""
    return relational.filter_prefix(_staff(spark, folder), "name", "M")


def band_values(spark: SparkSession, folder: str) -> DataFrame:
    """``empno, name, salary, level`` with the salary band of each staff member."""
    return relational.band_values(_staff(spark, folder), "salary").select("empno", "name", "salary", "level")


def join_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Staff with their department name; unmatched rows of either side dropped."""
    return relational.join_on(_staff(spark, folder), _dept(spark, folder), "deptno", "inner").select(*STAFF_COLUMNS, "deptname")


def join_left(spark: SparkSession, folder: str) -> DataFrame:
    """Every staff row with its department name when one exists."""
    return relational.join_on(_staff(spark, folder), _dept(spark, folder), "deptno", "left").select(*STAFF_COLUMNS, "deptname")


def join_right(spark: SparkSession, folder: str) -> DataFrame:
    """Every department with its staff, departments without staff included."""
    return relational.join_on(_staff(spark, folder), _dept(spark, folder), "deptno", "right").select(*STAFF_COLUMNS, "deptname")


def join_full(spark: SparkSession, folder: str) -> DataFrame:
    """Staff and departments side by side, unmatched rows of both kept, one merged deptno."""
    return relational.join_on(_staff(spark, folder), _dept(spark, folder), "deptno", "full").select(*STAFF_COLUMNS, "deptname")


def join_semi(spark: SparkSession, folder: str) -> DataFrame:
    """Departments with at least one staff member."""
    return relational.join_on(_dept(spark, folder), _staff(spark, folder).select("deptno"), "deptno", "left_semi")


def join_self(spark: SparkSession, folder: str) -> DataFrame:
    """Two reads of staff joined on the employee id."""
    return relational.join_self(_staff(spark, folder), "empno", {"name": "name_a"}, {"name": "name_b"})


def group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Staff per department, NULL department as its own group."""
    return relational.group_count(_staff(spark, folder), ["deptno"])


def group_sum_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Salary sum and mean per department with the department's label."""
    out = relational.group_sum_avg(_staff(spark, folder), ["deptno"], "salary", "sum_salary", "avg_salary")
    return sqlfuncs.label_codes(out, "deptno")


def group_having(spark: SparkSession, folder: str, bound: float = 2000) -> DataFrame:
    """Departments whose mean salary exceeds ``bound``, written as the SQL clients write it."""
    return sql_query(
        spark,
        "SELECT deptno, avg(salary) AS avg_sal FROM staff GROUP BY deptno HAVING avg(salary) > :bound",
        views={"staff": _staff(spark, folder)},
        args={"bound": float(bound)},
    )


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct taxi position reports."""
    return relational.distinct_rows(table(spark, folder, "taxi_points").select("tid", "lan", "len", "time"))


def collect_joined(spark: SparkSession, folder: str) -> DataFrame:
    """Each department's distinct salaries, ascending, as one comma-separated string."""
    lists = _staff(spark, folder).groupBy("deptno").agg(F.sort_array(F.collect_set("salary")).alias("_s"))
    text = F.concat_ws(",", F.transform(F.col("_s"), double_text))
    return lists.select("deptno", text.alias("salaries"))


def sort_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All staff in one global order (salary desc, age asc, empno) with their 1-based position."""
    out = ordering.sort_with_position(_staff(spark, folder), _pay_order(), "pos")
    return out.select("pos", *STAFF_COLUMNS)


def sort_within_partitions(spark: SparkSession, folder: str, partitions: int = 4) -> DataFrame:
    """Staff sorted by salary inside each of ``partitions`` partitions, with no global order."""
    return relational.sort_within_partitions(_staff(spark, folder), _pay_order(), partitions)


def limit_rows(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` best-paid staff (salary desc, empno) with their rank."""
    order = [F.col("salary").desc_nulls_last(), F.col("empno").asc()]
    top = ordering.limit_rows(_staff(spark, folder), k, order, rank_col="rank")
    return top.select(F.col("rank").cast("int"), *STAFF_COLUMNS)


def staff_top_per_dept(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` best-paid staff of each department, younger first on equal pay."""
    ranked = ranking.top_n_per_group(_staff(spark, folder), ["deptno"], _pay_order(), n, "rnk")
    return ranked.select("empno", "name", "age", "deptno", "salary", F.col("rnk").cast("int"))


def staff_top3_union(spark: SparkSession, folder: str, depts: tuple[int, ...] = (1, 2, 3), k: int = 3) -> DataFrame:
    """The ``k`` best-paid staff of each listed department, stacked into one result.

    One scan serves all departments: the department filter reaches the Parquet reader and a partial
    top-k per department runs before the shuffle, instead of one scan and one sort per department.
    """
    s = _staff(spark, folder).where(F.col("deptno").isin(*depts))
    ranked = ranking.top_n_per_group(s, ["deptno"], _pay_order(), k, "_r")
    return ranked.select("empno", "name", "age", "deptno", "salary")


def label_codes(spark: SparkSession, folder: str) -> DataFrame:
    """``empno, deptno, level`` computed by the registered SQL label function."""
    name = sqlfuncs.register_level_function(spark)
    _staff(spark, folder).createOrReplaceTempView("staff")
    return spark.sql(f"SELECT empno, deptno, {name}(deptno) AS level FROM staff")


def dept_salary_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per department: built-in mean, mergeable mean, and the mean rounded half-up to 2 and 4 decimals.

    The rounding functions and the custom mean are registered for SQL; the DataFrame form uses the
    mergeable (sum, count) mean, which has a partial aggregation stage, and rounds the few aggregated
    rows with the exact half-up function.
    """
    sqlfuncs.register_round_function(spark)
    sqlfuncs.register_mean_function(spark)
    means = _staff(spark, folder).groupBy("deptno").agg(
        F.avg("salary").alias("avg_salary"), sqlfuncs.mergeable_mean("salary").alias("self_avg")
    )
    return means.select(
        "deptno",
        "avg_salary",
        "self_avg",
        sqlfuncs.round_half_up(F.col("avg_salary"), 2).alias("double_avg"),
        sqlfuncs.round_half_up(F.col("avg_salary"), 4).alias("num_avg"),
    )
