"""Functions registered for SQL: department labels, exact half-up rounding and a mergeable mean.

* The label mapping is a SQL function (``CREATE TEMPORARY FUNCTION ... RETURN CASE``), so it runs in
  the JVM like any built-in expression.
* Exact half-up rounding needs the exact binary value of a double, which no built-in exposes, so it is
  an Arrow-batched pandas UDF applied to aggregated (small) results.
* The mean is ``sum / count`` over a mergeable (sum, count) buffer; a grouped-aggregate pandas UDF of
  the same meaning is registered for SQL callers.
"""

from __future__ import annotations

from decimal import Context, Decimal, ROUND_HALF_UP

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Labels of department codes 1-4 and of every other code, as printed in the staff reports.
DEPT_LEVELS = {1: "第一战力", 2: "第二战力", 3: "打酱油", 4: "宠物"}
DEPT_LEVEL_OTHER = "菜鸡"

LEVEL_FUNCTION = "dept_level"
ROUND_FUNCTION = "round_half_up_exact"
MEAN_FUNCTION = "self_avg"


def level_of(code: Column, mapping: dict[int, str] = DEPT_LEVELS, default: str = DEPT_LEVEL_OTHER) -> Column:
    """Label of an integer code: ``mapping[code]``, ``default`` for other codes, NULL for NULL."""
    expr = F.when(code.isNull(), F.lit(None).cast("string"))
    for k, v in mapping.items():
        expr = expr.when(code == F.lit(k), F.lit(v))
    return expr.otherwise(F.lit(default))


def _sql_quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def register_level_function(spark: SparkSession, name: str = LEVEL_FUNCTION,
                            mapping: dict[int, str] = DEPT_LEVELS, default: str = DEPT_LEVEL_OTHER) -> str:
    """Register ``name(code INT) -> STRING`` as a SQL function with the same mapping as :func:`level_of`."""
    cases = " ".join(f"WHEN {int(k)} THEN {_sql_quote(v)}" for k, v in mapping.items())
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(code INT) RETURNS STRING "
        f"RETURN CASE WHEN code IS NULL THEN NULL ELSE CASE code {cases} ELSE {_sql_quote(default)} END END"
    )
    return name


def label_codes(df: DataFrame, col: str, out: str = "level") -> DataFrame:
    """Add ``out``, the label of the integer column ``col``."""
    return df.withColumn(out, level_of(F.col(col)))


def round_half_up_value(x: float | None, scale: int) -> float | None:
    """Round the exact binary value of ``x`` half up (away from zero) to ``scale`` decimals."""
    if x is None or x != x:
        return None
    if x in (float("inf"), float("-inf")):
        return x
    return float(Decimal(x).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP, context=Context(prec=310 + max(scale, 0))))


def _make_round_udf():
    # Built inside a function so the UDF is shipped by value and executors need not import this package.
    def rounder(x: pd.Series, scale: pd.Series) -> pd.Series:
        from decimal import ROUND_HALF_UP as HALF_UP
        from decimal import Context
        from decimal import Decimal as D

        def one(v, s):
            if v is None or v != v:
                return None
            if v in (float("inf"), float("-inf")):
                return v
            # A double has at most 309 digits before the point.
            return float(D(v).quantize(D(1).scaleb(-int(s)), rounding=HALF_UP, context=Context(prec=310 + max(int(s), 0))))

        return pd.Series([one(v, s) for v, s in zip(x, scale)], dtype="float64")

    return F.pandas_udf(rounder, T.DoubleType())


_round_half_up_udf = _make_round_udf()


def round_half_up(col: Column, scale: int = 2, exact: bool = True) -> Column:
    """Half-up rounding to ``scale`` decimals: from the exact binary value, or Spark's ``round``.

    ``exact=True`` gives 2.675 -> 2.67 and 0.125 -> 0.13; the built-in gives 2.68 for the first.
    """
    if not exact:
        return F.round(col, scale)
    return _round_half_up_udf(col.cast("double"), F.lit(scale))


def register_round_function(spark: SparkSession, name: str = ROUND_FUNCTION) -> str:
    """Register ``name(x DOUBLE, scale INT) -> DOUBLE`` (exact half-up rounding) for SQL."""
    spark.udf.register(name, _round_half_up_udf)
    return name


def mergeable_mean(col: str | Column) -> Column:
    """Mean over a (sum, count) buffer of the non-NULL values; NULL when there are none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(F.sum(c), F.count(c).cast("double"))


def _make_mean_udaf():
    # Built inside a function so the UDF is shipped by value and executors need not import this package.
    def mean(v: pd.Series) -> float:
        v = v.dropna()
        return float(v.sum() / len(v)) if len(v) else None

    return F.pandas_udf(mean, T.DoubleType())


_mean_udaf = _make_mean_udaf()


def register_mean_function(spark: SparkSession, name: str = MEAN_FUNCTION) -> str:
    """Register ``name(x DOUBLE) -> DOUBLE`` as an aggregate for SQL, with :func:`mergeable_mean`'s meaning.

    Each group goes to one Python call whole, so it suits small groups only; large ones take
    :func:`mergeable_mean`.
    """
    spark.udf.register(name, _mean_udaf)
    return name
