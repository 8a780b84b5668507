"""Column expressions for splitting, trimming and validating text the way the log jobs need.

All helpers return JVM-side ``Column`` expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters from U+0000 to U+0020, the set a classic JVM String.trim() strips from both ends.
CONTROL_OR_SPACE = "".join(chr(i) for i in range(0x21))

# A whole, optionally signed decimal integer (ASCII digits only).
SIGNED_INT_PATTERN = r"^[+-]?[0-9]+\z"
# A whole decimal integer with an optional minus sign only.
MINUS_INT_PATTERN = r"^-?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep(c, sep: str) -> Column:
    """Split on a literal separator keeping every empty token, trailing ones included."""
    return F.split(_col(c), re.escape(sep), -1)


def split_drop_trailing(c, sep: str) -> Column:
    """Split on a literal separator and drop trailing empty tokens.

    A value made only of separators gives an empty array, an empty value gives one empty token, and
    leading or doubled separators give empty tokens, as ``String.split`` does on the JVM.
    """
    c = _col(c)
    sep_re = re.escape(sep)
    if len(sep) == 1:
        stripped = F.rtrim(c, F.lit(sep))
    else:
        stripped = F.regexp_replace(c, f"(?:{sep_re})+\\z", "")
    return (
        F.when(c.isNull(), F.lit(None).cast("array<string>"))
        .when((c != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, sep_re, -1))
    )


def jvm_trim(c) -> Column:
    """Strip characters up to U+0020 at both ends (spaces, tabs and control characters)."""
    return F.trim(_col(c), F.lit(CONTROL_OR_SPACE))


def is_blank(c) -> Column:
    """True when the value is empty after stripping characters up to U+0020."""
    return jvm_trim(c) == F.lit("")


def parse_long(c, pattern: str = SIGNED_INT_PATTERN) -> Column:
    """The value as a 64-bit integer when it wholly matches ``pattern`` and fits, else NULL.

    The pattern guard matters because a plain cast also accepts padded text such as `` 12``.
    """
    c = _col(c)
    return F.when(c.rlike(pattern), c.try_cast("bigint"))


def token(arr: Column, index: int) -> Column:
    """Element ``index`` (zero-based) of an array, NULL when the array is shorter."""
    return F.get(arr, index)


def double_text(c) -> Column:
    """A double as the shortest plain decimal text that reads back as the same value (``1000.0``).

    Spark writes magnitudes of 10^7 and above, or below 10^-3, in scientific form (``1.0E7``); for those
    the same digits are written out, with zeros in place of the exponent.
    """
    s = _col(c).cast("string")
    part = lambda i: F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)\z", i)
    digits = F.concat(part(2), F.regexp_replace(part(3), r"0+\z", ""))
    power = part(4).try_cast("int")
    whole = F.rpad(digits, power + 1, F.lit("0"))
    rest = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(whole, F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(power.isNull(), s).otherwise(F.concat(part(1), F.when(power < 0, small).otherwise(large)))
