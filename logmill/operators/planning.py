"""Plan-shaping helpers: size-checked broadcasting and an optimizer fence for parsed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may hold and still be shipped whole to every executor.  The range-block rows are about 40
# bytes, so the bound keeps a broadcast near 40 MB; anything larger is joined by shuffle and left to
# adaptive execution (which splits skewed join keys).
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it; larger sides keep the shuffle join.

    Meant for sides whose size Spark cannot estimate, such as a database table: the count is one cheap
    job (or one database query), and beyond the bound the planner keeps a sort-merge join, which
    adaptive execution may still turn into a broadcast at run time.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def materialize_row(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged, with its columns produced by a one-row generator.

    Catalyst pushes a filter through projections by substituting every alias with its expression.  For
    a filter on a column derived from many parsed fields of a text line, that substitution rebuilds the
    whole parse inside the filter (once per reference), which bloats generated code and repeats regex
    work.  A filter on a generator's output cannot be pushed below the generator, so routing the parsed
    columns through ``inline(array(struct(...)))`` makes downstream filters test the parsed values
    computed once per row.
    """
    packed = F.array(F.struct(*[F.col(c) for c in df.columns]))
    return df.select(F.inline(packed))
