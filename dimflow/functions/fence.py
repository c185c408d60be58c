"""Keep computed columns from being recomputed inside later filters.

When a filter sits above a projection, the optimizer substitutes the
projection's expressions into the filter and evaluates them again below it.
For parsers whose columns build on one another this multiplies the work.
Passing the columns through a one-element ``inline`` generator stops that
substitution: the filter then reads the computed values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """The same rows and columns, computed once before any later filter."""
    cols = df.columns
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in cols]))))
