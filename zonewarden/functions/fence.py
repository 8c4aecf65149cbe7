"""Keep derived columns from being re-inlined into pushed-down filters.

Catalyst pushes a filter below the projections that define the columns it
tests, replacing each column by its full defining expression.  For the long
parsing expressions used here, that copy has no shared sub-expressions and can
exceed the JVM's 64 KB method limit, which disables code generation for the
whole stage.  Passing the columns through a one-row ``inline`` generator stops
the push at that point, so each expression is computed once, in a projection.
The generator is code-generated and adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame, cols: list[str]) -> DataFrame:
    """Return ``df`` with ``cols`` re-emitted through a one-row generator."""
    keep = [c for c in df.columns if c not in cols]
    return df.select(*keep, F.inline(F.array(F.struct(*cols)))).select(*df.columns)
