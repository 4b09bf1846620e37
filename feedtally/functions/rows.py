"""Row generator expressions. Each must be a top-level column of a `select` or `withColumn`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so it is evaluated exactly once per row.

    Catalyst's predicate pushdown inlines a projected expression at every reference in the
    filter, even inside lambdas. Generator output is never inlined.
    """
    return F.explode(F.array(expr))


def symmetric_pairs(left_col: str, right_col: str) -> Column:
    """Emit two rows per input row: the original column pair and the swapped pair."""
    swapped = F.struct(
        F.col(right_col).alias(left_col), F.col(left_col).alias(right_col)
    )
    return F.inline(F.array(F.struct(left_col, right_col), swapped))
