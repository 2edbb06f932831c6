"""Depth ratio expressions with explicit zero handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEG_INF = float("-inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_ratio(tumor_depth, normal_depth) -> Column:
    """log2(tumor / normal); -Infinity when tumor is 0, NULL when normal is 0."""
    t, n = _col(tumor_depth), _col(normal_depth)
    return (
        F.when(n == 0, F.lit(None).cast("double"))
        .when(t == 0, F.lit(NEG_INF))
        .otherwise(F.log2(F.try_divide(t.cast("double"), n.cast("double"))))
    )


def integer_log_ratio(tumor_depth, normal_depth) -> Column:
    """log2 of the whole-number quotient floor(tumor / normal).

    This is the legacy ratio, kept for comparison with outputs
    made by it: 3/2 gives 0.0 and 1/2 gives -Infinity.
    """
    t, n = _col(tumor_depth), _col(normal_depth)
    q = F.floor(F.try_divide(t.cast("double"), n.cast("double")))
    return (
        F.when(n == 0, F.lit(None).cast("double"))
        .when(q == 0, F.lit(NEG_INF))
        .otherwise(F.log2(q.cast("double")))
    )
