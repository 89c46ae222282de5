"""Ratios that are NULL, not an error, when undefined."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def f1_from_pr(precision: Column | str, recall: Column | str) -> Column:
    """Harmonic mean of precision and recall.

    NULL when either is NULL; 0 when both are 0.
    """
    p, r = _col(precision), _col(recall)
    return (F.when(p.isNull() | r.isNull(), F.lit(None).cast("double"))
            .when((p + r) == 0, F.lit(0.0))
            .otherwise(2.0 * p * r / (p + r)))
