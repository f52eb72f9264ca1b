"""Aggregate statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(a: Column | str, b: Column | str) -> Column:
    """Sample Pearson correlation, NULL for a constant series or under two rows.

    ``corr`` fails on a constant series under ANSI mode; dividing the sample
    covariance by the product of sample deviations with ``try_divide`` gives
    NULL there instead.  The result is clamped to [-1, 1] against rounding.
    """
    x = F.col(a) if isinstance(a, str) else a
    y = F.col(b) if isinstance(b, str) else b
    r = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def log_likelihood_ratio(a: Column, b: Column, c: Column, d: Column) -> Column:
    """How unevenly an item is spread over two sets: ``a`` of ``c`` things in one, ``b`` of ``d`` in the other.

    0 for equal shares, growing with the evidence against them.  ``a`` must
    be above 0, ``b`` may be 0.
    """
    a, b, c, d = (x.cast("double") for x in (a, b, c, d))
    rate = (a + b) / (c + d)
    return 2 * (a * F.log(a / (c * rate)) + F.when(b == 0, 0.0).otherwise(b * F.log(b / (d * rate))))
