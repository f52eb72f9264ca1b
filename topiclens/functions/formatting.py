"""Number formatting for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def four_decimals(weight: Column) -> Column:
    """Round half up to four decimals and print exactly four (0.03125 -> 0.0313).

    Rounding first makes the text independent of the printf rounding mode.
    """
    rounded = F.floor(weight * F.lit(10000) + F.lit(0.5)) / F.lit(10000.0)
    return F.format_string("%.4f", rounded)


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double, NULL when whole is 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
