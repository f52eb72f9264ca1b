"""Parsing of the corpus's line formats with built-in string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An article line: "@@", an id of 1 to 12 digits, a space, then the text.
# The text keeps its leading space, as the corpus files deliver it.
ARTICLE_LINE_PATTERN = r"(?s)^@@([0-9]{1,12})( .*)$"

# Ids and counts in metadata lines: 1 to 12 ASCII digits.
ID_NUMBER_PATTERN = r"^[0-9]{1,12}\z"

# Publication dates in metadata lines: yy-MM-dd, two digits each.
SHORT_DATE_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{2}\z"


def tab_fields(line: Column | str) -> Column:
    """Split a line at every tab, keeping empty fields (no quoting rules)."""
    return F.split(F.col(line) if isinstance(line, str) else line, "\t", -1)


def is_id_number(value: Column) -> Column:
    """True when the string is 1 to 12 ASCII digits (fits a bigint)."""
    return F.coalesce(value.rlike(ID_NUMBER_PATTERN), F.lit(False))


def parse_short_date(value: Column) -> Column:
    """Parse ``yy-MM-dd`` as a date in year 2000+yy; NULL unless exact and real."""
    return F.when(
        value.rlike(SHORT_DATE_PATTERN),
        F.try_to_date(F.concat(F.lit("20"), value), "yyyy-MM-dd"),
    )
