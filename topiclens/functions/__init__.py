"""Column expressions shared by the readers and operators (all JVM-side)."""

from topiclens.functions.formatting import four_decimals, percent
from topiclens.functions.stand_in import stand_in_topic
from topiclens.functions.stats import pearson
from topiclens.functions.text import (
    ARTICLE_LINE_PATTERN,
    is_id_number,
    parse_short_date,
    tab_fields,
)

__all__ = [
    "ARTICLE_LINE_PATTERN",
    "four_decimals",
    "is_id_number",
    "parse_short_date",
    "pearson",
    "percent",
    "stand_in_topic",
    "tab_fields",
]
