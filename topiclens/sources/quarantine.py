"""Malformed input rows, kept with their file and reason instead of failing the job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclens.sources.articles import malformed_articles
from topiclens.sources.metadata import malformed_sources
from topiclens.sources.tokens import malformed_tokens

QUARANTINE_COLUMNS = ["input", "shard", "line_no", "reason", "line"]


def malformed_rows(tokens: DataFrame | None = None, source_lines: DataFrame | None = None,
                   text_lines: DataFrame | None = None) -> DataFrame:
    """All malformed rows of the given inputs in one table."""
    parts = []
    if tokens is not None:
        parts.append(malformed_tokens(tokens))
    if source_lines is not None:
        parts.append(malformed_sources(source_lines))
    if text_lines is not None:
        parts.append(malformed_articles(text_lines))
    result = parts[0].select(*QUARANTINE_COLUMNS)
    for part in parts[1:]:
        result = result.unionByName(part.select(*QUARANTINE_COLUMNS))
    return result


def quarantine_report(malformed: DataFrame) -> DataFrame:
    """Malformed rows counted per input, shard and reason."""
    return malformed.groupBy("input", "shard", "reason").agg(F.count("*").alias("rows"))


def write_quarantine(malformed: DataFrame, path: str) -> None:
    """Store the malformed rows themselves, overwriting the quarantine table."""
    malformed.write.mode("overwrite").parquet(path)


class MalformedInputError(ValueError):
    """Raised when malformed rows are found and the caller asked to fail on them."""


def check_malformed(malformed: DataFrame, on_malformed: str = "quarantine") -> None:
    """``quarantine`` (default) sets malformed rows aside; ``fail`` raises if there are any."""
    if on_malformed == "fail":
        first = malformed.limit(1).collect()
        if first:
            row = first[0]
            raise MalformedInputError(f"malformed {row['input']} row in {row['shard']}: {row['reason']}")
    elif on_malformed != "quarantine":
        raise ValueError(f"on_malformed must be 'quarantine' or 'fail', not {on_malformed!r}")
