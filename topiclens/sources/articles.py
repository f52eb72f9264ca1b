"""Raw article lines ``@@<id> <text>``: id and text, the text keeping its leading space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.functions.text import ARTICLE_LINE_PATTERN
from topiclens.sources.lines import read_lines


def _well_formed():
    return F.coalesce(F.col("line").rlike(ARTICLE_LINE_PATTERN), F.lit(False))


def parse_articles(lines: DataFrame) -> DataFrame:
    """Well-formed article lines as text_id, text, shard; repeated lines repeat."""
    return lines.where(_well_formed()).select(
        F.regexp_extract("line", ARTICLE_LINE_PATTERN, 1).cast("bigint").alias("text_id"),
        F.regexp_extract("line", ARTICLE_LINE_PATTERN, 2).alias("text"),
        "shard",
    )


def parse_article_line(lines: DataFrame) -> DataFrame:
    """Every article line as text_id, text, shard, line; ``line`` keeps a malformed one and is NULL for the others."""
    return lines.select(
        F.when(_well_formed(), F.regexp_extract("line", ARTICLE_LINE_PATTERN, 1)).cast("bigint").alias("text_id"),
        F.when(_well_formed(), F.regexp_extract("line", ARTICLE_LINE_PATTERN, 2)).alias("text"),
        "shard", F.when(~_well_formed(), F.col("line")).alias("line"))


def malformed_articles(lines: DataFrame) -> DataFrame:
    return lines.where(~_well_formed()).select(
        F.lit("text_lines").alias("input"), "shard", "line_no",
        F.lit("bad_article_line").alias("reason"), "line")


def read_article_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Article text files as (shard, line_no, line), unnumbered; select one country with
    ``tokens.shard_glob`` so other countries' files are never opened."""
    return read_lines(spark, paths, numbered=False)
