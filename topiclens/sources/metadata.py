"""Article metadata lines: text_id, n_words, yy-MM-dd date, country, website, url, title.

Metadata files repeat a three-line header (column names, a dashed line, a
blank line) at the top of every file.  Two header rules exist: dropping
the first n lines of each file by position, and dropping every line equal
to one of the first n lines of the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.functions.text import is_id_number, parse_short_date, tab_fields
from topiclens.sources.lines import read_lines

METADATA_COLUMNS = ["text_id", "n_words", "pub_date", "country", "website", "url", "title"]


def skip_preamble(lines: DataFrame, n: int = 3) -> DataFrame:
    """Drop the first ``n`` lines of every file by position, whatever they hold."""
    return lines.where(F.col("line_no") > F.lit(n)).select("shard", "line_no", "line")


def header_lines(lines: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` lines of the input in (shard, line_no) order: a top-n, not a sort."""
    return lines.orderBy("shard", "line_no").limit(n).select("line")


def drop_header_lines(lines: DataFrame, n: int = 3) -> DataFrame:
    """Drop every line exactly equal to one of the first ``n`` lines, wherever it recurs.

    The header set has at most ``n`` rows, so it is broadcast.
    """
    return lines.join(F.broadcast(header_lines(lines, n)), "line", "left_anti") \
        .select("shard", "line_no", "line")


def checked_lines(lines: DataFrame) -> DataFrame:
    """Each line with its tab fields ``f``, parsed ``pub_date`` and first failing ``reason`` (NULL if valid)."""
    fields = tab_fields("line")
    return (
        lines.select("shard", "line_no", "line", fields.alias("f"))
        .withColumn("pub_date", parse_short_date(F.get("f", 2)))
        .withColumn(
            "reason",
            F.when(F.size("f") < 7, F.lit("short_line"))
            .when(~is_id_number(F.get("f", 0)) | ~is_id_number(F.get("f", 1)), F.lit("bad_number"))
            .when(F.col("pub_date").isNull(), F.lit("bad_date")),
        )
    )


def parse_sources(lines: DataFrame, header_rows: int = 3, keep_position: bool = False) -> DataFrame:
    """Valid metadata rows after dropping header lines; repeats all give rows.

    With ``keep_position`` the (shard, line_no) of each row is kept, which
    the keyed metadata table needs to let later lines win.
    """
    checked = checked_lines(drop_header_lines(lines, header_rows)).where(F.col("reason").isNull())
    columns = [
        F.get("f", 0).cast("bigint").alias("text_id"),
        F.get("f", 1).cast("bigint").alias("n_words"),
        F.col("pub_date"),
        F.get("f", 3).alias("country"),
        F.get("f", 4).alias("website"),
        F.get("f", 5).alias("url"),
        F.get("f", 6).alias("title"),
    ]
    if keep_position:
        columns = ["shard", "line_no", *columns]
    return checked.select(*columns)


def malformed_sources(lines: DataFrame, header_rows: int = 3) -> DataFrame:
    """Metadata lines that are not headers and fail a check, with their first failing reason."""
    return (
        checked_lines(drop_header_lines(lines, header_rows)).where(F.col("reason").isNotNull())
        .select(F.lit("source_lines").alias("input"), "shard", "line_no", "reason", "line")
    )


def latest_per_article(rows: DataFrame) -> DataFrame:
    """One row per text_id: the row of the last line in (shard, line_no) order.

    ``max_by`` is a plain aggregate, so each task combines its rows before
    the shuffle by text_id; equal positions are exact copies.
    """
    payload = F.struct(*[c for c in ["shard", "line_no", *METADATA_COLUMNS[1:]]])
    return (
        rows.groupBy("text_id")
        .agg(F.max_by(payload, F.struct("shard", "line_no")).alias("m"))
        .select("text_id", "m.shard", "m.line_no", *[f"m.{c}" for c in METADATA_COLUMNS[1:]])
    )


def article_metadata(lines: DataFrame, header_rows: int = 3, keep_position: bool = False) -> DataFrame:
    """The keyed metadata table: one row per article id, later lines replacing earlier ones."""
    latest = latest_per_article(parse_sources(lines, header_rows, keep_position=True))
    columns = (["shard", "line_no"] if keep_position else []) + METADATA_COLUMNS
    return latest.select(*columns)


def read_metadata_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Metadata text files as (shard, line_no, line), ready for the parsers above."""
    return read_lines(spark, paths)
