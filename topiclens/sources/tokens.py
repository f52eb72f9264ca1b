"""Token lines: text_id, seq, word, lemma, pos, plus the shard they came from.

A token line is valid when word, lemma and pos are all present.  Values are
kept byte for byte: an empty lemma and the tag string ``null`` (HTML markup)
are valid values that the cleaning filters remove later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.functions.shards import in_country_shard, shard_month, shard_year
from topiclens.functions.text import tab_fields
from topiclens.sources.lines import shard_name

TOKEN_COLUMNS = ["text_id", "seq", "word", "lemma", "pos"]


def _is_valid(tokens: DataFrame) -> Column:
    """word, lemma and pos present (ids are never NULL in a token table; the file
    reader maps an unreadable line to missing fields, so the same test holds)."""
    return F.col("word").isNotNull() & F.col("lemma").isNotNull() & F.col("pos").isNotNull()


def valid_tokens(tokens: DataFrame, keep_shard: bool = False) -> DataFrame:
    """Well-formed token rows, repeats kept; ``shard`` only when asked for."""
    columns = TOKEN_COLUMNS + (["shard"] if keep_shard else [])
    return tokens.where(_is_valid(tokens)).select(*columns)


def malformed_tokens(tokens: DataFrame) -> DataFrame:
    """Token rows with a missing field, tagged with their shard and reason.

    Rows read from files bring the raw line along; for a token table it is
    put together from the fields that are there.
    """
    line = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in TOKEN_COLUMNS])
    if "line" in tokens.columns:
        line = F.coalesce("line", line)
    return (
        tokens.where(~_is_valid(tokens))
        .select(F.lit("wlp_tokens").alias("input"), "shard", F.lit(None).cast("bigint").alias("line_no"),
                F.lit("missing_field").alias("reason"), line.alias("line"))
    )


def read_token_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read tab-separated token files (five fields, no quoting) into token rows.

    Short lines leave the missing fields NULL, so they fail validation;
    fields after the fifth are ignored; a line whose id or position is not
    a number keeps no word, lemma or tag, so it fails validation too.  Lines
    that fail are kept as they are in ``line``, which is NULL for the others.
    """
    fields = tab_fields("value")
    text_id = F.get(fields, 0).try_cast("bigint")
    seq = F.get(fields, 1).try_cast("bigint")
    readable = text_id.isNotNull() & seq.isNotNull()
    return spark.read.text(paths).select(
        text_id.alias("text_id"),
        seq.alias("seq"),
        F.when(readable, F.get(fields, 2)).alias("word"),
        F.when(readable, F.get(fields, 3)).alias("lemma"),
        F.when(readable, F.get(fields, 4)).alias("pos"),
        shard_name().alias("shard"),
        F.when(~readable | (F.size(fields) < len(TOKEN_COLUMNS)), F.col("value")).alias("line"),
    )


def scan_corpus_shards(tokens: DataFrame, year: str | None = None, month: str | None = None,
                       country: str | None = "us") -> DataFrame:
    """Token rows whose shard name matches the given collection year, month and country.

    ``year`` and ``month`` are two-digit strings; None matches any.  The
    match uses the file name only, so an article filed late is found under
    its collection month.  On a folder of files the same selection is a
    path glob (``shard_glob``), which prunes files before reading.
    """
    condition = F.col("shard").isNotNull()
    if year is not None:
        condition &= shard_year("shard") == F.lit(2000 + int(year))
    if month is not None:
        condition &= shard_month("shard") == F.lit(int(month))
    if country is not None:
        condition &= in_country_shard("shard", country)
    return tokens.where(condition)


def shard_glob(root: str, kind: str = "wlp", year: str | None = None, month: str | None = None,
               country: str | None = None) -> str:
    """The glob for one kind of corpus file by year, month and country.

    It finds a single file per month and country (``wlp/10-01-us.txt``) and a
    folder of part files (``wlp/10-01-us/part-00000.txt``).
    """
    return f"{root.rstrip('/')}/{kind}/{year or '??'}-{month or '??'}-{country or '*'}" + "{.txt,/*}"
