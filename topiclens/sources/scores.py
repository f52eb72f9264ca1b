"""The country score sheet: ``country,freedom`` CSV with quoted decimal commas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCORE_TYPE = "decimal(5,2)"


def _score(text):
    return F.regexp_replace(F.trim(text), ",", ".").try_cast(SCORE_TYPE)


def read_country_scores(press_lines: DataFrame) -> DataFrame:
    """Data lines of the sheet (the lowest line_no is the header) as line_no, country, freedom."""
    first = press_lines.select(F.min("line_no")).scalar()
    parsed = press_lines.where(F.col("line_no") > first).select(
        "line_no", F.from_csv("line", "country string, freedom string").alias("r"))
    return parsed.select("line_no", F.col("r.country").alias("country"),
                         _score(F.col("r.freedom")).alias("freedom"))


def read_country_score_file(spark: SparkSession, path: str) -> DataFrame:
    """The same sheet read from a CSV file with a header line."""
    raw = spark.read.csv(path, header=True, schema="country string, freedom string")
    return raw.select("country", _score(F.col("freedom")).alias("freedom"))


def latest_scores(scores: DataFrame) -> DataFrame:
    """One score per country: the non-NULL value with the largest line_no."""
    present = scores.where(F.col("freedom").isNotNull())
    return present.groupBy("country").agg(F.max_by("freedom", "line_no").alias("freedom"))


