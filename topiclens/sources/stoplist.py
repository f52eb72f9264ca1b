"""The stop list: one exact lemma per line, blank and repeated entries kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_stop_list(stop_lemmas: DataFrame) -> DataFrame:
    """Stop-list entries from the stop-list table, unchanged (blank = empty string)."""
    return stop_lemmas.select(F.coalesce(F.col("lemma"), F.lit("")).alias("lemma"))


def read_stop_list_files(spark: SparkSession, path: str) -> DataFrame:
    """Stop-list entries from a file or a folder of part files, one per line."""
    return spark.read.text(path).select(F.col("value").alias("lemma"))
