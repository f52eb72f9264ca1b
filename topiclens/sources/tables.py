"""Declared schemas of the corpus tables and a reader for a folder of them.

A corpus folder holds one Parquet table per input: token lines, raw article
lines, metadata lines, the stop list and the country score sheet.  Reading
with a declared schema skips schema inference and lets the scan prune
columns the query does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_SCHEMAS = {
    "wlp_tokens": "text_id bigint, seq bigint, word string, lemma string, pos string, shard string",
    "text_lines": "shard string, line_no bigint, line string",
    "source_lines": "shard string, line_no bigint, line string",
    "stop_lemmas": "file string, line_no bigint, lemma string",
    "press_lines": "line_no bigint, line string",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one corpus table from ``root`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))
