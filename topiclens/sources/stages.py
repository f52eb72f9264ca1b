"""Stage tables: the Parquet hand-over between the jobs of the chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a stage table; ``partition_by`` folders allow partition pruning on read."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def rewrite_stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a stage and return it read back, so later steps start from storage."""
    write_stage(df, path, partition_by)
    return read_stage(df.sparkSession, path)
