"""Shared pieces of the streaming jobs: sources, idempotent batch sinks, readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from topiclens.sources.tables import TABLE_SCHEMAS


def file_stream(spark: SparkSession, landing: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of ``landing`` as a stream with the table's declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``table/batch_id=N``, replacing any earlier attempt."""
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All batches of a batch-keyed table, with their ``batch_id``."""
    return spark.read.schema(f"{schema}, batch_id bigint").option("basePath", table).parquet(
        f"{table.rstrip('/')}/batch_id=*")


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query
