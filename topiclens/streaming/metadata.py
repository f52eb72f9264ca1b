"""Streaming upserts of article metadata into a table keyed by text_id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from topiclens.plans.models import path_exists
from topiclens.sources import metadata as metadata_source
from topiclens.streaming.common import file_stream, write_batch
from topiclens.streaming.keyed import article_bucket, merge_batch, read_keyed

METADATA_SCHEMA = ("text_id bigint, shard string, line_no bigint, n_words bigint, pub_date date, "
                   "country string, website string, url string, title string")
POSITION_AND_VALUES = ["shard", "line_no", "n_words", "pub_date", "country", "website", "url", "title"]


def header_set(spark: SparkSession, landing: str, table: str, header_rows: int = 3) -> DataFrame:
    """The first ``header_rows`` lines of the stream, fixed once lines have arrived and kept with the table.

    Stored beside the table so every restart filters the same header set.
    It is empty, and not stored, while the landing folder holds no lines.
    """
    path = f"{table.rstrip('/')}/_header"
    if not path_exists(spark, path):
        first = spark.read.schema("shard string, line_no bigint, line string").parquet(landing)
        if first.isEmpty():
            return spark.createDataFrame([], "line string")
        metadata_source.header_lines(first, header_rows).write.parquet(path)
    return spark.read.schema("line string").parquet(path)


def arriving_lines(spark: SparkSession, landing: str, table: str, header_rows: int = 3) -> DataFrame:
    """The lines of the stream without headers, split into fields and checked."""
    headers = F.broadcast(header_set(spark, landing, table, header_rows))
    return metadata_source.checked_lines(file_stream(spark, landing, "source_lines").join(headers, "line", "left_anti"))


def set_lines_aside(checked: DataFrame, quarantine_table: str, checkpoint: str) -> DataStreamWriter:
    """Writes malformed lines to the quarantine table."""
    malformed = checked.where(F.col("reason").isNotNull()).select(
        F.lit("source_lines").alias("input"), "shard", "line_no", "reason", "line")
    return (malformed.writeStream.outputMode("append")
            .foreachBatch(lambda batch, batch_id: write_batch(batch, quarantine_table, batch_id))
            .option("checkpointLocation", checkpoint))


def start_article_metadata(spark: SparkSession, landing: str, table: str, quarantine_table: str,
                           checkpoint: str, header_rows: int = 3,
                           available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Upsert arriving metadata lines; a later line (shard, line_no order) replaces an earlier one.

    The latest line per text_id is streaming state (``max_by`` over the line
    position); each batch puts the ids it changed into the keyed table.  Malformed lines go to
    a quarantine table through a second query on the same files.
    """
    checked = arriving_lines(spark, landing, table, header_rows)
    valid = checked.where(F.col("reason").isNull()).select(
        F.get("f", 0).cast("bigint").alias("text_id"), "shard", "line_no",
        F.get("f", 1).cast("bigint").alias("n_words"), "pub_date",
        F.get("f", 3).alias("country"), F.get("f", 4).alias("website"),
        F.get("f", 5).alias("url"), F.get("f", 6).alias("title"))
    latest = valid.groupBy("text_id").agg(
        F.max_by(F.struct(*POSITION_AND_VALUES), F.struct("shard", "line_no")).alias("m")) \
        .select("text_id", *[f"m.{c}" for c in POSITION_AND_VALUES])
    upserts = (latest.writeStream.outputMode("update")
               .foreachBatch(lambda batch, batch_id: merge_batch(
                   batch, table, batch_id, ["text_id"], article_bucket(), METADATA_SCHEMA))
               .option("checkpointLocation", f"{checkpoint}/upserts"))
    rejects = set_lines_aside(checked, quarantine_table, f"{checkpoint}/quarantine")
    if available_now:
        upserts, rejects = upserts.trigger(availableNow=True), rejects.trigger(availableNow=True)
    return upserts.start(), rejects.start()


def read_article_metadata(spark: SparkSession, table: str) -> DataFrame:
    """The keyed metadata table, one row per article id."""
    return read_keyed(spark, table, METADATA_SCHEMA).select(*metadata_source.METADATA_COLUMNS)
