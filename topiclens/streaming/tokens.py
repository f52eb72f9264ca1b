"""Streaming token cleaning, running lemma counts and monthly token counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topiclens.functions.shards import shard_month_start
from topiclens.operators import cleaning
from topiclens.operators.profiles import months_between_starts
from topiclens.sources import tokens as token_source
from topiclens.streaming.common import file_stream, read_batches, run, write_batch
from topiclens.streaming.keyed import article_bucket, key_bucket, merge_batch, read_keyed

CLEAN_SCHEMA = "text_id bigint, seq bigint, word string, lemma string, pos string"
FREQUENCY_SCHEMA = "lemma string, count bigint"
MONTHLY_SCHEMA = "country string, year int, month int, text_id bigint, collected timestamp, tokens bigint"
QUARANTINE_SCHEMA = "input string, shard string, line_no bigint, reason string, line string"


def start_clean_tokens(spark: SparkSession, landing: str, stop_list: DataFrame, clean_table: str,
                       quarantine_table: str, checkpoint: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Validate and filter arriving token shards; append survivors and quarantine malformed rows.

    The stop list is static and small, so the filter is a broadcast
    anti join applied inside every micro-batch.
    """
    stream = file_stream(spark, landing, "wlp_tokens", max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(cleaning.filter_tokens(token_source.valid_tokens(batch), stop_list),
                    clean_table, batch_id)
        write_batch(token_source.malformed_tokens(batch), quarantine_table, batch_id)
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_clean_tokens(spark: SparkSession, clean_table: str) -> DataFrame:
    return read_batches(spark, clean_table, CLEAN_SCHEMA).drop("batch_id")


def clean_tokens(spark: SparkSession, landing: str, stop_list: DataFrame, clean_table: str,
                 quarantine_table: str, checkpoint: str) -> DataFrame:
    """Process everything that has arrived, then return the clean-token table."""
    run(start_clean_tokens(spark, landing, stop_list, clean_table, quarantine_table, checkpoint))
    return read_clean_tokens(spark, clean_table)


def start_lemma_frequencies(spark: SparkSession, landing: str, stop_list: DataFrame, counts_table: str,
                            checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running lemma counts kept as streaming state; each batch updates the lemmas it changed."""
    stream = file_stream(spark, landing, "wlp_tokens")
    filtered = cleaning.filter_tokens(token_source.valid_tokens(stream), stop_list)
    counts = filtered.groupBy("lemma").agg(F.count("*").alias("count"))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: merge_batch(
                  batch, counts_table, batch_id, ["lemma"], key_bucket("lemma"), FREQUENCY_SCHEMA))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_lemma_frequencies(spark: SparkSession, counts_table: str) -> DataFrame:
    """Current count of every lemma."""
    return read_keyed(spark, counts_table, FREQUENCY_SCHEMA)


def start_monthly_token_counts(spark: SparkSession, landing: str, metadata: DataFrame, counts_table: str,
                               checkpoint: str, lateness_months: int = 3,
                               available_now: bool = True) -> StreamingQuery:
    """Tokens per country and publication month, counting articles filed up to L months late.

    A token counts when its article has metadata and its shard's collection
    month is at most L months after the publication month.  Tokens are
    first counted per (article, collection month) as streaming state, which
    combines map-side, so an article holding a third of all rows ships one
    partial row per task; only those counts meet the static metadata.  A
    watermark of L months on the collection month drops the state of months
    L behind the newest shard.
    """
    stream = file_stream(spark, landing, "wlp_tokens")
    valid = token_source.valid_tokens(stream, keep_shard=True)
    per_article = (valid.withColumn("collected", shard_month_start("shard").cast("timestamp"))
                   .where(F.col("collected").isNotNull())
                   .withWatermark("collected", f"{lateness_months} months")
                   .groupBy("text_id", "collected").agg(F.count("*").alias("tokens")))
    meta = metadata.select("text_id", "country", "pub_date")
    counted = (per_article.join(meta, "text_id")
               .where(months_between_starts(F.col("collected"), F.col("pub_date")) <= lateness_months)
               .select("country", F.year("pub_date").alias("year"), F.month("pub_date").alias("month"),
                       "text_id", "collected", "tokens"))
    writer = (counted.writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: merge_batch(
                  batch, counts_table, batch_id, ["text_id", "collected"], article_bucket(), MONTHLY_SCHEMA))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_monthly_token_counts(spark: SparkSession, counts_table: str) -> DataFrame:
    """(country, year, month, tokens, articles) from the counts per article and collection month."""
    return read_keyed(spark, counts_table, MONTHLY_SCHEMA).groupBy("country", "year", "month").agg(
        F.sum("tokens").alias("tokens"), F.count_distinct("text_id").alias("articles"))
