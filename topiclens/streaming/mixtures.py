"""Topic mixtures of articles as their tokens arrive, from a model that stays as it is."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from topiclens.operators import cleaning, topics
from topiclens.sources import tokens as token_source
from topiclens.streaming.common import file_stream, write_batch
from topiclens.streaming.keyed import article_bucket, merge_batch, read_keyed

MIXTURE_SCHEMA = "text_id bigint, terms bigint, topics array<double>"


def arriving_terms(spark: SparkSession, landing: str, stop_list: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """text_id and lemma of every token that passes the filters; the lemma is NULL outside the vocabulary."""
    known = F.broadcast(vocabulary.select(F.col("term").alias("lemma"), F.lit(True).alias("known")))
    stream = file_stream(spark, landing, "wlp_tokens")
    filtered = cleaning.filter_tokens(token_source.valid_tokens(stream), stop_list)
    return filtered.join(known, "lemma", "left").select("text_id", F.when(F.col("known"), F.col("lemma")).alias("lemma"))


def set_tokens_aside(spark: SparkSession, landing: str, quarantine_table: str, checkpoint: str) -> DataStreamWriter:
    """Writes malformed token rows to the quarantine table."""
    malformed = token_source.malformed_tokens(file_stream(spark, landing, "wlp_tokens"))
    return (malformed.writeStream
            .foreachBatch(lambda batch, batch_id: write_batch(batch, quarantine_table, batch_id))
            .option("checkpointLocation", checkpoint))


def start_article_topics(spark: SparkSession, landing: str, stop_list: DataFrame, vocabulary: DataFrame,
                         model: PipelineModel, table: str, quarantine_table: str, checkpoint: str,
                         available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Keep one row per article: its number of vocabulary terms and the mixture that the model gives all of them.

    The terms that an article has so far are streaming state, so an article
    whose tokens arrive in several batches is inferred anew from all of them,
    and only articles with new tokens are inferred at all.  Vocabulary and
    stop list are broadcast; the vocabulary has a fixed largest size.
    Malformed rows go to the quarantine table through a second query.
    """
    articles = arriving_terms(spark, landing, stop_list, vocabulary).groupBy("text_id").agg(
        F.collect_list("lemma").alias("lemmas"))

    def infer(batch: DataFrame, batch_id: int) -> None:
        mixtures = model.transform(batch).select(
            "text_id", F.size("lemmas").cast("bigint").alias("terms"), topics.topics_array().alias("topics"))
        merge_batch(mixtures, table, batch_id, ["text_id"], article_bucket(), MIXTURE_SCHEMA)

    writers = [articles.writeStream.outputMode("update").foreachBatch(infer)
               .option("checkpointLocation", f"{checkpoint}/mixtures"),
               set_tokens_aside(spark, landing, quarantine_table, f"{checkpoint}/quarantine")]
    if available_now:
        writers = [writer.trigger(availableNow=True) for writer in writers]
    return writers[0].start(), writers[1].start()


def read_article_topics(spark: SparkSession, table: str) -> DataFrame:
    """(text_id, terms, topics) of every article that had a token left after the filters."""
    return read_keyed(spark, table, MIXTURE_SCHEMA)
