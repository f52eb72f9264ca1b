"""Monthly topic profiles of countries, kept up to date while tokens and metadata arrive separately."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topiclens.operators import topics
from topiclens.streaming.keyed import article_bucket, merge_batch, read_keyed, summarise_batch
from topiclens.streaming.metadata import arriving_lines, set_lines_aside
from topiclens.streaming.mixtures import arriving_terms, set_tokens_aside

ARTICLE_SCHEMA = "text_id bigint, country string, month_start date, topics array<double>"
PROFILE_SCHEMA = "country string, month_start date, articles bigint, zero_articles bigint, shares array<double>"


def _sums(articles: DataFrame, k: int) -> DataFrame:
    """Per bucket, country and month: articles, those with an all-zero mixture, and the sum of each topic's shares."""
    return articles.groupBy("bucket", "country", "month_start").agg(
        F.count("*").alias("articles"),
        F.count_if(F.forall("topics", lambda share: share == 0)).alias("zero_articles"),
        F.array(*[F.sum(F.col("topics")[i]) for i in range(k)]).alias("shares"))


def start_topic_profiles(spark: SparkSession, token_landing: str, line_landing: str, stop_list: DataFrame,
                         vocabulary: DataFrame, model: PipelineModel, k: int, table: str, quarantine: str,
                         checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Keep the sums behind each country's monthly profile, from a model with ``k`` topics that stays as it is.

    Tokens and metadata lines are one stream, so one state holds an article's
    terms so far and its latest metadata line, whichever came first.  Once it
    has both it enters the table of articles, and any later token or line
    replaces its row.  Sums are kept per bucket of that table, and each batch
    renews those of the buckets it changed.

    Both landing folders must exist.  The metadata headers are fixed at the
    first start that finds lines, so a query that is to go on running needs
    some from the start.  Malformed rows and lines go to tables below ``quarantine``.
    """
    checked = arriving_lines(spark, line_landing, table)
    line = F.struct("shard", "line_no", F.get("f", 3).alias("country"),
                    F.trunc("pub_date", "month").alias("month_start"))
    lines = checked.where(F.col("reason").isNull()).select(
        F.get("f", 0).cast("bigint").alias("text_id"), line.alias("line"))
    terms = arriving_terms(spark, token_landing, stop_list, vocabulary).withColumn("token", F.lit(True))
    articles = terms.unionByName(lines, allowMissingColumns=True).groupBy("text_id").agg(
        F.collect_list("lemma").alias("lemmas"), F.count("token").alias("tokens"), F.max("line").alias("line"))

    def update(batch: DataFrame, batch_id: int) -> None:
        complete = batch.where("tokens > 0 AND line IS NOT NULL")
        placed = model.transform(complete).select(
            "text_id", "line.country", "line.month_start", topics.topics_array().alias("topics"))
        merge_batch(placed, f"{table}/articles", batch_id, ["text_id"], article_bucket(), ARTICLE_SCHEMA)
        summarise_batch(spark, f"{table}/articles", ARTICLE_SCHEMA, article_bucket(), lambda rows: _sums(rows, k),
                        f"{table}/sums", batch_id)

    writers = [articles.writeStream.outputMode("update").foreachBatch(update)
               .option("checkpointLocation", f"{checkpoint}/profiles"),
               set_tokens_aside(spark, token_landing, f"{quarantine}/tokens", f"{checkpoint}/tokens-aside"),
               set_lines_aside(checked, f"{quarantine}/lines", f"{checkpoint}/lines-aside")]
    return [(w.trigger(availableNow=True) if available_now else w).start() for w in writers]


def read_topic_profiles(spark: SparkSession, table: str, k: int) -> DataFrame:
    """country, month_start, articles, zero_articles and the mean share of each topic over all these articles."""
    total = F.sum("articles")
    return read_keyed(spark, f"{table}/sums", PROFILE_SCHEMA).groupBy("country", "month_start").agg(
        total.alias("articles"), F.sum("zero_articles").alias("zero_articles"),
        *[(F.sum(F.col("shares")[i]) / total).alias(f"topic{i}") for i in range(k)])
