"""Words that set groups of articles apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiclens.functions.shards import month_start
from topiclens.functions.stats import log_likelihood_ratio
from topiclens.operators.cleaning import article_lemma_counts
from topiclens.operators.features import bag_term_counts


def country_lemma_counts(filtered: DataFrame, metadata: DataFrame) -> DataFrame:
    """(country, lemma, count) over the tokens of all articles with metadata.

    Tokens are counted per article before they meet the metadata, so an
    article ships one row for each of its lemmas.
    """
    return (article_lemma_counts(filtered).join(metadata.select("text_id", "country"), "text_id")
            .groupBy("country", "lemma").agg(F.sum("n").alias("count")))


def country_keywords(counts: DataFrame, n: int = 20) -> DataFrame:
    """(country, rank, lemma, count, others, score): the n lemmas that mark each country most.

    The score is the log-likelihood ratio of the lemma's frequency in the
    country against all other countries together; only lemmas that are more
    frequent in the country count.  Ties go to the smaller lemma.  Totals per
    lemma and per country come from aggregations of ``counts``, which should
    be a stored table, and the ranking drops all but n rows for each country
    inside the tasks.
    """
    lemmas = counts.groupBy("lemma").agg(F.sum("count").alias("everywhere"))
    countries = counts.groupBy("country").agg(F.sum("count").alias("c"))
    corpus = counts.select(F.sum("count")).scalar()
    rows = (counts.join(lemmas, "lemma").join(countries, "country")
            .select("country", "lemma", F.col("count").alias("a"), (F.col("everywhere") - F.col("count")).alias("b"),
                    "c", (corpus - F.col("c")).alias("d")))
    a, b, c, d = (F.col(x) for x in "abcd")
    more_here = a.cast("double") * d > b.cast("double") * c
    scored = rows.where(more_here).withColumn("score", log_likelihood_ratio(a, b, c, d))
    order = Window.partitionBy("country").orderBy(F.desc("score"), F.asc("lemma"))
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select(
        "country", F.col("rank").cast("int"), "lemma", F.col("a").alias("count"), F.col("b").alias("others"), "score")


def topic_lemma_entries(bags: DataFrame, attached: DataFrame) -> DataFrame:
    """(topic, year, lemma, entries): bag entries by publication year, each article under its leading topic.

    The leading topic is the one with the largest share, the first on ties.
    """
    leading = (F.array_position("topic", F.array_max("topic")) - 1).cast("int")
    articles = attached.select("text_id", leading.alias("topic"), F.year("pub_date").alias("year"))
    return (bag_term_counts(bags).join(articles, "text_id")
            .groupBy("topic", "year", F.col("term").alias("lemma")).agg(F.sum("tf").alias("entries")))


def topic_word_changes(entries: DataFrame, n: int = 10) -> DataFrame:
    """The n lemmas that each topic gained most and lost most from one year to the next.

    Returns topic, year, change (``gained`` or ``lost``), rank, lemma, its
    entries in that year and in the one before, and the log-likelihood ratio
    of the two.  Years without a year before are left out.  ``entries`` should
    be a stored table; both years of a lemma meet in one aggregation.
    """
    def both_years(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
        now = rows.select(*keys, "year", F.col(value).alias("now"), F.lit(None).cast("bigint").alias("before"))
        then = rows.select(*keys, (F.col("year") + 1).alias("year"), F.lit(None).cast("bigint").alias("now"),
                           F.col(value).alias("before"))
        return now.unionByName(then).groupBy(*keys, "year").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))

    totals = both_years(entries.groupBy("topic", "year").agg(F.sum("entries").alias("all")), ["topic"], "all") \
        .where("now IS NOT NULL AND before IS NOT NULL").toDF("topic", "year", "all_now", "all_before")
    rows = both_years(entries, ["topic", "lemma"], "entries").na.fill(0, ["now", "before"]).join(totals, ["topic", "year"])
    now, before, all_now, all_before = (F.col(c) for c in ("now", "before", "all_now", "all_before"))
    trend = now.cast("double") * all_before - before.cast("double") * all_now
    scored = rows.where(trend != 0).withColumn("change", F.when(trend > 0, "gained").otherwise("lost")).withColumn(
        "score", F.when(trend > 0, log_likelihood_ratio(now, before, all_now, all_before))
        .otherwise(log_likelihood_ratio(before, now, all_before, all_now)))
    order = Window.partitionBy("topic", "year", "change").orderBy(F.desc("score"), F.asc("lemma"))
    return scored.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n).select(
        "topic", "year", "change", "rank", "lemma", now.alias("entries"), before.alias("entries_before"), "score")


def monthly_mentions(bags: DataFrame, metadata: DataFrame) -> DataFrame:
    """(month_start, country, lemma, mentions): articles that contain each lemma; the NULL lemma counts all articles."""
    month = month_start(F.year("pub_date"), F.month("pub_date"))
    articles = bags.join(metadata.select("text_id", "country", month.alias("month_start")), "text_id")
    lemmas = F.concat(F.array(F.lit(None).cast("string")), F.array_distinct("lemmas"))
    return articles.select("month_start", "country", F.explode(lemmas).alias("lemma")) \
        .groupBy("month_start", "country", "lemma").agg(F.count("*").alias("mentions"))


def event_coverage(mentions: DataFrame, n: int = 3) -> DataFrame:
    """The n lemmas that mark each month's news, and how many articles of each country mention them.

    A lemma marks a month if more of that month's articles contain it than
    of all other months' (log-likelihood ratio; ties go to the smaller lemma).
    Returns month_start, rank, lemma, score, country, articles, mentions for
    every country that published then.  ``mentions`` should be a stored table.
    """
    published = mentions.where("lemma IS NULL").select("month_start", "country", F.col("mentions").alias("articles"))
    months = published.groupBy("month_start").agg(F.sum("articles").alias("m"))
    corpus = published.select(F.sum("articles")).scalar()
    words = mentions.where("lemma IS NOT NULL")
    monthly = words.groupBy("month_start", "lemma").agg(F.sum("mentions").alias("x"))
    always = monthly.groupBy("lemma").agg(F.sum("x").alias("t"))
    rows = monthly.join(always, "lemma").join(months, "month_start")
    x, t, m = (F.col(c) for c in "xtm")
    scored = rows.where(x.cast("double") * corpus > t.cast("double") * m) \
        .withColumn("score", log_likelihood_ratio(x, t - x, m, corpus - m))
    order = Window.partitionBy("month_start").orderBy(F.desc("score"), F.asc("lemma"))
    events = scored.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)
    return (events.join(published, "month_start").join(words, ["month_start", "country", "lemma"], "left")
            .select("month_start", "rank", "lemma", "score", "country", "articles",
                    F.coalesce("mentions", F.lit(0)).alias("mentions")))
