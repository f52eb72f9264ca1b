"""Topic mixtures joined to article metadata and averaged by country, month or website.

Every operator accepts any mixture table ``(text_id, topics array<double>)``
or its wide form ``(text_id, topic0..topic{k-1})``: model output or the
deterministic stand-in mixtures built here from lemma bags.  Group means
aggregate map-side before the shuffle, so a country holding a third of all
articles costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclens.functions.shards import shard_month_start
from topiclens.functions.stand_in import stand_in_topic
from topiclens.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small

DEFAULT_K = 10


def topic_columns(k: int = DEFAULT_K) -> list[str]:
    return [f"topic{i}" for i in range(k)]


def stand_in_mixtures(bags: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """(text_id, topics): each topic's share of the bag's entries under the stand-in topics.

    Computed row by row with array functions: no explode, no shuffle.
    """
    assigned = F.transform("lemmas", lambda lemma: stand_in_topic(lemma, k))

    def share(topic: int) -> Column:
        return F.size(F.filter(F.col("assigned"), lambda t: t == F.lit(topic))) / F.size("assigned")

    shares = [share(i) for i in range(k)]
    return bags.select("text_id", assigned.alias("assigned")) \
        .select("text_id", F.array(*[s.cast("double") for s in shares]).alias("topics"))


def widen_topics(mixtures: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """(text_id, topic0..topic{k-1}) from a mixture array column ``topics``."""
    return mixtures.select("text_id", *[F.col("topics")[i].alias(f"topic{i}") for i in range(k)])


def attach_metadata(mixtures: DataFrame, metadata: DataFrame,
                    columns=("n_words", "pub_date", "country", "title")) -> DataFrame:
    """Inner join of mixtures with the keyed metadata table on text_id."""
    meta = metadata.select("text_id", *columns)
    return mixtures.join(meta, "text_id").select("text_id", *columns, F.col("topics").alias("topic"))


def _topic_means(k: int) -> list[Column]:
    return [F.avg(F.col("topic")[i]).alias(f"topic{i}") for i in range(k)]


def topics_by_country(attached: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Country profile: mean share of each topic per country, each article once."""
    return attached.groupBy("country").agg(*_topic_means(k))


def topics_by_month(attached: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Monthly series: mean share of each topic per calendar month of publication."""
    return (attached.groupBy(F.year("pub_date").alias("year"), F.month("pub_date").alias("month"))
            .agg(*_topic_means(k)))


def mixture_profiles(attached: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """(grain, value, articles, zero_articles, topic0..): country and monthly profiles from one aggregation.

    ``grain`` is ``country`` or ``month`` and ``value`` the country or the
    month as yyyy-MM.  ``zero_articles`` counts the articles that the model
    gave no topic at all, as none of their terms tells articles apart; they
    count in the means, so a row's shares sum to 1 less their part.
    """
    rows = attached.select("country", F.date_format("pub_date", "yyyy-MM").alias("month"), "topic")
    empty = F.forall("topic", lambda share: share == 0)
    grouped = rows.groupingSets([["country"], ["month"]], "country", "month").agg(
        F.grouping("month").alias("by_country"), F.count("*").alias("articles"),
        F.count_if(empty).alias("zero_articles"), *_topic_means(k))
    by_country = F.col("by_country") == 1
    return grouped.select(F.when(by_country, "country").otherwise("month").alias("grain"),
                          F.when(by_country, F.col("country")).otherwise(F.col("month")).alias("value"),
                          "articles", "zero_articles", *topic_columns(k))


def website_topic_profile(attached: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """(country, website, articles, topic0..): mean topic shares per outlet."""
    return attached.groupBy("country", "website").agg(F.count("*").alias("articles"), *_topic_means(k))


def label_topics(df: DataFrame, labels: list[str], prefix: str = "topic") -> DataFrame:
    """Rename ``topic0``, ``topic1``, ... to human labels given by topic position.

    Labels belong to one fitted model, so they are always the caller's.  They
    must differ from each other and from the other columns.
    """
    present = [c for c in df.columns if c.startswith(prefix) and c[len(prefix):].isdigit()]
    mapping = {c: labels[int(c[len(prefix):])] for c in present if int(c[len(prefix):]) < len(labels)}
    renamed = [mapping.get(c, c) for c in df.columns]
    if len(set(renamed)) < len(renamed):
        raise ValueError(f"topic labels would repeat a column name: {renamed}")
    return df.withColumnsRenamed(mapping)


def dominant_topic_share(attached: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """(country, topic, articles, share): how often each topic leads an article's mixture.

    An article's leading topic is its largest share, the smallest index on
    ties; share is the fraction of the country's articles led by the topic.
    Counts combine map-side; the per-country totals come from the same
    aggregate through a window over at most k rows per country.
    """
    mixture = F.col("topic")
    top = F.array_max(mixture)
    leading = F.array_position(mixture, top) - 1
    counts = attached.where(mixture.isNotNull() & (F.size(mixture) > 0)) \
        .groupBy("country", leading.cast("int").alias("topic")).agg(F.count("*").alias("articles"))
    total = F.sum("articles").over(Window.partitionBy("country"))
    return counts.select("country", "topic", "articles", (F.col("articles") / total).alias("share"))


def topic_by_country(profile: DataFrame, topic: int = 8) -> DataFrame:
    """(country, share): one topic across countries."""
    return profile.select("country", F.col(f"topic{topic}").alias("share"))


def long_profile(profile: DataFrame, keys: list[str], k: int = DEFAULT_K) -> DataFrame:
    """(keys..., topic, share) from a wide profile."""
    stacked = ", ".join(f"{i}, topic{i}" for i in range(k))
    return profile.select(*keys, F.expr(f"stack({k}, {stacked}) AS (topic, share)")) \
        .select(*keys, F.col("topic").cast("int"), "share")


def compare_countries(profile: DataFrame, countries: list[str] | None = None,
                      k: int = DEFAULT_K) -> DataFrame:
    """(topic, country, share, rank): countries ranked within each topic, ties sharing a rank.

    The profile has one row per country, so each topic's group is small.
    """
    chosen = profile if countries is None else profile.where(F.col("country").isin(*countries))
    ranking = Window.partitionBy("topic").orderBy(F.desc("share"))
    return long_profile(chosen, ["country"], k).select(
        "topic", "country", "share", F.rank().over(ranking).cast("int").alias("rank"))


def filter_country(df: DataFrame, country: str) -> DataFrame:
    """Rows of one country; the comparison is exact ('us' is not 'US')."""
    return df.where(F.col("country") == F.lit(country))


def country_documents(mixtures: DataFrame, metadata: DataFrame, country: str) -> DataFrame:
    """One country's mixtures with their publication dates."""
    return attach_metadata(mixtures, filter_country(metadata, country), columns=("pub_date", "country"))


def attach_text(selected: DataFrame, articles: DataFrame, max_selected: int | None = None) -> DataFrame:
    """Full text of selected articles: (text_id, pub_date, text), one row per matching text line.

    ``selected`` is a top-n.  When its bound ``max_selected`` is within the
    broadcast limit it is broadcast to the article lines instead of
    shuffling them; without a bound its size is measured first, and a
    larger selection is left to an ordinary join.
    """
    keys = selected.select("text_id", "pub_date")
    if max_selected is not None and max_selected <= BROADCAST_MAX_ROWS:
        keys = F.broadcast(keys)
    else:
        keys = broadcast_if_small(keys)
    return articles.join(keys, "text_id").select("text_id", "pub_date", "text")


def preview(df: DataFrame, keys: list[str], n: int = 20) -> DataFrame:
    """The first n rows in key order, for looking at a table."""
    return df.orderBy(*keys).limit(n)


def top_documents(attached: DataFrame, country: str = "US", topic: int = 8, n: int = 1000) -> DataFrame:
    """(rank, text_id, pub_date, share): one country's n articles with the largest share of a topic.

    A top-n (sort and limit), which Spark runs as a per-task top-n and a final merge.
    """
    share = F.col("topic")[topic]
    order = [F.desc("share"), F.asc("text_id")]
    top = (filter_country(attached, country)
           .select("text_id", "pub_date", share.alias("share")).orderBy(*order).limit(n))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "text_id", "pub_date", "share")


def top_documents_all_countries(attached: DataFrame, n: int = 10, k: int = DEFAULT_K) -> DataFrame:
    """(country, topic, rank, text_id, share): the n leading articles per country and topic.

    The rank filter lets Spark keep only n rows per group in each task before
    the shuffle, so a country with a third of the corpus never lands whole
    in one task.
    """
    shares = attached.select("country", "text_id", F.posexplode("topic").alias("topic", "share"))
    order = Window.partitionBy("country", "topic").orderBy(F.desc("share"), F.asc("text_id"))
    return (shares.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("country", F.col("topic").cast("int"), F.col("rank").cast("int"), "text_id", "share"))


def corpus_summary(metadata: DataFrame, token_lines: DataFrame) -> DataFrame:
    """Articles, words, countries and date span of the metadata; token rows and articles."""
    return metadata.agg(
        F.count("*").alias("articles"),
        F.sum("n_words").alias("words"),
        F.count_distinct("country").alias("countries"),
        F.min("pub_date").alias("first_date"),
        F.max("pub_date").alias("last_date"),
    ).select(
        "*",
        token_lines.select(F.count("*")).scalar().alias("token_rows"),
        token_lines.select(F.count_distinct("text_id")).scalar().alias("token_articles"),
    )


def articles_per_country_month(metadata: DataFrame) -> DataFrame:
    """(country, year, month, articles, words) by month of publication."""
    return (metadata.groupBy("country", F.year("pub_date").alias("year"), F.month("pub_date").alias("month"))
            .agg(F.count("*").alias("articles"), F.sum("n_words").alias("words")))


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier``'s month to ``later``'s month."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def late_article_report(token_lines: DataFrame, metadata: DataFrame) -> DataFrame:
    """Articles whose tokens were filed in a later month than publication, with the delay.

    The filing month is the latest collection month among an article's
    files.  Token rows are first reduced to one per article and file, inside
    the tasks, so few file names are parsed.
    """
    files = token_lines.select("text_id", "shard").distinct()
    filed = files.groupBy("text_id").agg(F.max(shard_month_start("shard")).alias("filed"))
    joined = filed.join(metadata.select("text_id", "country", "pub_date"), "text_id")
    late = months_between_starts(F.col("filed"), F.col("pub_date"))
    return (joined.where(late >= 1)
            .select("text_id", "country", "pub_date",
                    F.year("filed").alias("filed_year"), F.month("filed").alias("filed_month"),
                    late.alias("months_late")))
