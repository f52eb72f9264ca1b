"""Analysis of a fitted model's own mixtures: profiles, clusters, maps and trends.

Here too are fits that check or correct a model: one on articles balanced
between countries, and repeated ones that show which topics recur.

Each job writes its tables below one run's stage folder and returns what it
wrote.  Labels are names for topics by position; they belong to one model, so
they are the caller's, and they change names only, never values.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclens.operators import clustering, features, profiles, topics, trends
from topiclens.operators.fitting import fit_together
from topiclens.plans.jobs import StagePaths
from topiclens.plans.models import save_model
from topiclens.sources.stages import rewrite_stage


def mixture_profiles(mixtures: DataFrame, metadata: DataFrame, paths: StagePaths,
                     k: int = profiles.DEFAULT_K) -> DataFrame:
    """Mean mixtures per country and per month, stored as two tables and returned as one."""
    attached = profiles.attach_metadata(mixtures, metadata, columns=("pub_date", "country"))
    both = rewrite_stage(profiles.mixture_profiles(attached, k), paths.mixture_profiles)
    columns = ["articles", "zero_articles", *profiles.topic_columns(k)]
    rewrite_stage(both.where("grain = 'country'").select(F.col("value").alias("country"), *columns), paths.country_profile)
    year, month = (F.split_part("value", F.lit("-"), F.lit(i)).cast("int") for i in (1, 2))
    rewrite_stage(both.where("grain = 'month'").select(year.alias("year"), month.alias("month"), *columns),
                  paths.monthly_series)
    return both


def country_analysis(country_profile: DataFrame, terms: DataFrame, paths: StagePaths, labels: list[str] | None = None,
                     clusters: int = 5, k: int = profiles.DEFAULT_K) -> DataFrame:
    """Each country's profile with its cluster and its place on the two-dimensional map.

    The model's leading ``terms`` are saved as a text report beside the
    table.  The stored table and the report carry the labels, the returned
    rows keep ``topic0`` and so on.
    """
    topics.write_topic_report(topics.topic_report_lines(terms, labels), paths.topic_report)
    columns = profiles.topic_columns(k)
    profile = country_profile.select("country", "articles", *columns)
    grouped = clustering.kmeans_clusters(profile, ["country"], columns, clusters)
    placed = clustering.principal_components(profile, ["country"], columns, 2)
    result = rewrite_stage(profile.join(grouped, "country").join(placed, "country"), paths.country_analysis)
    rewrite_stage(profiles.label_topics(result, labels or []), paths.country_analysis_labelled)
    return result


def topic_trends(monthly_series: DataFrame, terms: DataFrame, paths: StagePaths, labels: list[str] | None = None,
                 k: int = profiles.DEFAULT_K) -> DataFrame:
    """Each topic's monthly share, smoothed and labelled; the correlation of every two topics is stored beside it.

    Topics without a label go by their heaviest term.
    """
    rewrite_stage(trends.topic_correlation(monthly_series, k=k), paths.topic_correlation)
    named = F.get(F.array(*map(F.lit, labels)), F.col("topic")) if labels else F.lit(None)
    heaviest = terms.where("rank = 1").select("topic", F.coalesce(named, F.col("term")).alias("label"))
    return rewrite_stage(trends.labelled_trends(monthly_series, heaviest, k=k), paths.topic_trends)


def balanced_topic_model(built: StagePaths, metadata: DataFrame, paths: StagePaths, k: int = profiles.DEFAULT_K,
                         seed: int = 0, max_iter: int = topics.DEFAULT_ITERATIONS) -> DataFrame:
    """Country profiles of a model that no country shapes by its size.

    Half of all articles at most are used for training, as evenly from all
    countries as their numbers allow.  ``built`` is the folder of the feature
    job.  The model is saved with its vocabulary and weighting below
    ``paths``.  Returns country, articles, training_articles and the mean
    share of each topic over all the country's articles.
    """
    spark = metadata.sparkSession
    articles = rewrite_stage(spark.read.parquet(built.features).select("text_id")
                             .join(metadata.select("text_id", "country"), "text_id"), paths.balanced_articles)
    sizes = [r["count"] for r in articles.groupBy("country").count().collect()]  # one row a country
    chosen = rewrite_stage(features.balanced_sample(articles, "country", features.balanced_quota(sizes), seed),
                           paths.balanced_sample)
    vectors = rewrite_stage(spark.read.parquet(built.features).join(chosen.select("text_id"), "text_id", "left_semi"),
                            paths.balanced_training)
    lda = topics.fit_topics(topics.training_set(vectors), k, max_iter, seed)
    model = PipelineModel(stages=[*PipelineModel.load(built.feature_pipeline).stages, lda])
    save_model(model, paths.balanced_model)
    rewrite_stage(spark.read.parquet(built.vocabulary), paths.balanced_vocabulary)
    attached = topics.infer_topics(model, spark.read.parquet(built.bags)).join(articles, "text_id") \
        .join(chosen.select("text_id", F.lit(1).alias("trained")), "text_id", "left")
    means = [F.avg(F.col("topics")[i]).alias(f"topic{i}") for i in range(k)]
    return rewrite_stage(attached.groupBy("country").agg(
        F.count("*").alias("articles"), F.count("trained").alias("training_articles"), *means), paths.balanced_profile)


def topic_stability(training: DataFrame, vocabulary: DataFrame, base: DataFrame, k: int = profiles.DEFAULT_K,
                    seeds=(1, 2), max_iter: int = topics.DEFAULT_ITERATIONS) -> DataFrame:
    """The topics of ``base`` paired with those of new fits, one for each seed, on the same training set.

    ``base`` lists (topic, rank, term) of the model in question.  Topics that
    share few leading terms with their partners are chance results.
    """
    fits = [partial(topics.fit_topics, training, k, max_iter, seed) for seed in seeds]
    runs = []
    for run, lda in enumerate(fit_together(training.sparkSession, fits), 1):
        other = topics.leading_terms(lda, vocabulary, 10)
        runs.append(topics.topic_matches(base, other).select(F.lit(run).alias("run"), "*"))
    return reduce(DataFrame.unionByName, runs)
