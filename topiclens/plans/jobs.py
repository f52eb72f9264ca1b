"""The batch jobs of the topic-analysis chain, linked by stage tables.

Each job reads its inputs, writes its outputs in overwrite mode and
returns what it wrote, read back from storage, so later stages start from
durable tables rather than a long lineage (a lost executor costs at most
one stage).  Paths are arguments; nothing here names a data folder.

    clean_corpus_to_bags      tokens -> quarantine, lemma bags
    build_topic_features      bags -> vocabulary, feature pipeline, vectors, long form
    train_topic_models        vectors -> one saved model per k, topic report
    infer_article_topics      bags + saved model -> topic mixture per article
    country_and_month_profiles  mixtures + metadata -> country profile, monthly series
    top_topic_articles_with_text  mixtures + metadata + text -> selected articles
    corpus_topic_analysis     all of the above with a freshly fitted model
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.functions.shards import in_country_shard
from topiclens.operators import cleaning, features, profiles, topics
from topiclens.operators.fitting import fit_together
from topiclens.plans.models import file_system, save_model
from topiclens.sources import articles as article_source
from topiclens.sources import metadata as metadata_source
from topiclens.sources import quarantine, tokens
from topiclens.sources.stages import rewrite_stage


@dataclass(frozen=True)
class StagePaths:
    """Where one run of the chain keeps its stage tables."""
    root: str

    def __getattr__(self, name: str) -> str:
        if name.startswith("_"):
            raise AttributeError(name)
        return f"{self.root.rstrip('/')}/{name}"

    def model(self, k: int) -> str:
        return f"{self.root.rstrip('/')}/models/k={k}"


def clean_corpus_to_bags(token_lines: DataFrame, stop_list: DataFrame, paths: StagePaths,
                         low: float = cleaning.LOW_QUANTILE, high: float = cleaning.HIGH_QUANTILE,
                         relative_error: float | None = None, on_malformed: str = "quarantine") -> DataFrame:
    """Token table -> quarantined malformed rows and one stored lemma bag per article.

    The tokens are scanned for the lemma frequencies and again for the bags.
    The band between the two is stored, so that its size is known and the
    second scan drops most tokens before anything is shuffled.
    """
    malformed = quarantine.malformed_rows(tokens=token_lines)
    quarantine.check_malformed(malformed, on_malformed)
    quarantine.write_quarantine(malformed, paths.token_quarantine)
    filtered = cleaning.filter_tokens(tokens.valid_tokens(token_lines), stop_list)
    freq = rewrite_stage(cleaning.lemma_frequencies(tokens.valid_tokens(token_lines), stop_list), paths.lemma_frequencies)
    cutoffs = cleaning.frequency_cutoffs(freq, low, high, relative_error)
    kept = cleaning.retention(freq, cutoffs).first()
    share = "none" if kept["pct"] is None else f"{kept['pct']:f} percent"
    print(f"Frequency band: {kept['kept']} of {kept['total']} lemmas ({share})")
    band = rewrite_stage(cleaning.frequency_band(freq, cutoffs), paths.band)
    return rewrite_stage(cleaning.bags_in_band(filtered, band), paths.bags)


def build_topic_features(bags: DataFrame, paths: StagePaths, min_df: int = features.DEFAULT_MIN_DF,
                         max_size: int = features.MAX_VOCABULARY, weighting: str = "tfidf") -> DataFrame:
    """Bags -> vocabulary, fitted feature pipeline, one vector per article, and the long form.

    ``weighting`` is ``tfidf`` (scaled to unit length) or ``count``.  Fails
    when no term reaches ``min_df``.
    """
    vocabulary = features.require_terms(
        rewrite_stage(features.fit_vocabulary(bags, min_df, max_size), paths.vocabulary))
    pipeline = features.feature_pipeline(bags, features.vocabulary_terms(vocabulary), weighting)
    pipeline.write().overwrite().save(paths.feature_pipeline)
    rewrite_stage(features.vector_features(pipeline, bags), paths.features)
    tf = features.term_frequencies(bags, vocabulary)
    if weighting == "count":
        return rewrite_stage(tf.select("text_id", "term_id", "term", F.col("tf").cast("double").alias("weight")),
                             paths.features_long)
    weights = features.tfidf_weights(tf, features.inverse_document_frequency(vocabulary, bags))
    return rewrite_stage(features.normalized_features(weights), paths.features_long)


def train_topic_models(spark: SparkSession, paths: StagePaths, ks=(10,), max_iter: int = 1000,
                       seed: int = 0, sample_fraction: float | None = 0.5, sample_seed: int = 0,
                       report_terms: int = 10, **settings) -> DataFrame:
    """Stored vectors -> one saved model per k (feature stages included) and its leading terms.

    The models are fitted at the same time, on one sampled training set.  Each topic's leading terms are printed as a
    two-line report and returned as (k, topic, rank, term, weight).
    """
    vocabulary = spark.read.parquet(paths.vocabulary)
    feature_stages = PipelineModel.load(paths.feature_pipeline).stages
    vectors = spark.read.parquet(paths.features)
    if sample_fraction is not None:
        vectors = vectors.where(features.sample_condition("text_id", sample_fraction, sample_seed))
    training = topics.training_set(vectors)
    fits = [partial(topics.fit_topics, training, k, max_iter, seed, **settings) for k in ks]
    results = None
    for k, lda in zip(ks, fit_together(spark, fits)):
        save_model(PipelineModel(stages=[*feature_stages, lda]), paths.model(k))
        terms = topics.leading_terms(lda, vocabulary, report_terms).persist()
        print(f"Number of topics {k}:")
        for row in topics.topic_report_lines(terms).orderBy("line_no").collect():
            print(row["line"])
        terms = terms.select(F.lit(k).alias("k"), "topic", "rank", "term", "weight")
        results = terms if results is None else results.unionByName(terms)
    return results


def infer_article_topics(bags: DataFrame, model_path: str, paths: StagePaths) -> DataFrame:
    """Bags + saved model folder -> stored topic mixture of every article with a bag."""
    model = PipelineModel.load(model_path)
    return rewrite_stage(topics.infer_topics(model, bags), paths.mixtures)


def country_and_month_profiles(mixtures: DataFrame, metadata: DataFrame, paths: StagePaths,
                               k: int = profiles.DEFAULT_K) -> DataFrame:
    """Mixtures + metadata -> stored country profile and monthly series; returns the country profile."""
    attached = profiles.attach_metadata(mixtures, metadata, columns=("pub_date", "country")).persist()
    try:
        rewrite_stage(profiles.topics_by_month(attached, k), paths.monthly_series)
        return rewrite_stage(profiles.topics_by_country(attached, k), paths.country_profile)
    finally:
        attached.unpersist()


def top_topic_articles_with_text(mixtures: DataFrame, metadata: DataFrame, text_lines: DataFrame,
                                 paths: StagePaths, country: str = "US", topic: int = 8,
                                 n: int = 1000) -> DataFrame:
    """The n articles of one country with the largest topic share, with their full text.

    Text is read only from that country's shards.
    """
    return save_top_articles(mixtures, metadata, country_articles(text_lines, country), paths, country, topic, n)


def country_articles(text_lines: DataFrame, country: str) -> DataFrame:
    """The articles in one country's shards."""
    return article_source.parse_articles(text_lines.where(in_country_shard("shard", country.lower())))


def save_top_articles(mixtures: DataFrame, metadata: DataFrame, texts: DataFrame, paths: StagePaths,
                      country: str = "US", topic: int = 8, n: int = 1000) -> DataFrame:
    """The selection over parsed articles; at most n rows are chosen, so they are broadcast to the texts."""
    selected = profiles.top_documents(profiles.attach_metadata(mixtures, metadata), country, topic, n)
    return rewrite_stage(profiles.attach_text(selected, texts, n), paths.top_articles)


def upsert_article_metadata(lines: DataFrame, table: str, header_rows: int = 3) -> DataFrame:
    """Merge metadata lines into the keyed table at ``table``; a later line replaces an earlier one.

    The table keeps each row's (shard, line_no), so a merge takes the last
    line per text_id over the stored rows and the new ones; merging the
    same lines again changes nothing.  Each merge writes a new version
    folder (``v00000``, ``v00001``, ...) and then a file ``v00000.done``
    beside it; the highest finished version is the table.
    """
    spark = lines.sparkSession
    versions = _versions(spark, table)
    incoming = metadata_source.parse_sources(lines, header_rows, keep_position=True)
    if versions:
        current = spark.read.parquet(f"{table}/{versions[-1]}")
        incoming = current.unionByName(incoming)
    merged = metadata_source.latest_per_article(incoming).select(
        "shard", "line_no", *metadata_source.METADATA_COLUMNS)
    version = f"v{_last_number(spark, table) + 1:05d}"
    stored = rewrite_stage(merged, f"{table}/{version}")
    fs, path = file_system(spark, f"{table}/{version}.done")
    fs.create(path, True).close()
    return stored


def read_article_metadata(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of the keyed metadata table, without the line positions."""
    versions = _versions(spark, table)
    return spark.read.parquet(f"{table}/{versions[-1]}").select(*metadata_source.METADATA_COLUMNS)


def _versions(spark: SparkSession, table: str) -> list[str]:
    """The finished versions that still exist, oldest first."""
    names = set(_names(spark, table))
    return sorted((n for n in names if _number(n) is not None and f"{n}.done" in names), key=_number)


def _last_number(spark: SparkSession, table: str) -> int:
    """The highest number ever used, by finished, unfinished and pruned versions alike; -1 if none."""
    numbers = [_number(name.removesuffix(".done")) for name in _names(spark, table)]
    return max((n for n in numbers if n is not None), default=-1)


def _number(name: str) -> int | None:
    return int(name[1:]) if name.startswith("v") and name[1:].isdigit() else None


def _names(spark: SparkSession, table: str) -> list[str]:
    fs, path = file_system(spark, table)
    return [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []


def corpus_topic_analysis(token_lines: DataFrame, stop_list: DataFrame, metadata: DataFrame,
                          paths: StagePaths, k: int = 10, seed: int = 0,
                          min_df: int = features.DEFAULT_MIN_DF, max_iter: int = 1000) -> DataFrame:
    """Token files to per-country topic profiles through a freshly fitted model.

    Every stage is written and read back before the next one starts.
    """
    spark = token_lines.sparkSession
    bags = clean_corpus_to_bags(token_lines, stop_list, paths)
    build_topic_features(bags, paths, min_df)
    train_topic_models(spark, paths, ks=(k,), max_iter=max_iter, seed=seed)
    mixtures = infer_article_topics(spark.read.parquet(paths.bags), paths.model(k), paths)
    return country_and_month_profiles(mixtures, metadata, paths, k)


def notebook_sample_run(token_lines: DataFrame, stop_list: DataFrame, paths: StagePaths,
                        k: int = 10, max_iter: int = 100, seed: int = 0) -> DataFrame:
    """The trial run: cleaning, features with every band lemma (min_df 1), 100 iterations, no sampling."""
    spark = token_lines.sparkSession
    bags = clean_corpus_to_bags(token_lines, stop_list, paths)
    build_topic_features(bags, paths, min_df=1)
    return train_topic_models(spark, paths, ks=(k,), max_iter=max_iter, seed=seed, sample_fraction=None)
