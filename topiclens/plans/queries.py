"""Named queries: each takes (spark, root) and returns a DataFrame.

``root`` is a folder of corpus tables (``wlp_tokens``, ``source_lines``,
``text_lines``, ``stop_lemmas``, ``press_lines``).  Every query reads the
whole tables it needs; only a top-k report keeps a limit.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.functions.stand_in import stand_in_tone
from topiclens.operators import (cleaning, features, keywords, profiles, scores, tone, topics,
                                 trends)
from topiclens.plans import fitted, jobs, models
from topiclens.plans.corpus import Corpus
from topiclens.plans.models import CORPUS_MIN_DF, TopicSettings
from topiclens.session import new_scratch_dir, scratch_root
from topiclens.sources import metadata as metadata_source
from topiclens.sources import quarantine, tokens
from topiclens.sources.stages import rewrite_stage


def _set_aside(malformed: DataFrame) -> None:
    """Store malformed rows with their shard, line number and reason in a table of their own."""
    quarantine.write_quarantine(malformed, new_scratch_dir(malformed.sparkSession, "quarantine"))


# ---------------------------------------------------------------- inputs
def parse_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed token rows (word, lemma and pos present), byte for byte."""
    corpus = Corpus(spark, root)
    _set_aside(quarantine.malformed_rows(tokens=corpus.token_lines))
    return corpus.valid_tokens


def parse_sources(spark: SparkSession, root: str) -> DataFrame:
    """Valid metadata lines with parsed dates; headers and malformed lines set aside."""
    lines = Corpus(spark, root).source_lines
    _set_aside(quarantine.malformed_rows(source_lines=lines))
    return metadata_source.parse_sources(lines)


def parse_articles(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed ``@@id text`` lines as text_id, text (leading space kept), shard."""
    corpus = Corpus(spark, root)
    _set_aside(quarantine.malformed_rows(text_lines=corpus.text_lines))
    return corpus.articles


def read_stop_list(spark: SparkSession, root: str) -> DataFrame:
    """Stop-list entries as read, blank and repeated entries included."""
    return Corpus(spark, root).stop_list


def skip_preamble(spark: SparkSession, root: str) -> DataFrame:
    """Metadata lines after the first three of every file, by position."""
    return metadata_source.skip_preamble(Corpus(spark, root).source_lines, 3)


def drop_header_lines(spark: SparkSession, root: str) -> DataFrame:
    """Metadata lines not equal to any of the first three lines of the input."""
    return metadata_source.drop_header_lines(Corpus(spark, root).source_lines, 3)


def scan_corpus_shards(spark: SparkSession, root: str) -> DataFrame:
    """Token lines from the shards of one country ('us'), any year and month."""
    return tokens.scan_corpus_shards(Corpus(spark, root).token_lines, country="us")


def read_country_scores(spark: SparkSession, root: str) -> DataFrame:
    """The country score sheet as line_no, country, decimal freedom score."""
    return Corpus(spark, root).country_scores


def article_metadata(spark: SparkSession, root: str) -> DataFrame:
    """One metadata row per article id, later lines replacing earlier ones.

    The lines are upserted into a keyed table, which is returned.
    """
    table = new_scratch_dir(spark, "article-metadata")
    lines = Corpus(spark, root).source_lines
    jobs.upsert_article_metadata(lines, table)
    return jobs.read_article_metadata(spark, table)


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Malformed input rows per input table, file and reason, counted from the stored quarantine table."""
    corpus = Corpus(spark, root)
    rows = quarantine.malformed_rows(corpus.token_lines, corpus.source_lines, corpus.text_lines)
    table = new_scratch_dir(spark, "quarantine")
    quarantine.write_quarantine(rows, table)
    return quarantine.quarantine_report(spark.read.parquet(table))


# ---------------------------------------------------------------- cleaning
def filter_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Valid tokens left after tag and stop-list filters."""
    return Corpus(spark, root).filtered_tokens


def lemma_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each lemma among the filtered tokens."""
    return Corpus(spark, root).lemma_frequencies


def frequency_cutoffs(spark: SparkSession, root: str) -> DataFrame:
    """Exact 80th and 99th percentiles of lemma counts."""
    return Corpus(spark, root).cutoffs


def frequency_cutoffs_approx(spark: SparkSession, root: str) -> DataFrame:
    """80th and 99th percentiles of lemma counts from a sketch with 1% rank error."""
    return cleaning.frequency_cutoffs(Corpus(spark, root).lemma_frequencies, relative_error=0.01)


def frequency_band(spark: SparkSession, root: str) -> DataFrame:
    """Lemmas strictly between the exact cutoffs."""
    return Corpus(spark, root).band


def frequency_band_approx(spark: SparkSession, root: str) -> DataFrame:
    """Lemmas strictly between the sketched cutoffs."""
    freq = Corpus(spark, root).lemma_frequencies
    return cleaning.frequency_band(freq, cleaning.frequency_cutoffs(freq, relative_error=0.01))


def retention(spark: SparkSession, root: str) -> DataFrame:
    """Lemmas kept by the band, all lemmas, and the kept percentage."""
    corpus = Corpus(spark, root)
    return cleaning.retention(corpus.lemma_frequencies, corpus.cutoffs)


def keep_lemmas(spark: SparkSession, root: str) -> DataFrame:
    """Filtered token occurrences whose lemma is in the band."""
    return Corpus(spark, root).kept_lemmas


def lemma_bags(spark: SparkSession, root: str) -> DataFrame:
    """One sorted lemma bag per article."""
    return Corpus(spark, root).bags


def top_lemmas(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most frequent filtered lemmas."""
    return cleaning.top_lemmas(Corpus(spark, root).lemma_frequencies, 20)


def stopword_count(spark: SparkSession, root: str) -> DataFrame:
    """Size of the stop list as read, and its distinct entries."""
    return cleaning.stopword_count(Corpus(spark, root).stop_list)


def distinct_lemma_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lemmas before and after the filters, and in the band."""
    corpus = Corpus(spark, root)
    return cleaning.distinct_lemma_count(corpus.valid_tokens, corpus.stop_list)


def distinct_lemmas_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct lemmas before and after the filters, in one pass."""
    corpus = Corpus(spark, root)
    return cleaning.distinct_lemmas_approx(corpus.valid_tokens, corpus.stop_list)


# ---------------------------------------------------------------- features
def fit_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Terms in at least min_df bags, most frequent first, with stable ids."""
    return features.fit_vocabulary(Corpus(spark, root).bags, CORPUS_MIN_DF)


def _tf(corpus: Corpus) -> tuple[DataFrame, DataFrame]:
    vocabulary = features.fit_vocabulary(corpus.bags, CORPUS_MIN_DF)
    return features.term_frequencies(corpus.bags, vocabulary), vocabulary


def term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Long-form raw document-term matrix over the vocabulary."""
    return _tf(Corpus(spark, root))[0]


def inverse_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed IDF of every vocabulary term over all bags."""
    corpus = Corpus(spark, root)
    return features.inverse_document_frequency(features.fit_vocabulary(corpus.bags, CORPUS_MIN_DF),
                                               corpus.bags)


def _tfidf(corpus: Corpus) -> DataFrame:
    tf, vocabulary = _tf(corpus)
    return features.tfidf_weights(tf, features.inverse_document_frequency(vocabulary, corpus.bags))


def tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    """Term counts weighted by IDF, before length normalisation."""
    return _tfidf(Corpus(spark, root))


def normalized_features(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF scaled to unit Euclidean length per article."""
    return features.normalized_features(_tfidf(Corpus(spark, root)))


def sample_documents(spark: SparkSession, root: str) -> DataFrame:
    """Seeded Bernoulli half sample of the bag articles."""
    return features.sample_documents(Corpus(spark, root).bags, 0.5, 0)


def vocabulary_size_by_min_df(spark: SparkSession, root: str) -> DataFrame:
    """Vocabulary size for each candidate min_df."""
    return features.vocabulary_size_by_min_df(Corpus(spark, root).bags)


# ---------------------------------------------------------------- topic models
def _model(spark: SparkSession, root: str, settings: TopicSettings | None = None):
    corpus = Corpus(spark, root)
    return models.corpus_model(spark, root, corpus.bags, settings or TopicSettings())


def fit_topics(spark: SparkSession, root: str) -> DataFrame:
    """Every topic's normalised term distribution of the LDA model on sampled TF-IDF."""
    trained = _model(spark, root)
    return topics.topic_term_weights(trained.lda, trained.vocabulary)


def fit_topics_on_counts(spark: SparkSession, root: str) -> DataFrame:
    """As fit_topics, trained on raw term counts."""
    trained = _model(spark, root, TopicSettings(weighting="count"))
    return topics.topic_term_weights(trained.lda, trained.vocabulary)


def sweep_topics(spark: SparkSession, root: str) -> DataFrame:
    """Leading terms of one model per topic count 5, 10 and 15, on features built once."""
    return jobs.train_topic_models(spark, _sweep_paths(spark, root), ks=SWEPT_TOPICS)


def _sweep_paths(spark: SparkSession, root: str) -> jobs.StagePaths:
    """The stage folder of one corpus's sweep, with its features built."""
    paths = jobs.StagePaths(f"{scratch_root(spark)}/sweep-{models.model_key(spark, root, TopicSettings())}")
    if not models.path_exists(spark, f"{paths.features_long}/_SUCCESS"):  # the last table that the job writes
        corpus = Corpus(spark, root)
        bags = jobs.clean_corpus_to_bags(corpus.token_lines, corpus.stop_list, paths)
        jobs.build_topic_features(bags, paths, CORPUS_MIN_DF)
    return paths


def _train_missing(spark: SparkSession, paths: jobs.StagePaths, ks: tuple[int, ...]) -> None:
    """Fit and save the models of those topic counts that have none yet."""
    missing = [k for k in ks if not models.is_saved(spark, paths.model(k))]
    if missing:
        jobs.train_topic_models(spark, paths, ks=missing).collect()


def describe_topics(spark: SparkSession, root: str) -> DataFrame:
    """The ten heaviest term ids and weights of each fitted topic."""
    return topics.describe_topics(_model(spark, root).lda, 10)


def infer_topics(spark: SparkSession, root: str) -> DataFrame:
    """Topic mixture of every bag article, sampled for training or not."""
    trained = _model(spark, root)
    return topics.infer_topics(trained.pipeline, Corpus(spark, root).bags)


def save_and_reload_model(spark: SparkSession, root: str) -> DataFrame:
    """Largest mixture difference per article between a fitted and a reloaded model."""
    corpus = Corpus(spark, root)
    path = new_scratch_dir(spark, "reload-check")
    trained = models.train(corpus.bags, TopicSettings(max_iter=100), path)
    reloaded = models.load(spark, path)
    bags = spark.read.parquet(f"{path}/bags")
    first = topics.infer_topics(trained.pipeline, bags).withColumnRenamed("topics", "a")
    second = topics.infer_topics(reloaded.pipeline, bags).withColumnRenamed("topics", "b")
    diff = F.array_max(F.zip_with("a", "b", lambda x, y: F.abs(x - y)))
    return first.join(second, "text_id").select("text_id", diff.alias("max_abs_diff"))


#: Topic counts that are tried against each other.
SWEPT_TOPICS = (5, 10, 15)

# Prior grid reviewed by hand: document prior shape, topic-word prior, iterations.
PRIOR_GRID = (
    ("decreasing", 0.1, 100),
    ("decreasing", 0.5, 100),
    ("symmetric", 0.1, 100),
    ("decreasing", 0.1, 300),
)


def _training_set(spark: SparkSession, paths: jobs.StagePaths) -> DataFrame:
    """The half of all articles that models are fitted on."""
    sample = spark.read.parquet(paths.features).where(features.sample_condition("text_id"))
    return topics.training_set(rewrite_stage(sample, new_scratch_dir(spark, "training")))


def sweep_priors(spark: SparkSession, root: str) -> DataFrame:
    """Leading terms of topic models over a grid of priors and iteration counts, on features built once."""
    paths = _sweep_paths(spark, root)
    vocabulary = spark.read.parquet(paths.vocabulary)
    training = _training_set(spark, paths)
    result = []
    for shape, beta, iterations in PRIOR_GRID:
        alpha = None if shape == "decreasing" else [1.0 / topics.DEFAULT_K] * topics.DEFAULT_K
        lda = topics.fit_topics(training, max_iter=iterations, topic_concentration=beta, doc_concentration=alpha)
        label = f"alpha={shape} beta={beta} iterations={iterations}"
        result.append(topics.leading_terms(lda, vocabulary, 10)
                      .select(F.lit(label).alias("config"), "topic", "rank", "term", "weight"))
    return reduce(DataFrame.unionByName, result)


def topic_terms(spark: SparkSession, root: str) -> DataFrame:
    """Ten heaviest band lemmas of each stand-in topic, with weights and ranks."""
    return topics.stand_in_topic_terms(Corpus(spark, root).band, 10)


# ---------------------------------------------------------------- profiles
def widen_topics(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in topic mixture of every bag, one column per topic."""
    return profiles.widen_topics(Corpus(spark, root).stand_in_mixtures)


def attach_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in mixtures with each article's word count, date, country and title."""
    return Corpus(spark, root).attached


def topics_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Mean stand-in topic shares per calendar month of publication."""
    return Corpus(spark, root).monthly


def topic_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Mean share of topic 8 per country."""
    return profiles.topic_by_country(Corpus(spark, root).country_profile, 8)


def compare_countries(spark: SparkSession, root: str) -> DataFrame:
    """All countries ranked within each topic by mean share."""
    return profiles.compare_countries(Corpus(spark, root).country_profile)


def top_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 1000 US articles with the largest share of topic 8."""
    return profiles.top_documents(Corpus(spark, root).attached, "US", 8, 1000)


def top_documents_all_countries(spark: SparkSession, root: str) -> DataFrame:
    """The ten leading articles of every topic in every country."""
    return profiles.top_documents_all_countries(Corpus(spark, root).attached, 10)


def corpus_summary(spark: SparkSession, root: str) -> DataFrame:
    """Articles, words, countries, date span, token rows and token articles."""
    corpus = Corpus(spark, root)
    return profiles.corpus_summary(corpus.metadata, corpus.token_lines)


def articles_per_country_month(spark: SparkSession, root: str) -> DataFrame:
    """Articles and words per country and month of publication."""
    return profiles.articles_per_country_month(Corpus(spark, root).metadata)


def late_article_report(spark: SparkSession, root: str) -> DataFrame:
    """Articles filed in a shard of a later month than their publication."""
    corpus = Corpus(spark, root)
    return profiles.late_article_report(corpus.token_lines, corpus.metadata)


def website_topic_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean stand-in topic shares per country and website."""
    return _website_profile(Corpus(spark, root))


def _website_profile(corpus: Corpus) -> DataFrame:
    return profiles.website_topic_profile(
        profiles.attach_metadata(corpus.stand_in_mixtures, corpus.metadata, columns=("country", "website")))


# ---------------------------------------------------------------- trends
def moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Monthly series with trailing three-row means ma0..ma9."""
    return trends.smoothed_topics(Corpus(spark, root).monthly, 3)


def topic_trends(spark: SparkSession, root: str) -> DataFrame:
    """Long-form smoothed series of all ten topics by month start."""
    return trends.topic_trends(trends.smoothed_topics(Corpus(spark, root).monthly, 3))


def topic_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of raw monthly topic series."""
    return trends.topic_correlation(Corpus(spark, root).monthly)


def topic_correlation_smoothed(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of smoothed monthly topic series."""
    smoothed = trends.smoothed_topics(Corpus(spark, root).monthly, 3)
    return trends.topic_correlation(smoothed, prefix="ma", complete_rows_only=True)


def topic_variation(spark: SparkSession, root: str) -> DataFrame:
    """Spread and mean of each topic's monthly series."""
    return trends.topic_variation(Corpus(spark, root).monthly)


def country_monthly_series(spark: SparkSession, root: str) -> DataFrame:
    """Monthly topic-8 share per country with a trailing three-month mean."""
    return trends.country_monthly_series(Corpus(spark, root).attached, 8, 3)


def topic_event_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Each stand-in topic's coverage in the three months before and from each month on."""
    return trends.topic_event_shifts(Corpus(spark, root).attached)


def country_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The 20 lemmas that set each country's newspapers apart from all others."""
    corpus = Corpus(spark, root)
    counts = keywords.country_lemma_counts(corpus.filtered_tokens, corpus.metadata)
    return keywords.country_keywords(rewrite_stage(counts, new_scratch_dir(spark, "country-lemmas")), 20)


def topic_word_changes(spark: SparkSession, root: str) -> DataFrame:
    """The ten lemmas that each stand-in topic's articles gained and lost most from year to year."""
    corpus = Corpus(spark, root)
    bags = rewrite_stage(corpus.bags, new_scratch_dir(spark, "bags"))
    attached = profiles.attach_metadata(profiles.stand_in_mixtures(bags), corpus.metadata, columns=("pub_date",))
    entries = rewrite_stage(keywords.topic_lemma_entries(bags, attached), new_scratch_dir(spark, "topic-lemmas"))
    return keywords.topic_word_changes(entries, 10)


def event_coverage_by_country(spark: SparkSession, root: str) -> DataFrame:
    """The three lemmas that mark each month's news, with the articles of each country that mention them."""
    corpus = Corpus(spark, root)
    mentions = keywords.monthly_mentions(corpus.bags, corpus.metadata)
    return keywords.event_coverage(rewrite_stage(mentions, new_scratch_dir(spark, "mentions")), 3)


def event_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """The month in which each stand-in topic's coverage changed most, and the tone of its articles around it."""
    corpus = Corpus(spark, root)
    attached = rewrite_stage(corpus.attached.select("text_id", "pub_date", "topic"), new_scratch_dir(spark, "attached"))
    shifts = rewrite_stage(trends.topic_event_shifts(attached), new_scratch_dir(spark, "shifts"))
    return tone.event_tone(attached, tone.article_tone(corpus.filtered_tokens, stand_in_tone("lemma")), shifts)


# ---------------------------------------------------------------- analysis of a fitted model
def topic_mixture_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The fitted model's mean mixtures per country and per month of publication."""
    return _fitted_profiles(spark, root)[0]


def _fitted_profiles(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, jobs.StagePaths]:
    """Profiles and leading terms of the model that the training job saved, and a run's folder that holds them."""
    trained = trained_chain(spark, root)
    model = PipelineModel.load(trained.model(10))
    paths = _run_paths(spark, "fitted")
    mixtures = jobs.infer_article_topics(spark.read.parquet(trained.bags), trained.model(10), paths)
    found = fitted.mixture_profiles(mixtures, Corpus(spark, root).metadata, paths)
    return found, topics.leading_terms(model.stages[-1], spark.read.parquet(trained.vocabulary), 10), paths


def fitted_country_analysis(spark: SparkSession, root: str) -> DataFrame:
    """The fitted model's country profiles with clusters and map positions; its topic report is saved beside them."""
    _, terms, paths = _fitted_profiles(spark, root)
    return fitted.country_analysis(spark.read.parquet(paths.country_profile), terms, paths)


def fitted_topic_trends(spark: SparkSession, root: str) -> DataFrame:
    """The fitted model's topics through the months, smoothed; their correlations are stored beside them."""
    _, terms, paths = _fitted_profiles(spark, root)
    return fitted.topic_trends(spark.read.parquet(paths.monthly_series), terms, paths)


def balanced_topic_model(spark: SparkSession, root: str) -> DataFrame:
    """Country profiles of a model trained on articles balanced between countries."""
    return fitted.balanced_topic_model(_sweep_paths(spark, root), Corpus(spark, root).metadata, _run_paths(spark, "balanced"))


def topic_stability(spark: SparkSession, root: str) -> DataFrame:
    """Each topic of the ten-topic model paired with the closest one of two fits with other seeds."""
    paths = _sweep_paths(spark, root)
    if not models.is_saved(spark, paths.model(10)):
        jobs.train_topic_models(spark, paths, ks=(10,)).collect()
    vocabulary = spark.read.parquet(paths.vocabulary)
    base = topics.leading_terms(PipelineModel.load(paths.model(10)).stages[-1], vocabulary, 10)
    return fitted.topic_stability(_training_set(spark, paths), vocabulary, base)


# ---------------------------------------------------------------- clusters and scores
TOPICS = [f"topic{i}" for i in range(10)]


def country_profile_with_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each country's press score next to its mean share of topic 8."""
    corpus = Corpus(spark, root)
    return scores.profile_with_scores(corpus.country_profile, corpus.country_scores, 8)


def score_topic_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of press scores with each topic's mean share across countries."""
    corpus = Corpus(spark, root)
    return scores.score_topic_correlation(corpus.country_profile, corpus.country_scores)


# ---------------------------------------------------------------- batch jobs
def _run_paths(spark: SparkSession, name: str) -> jobs.StagePaths:
    return jobs.StagePaths(new_scratch_dir(spark, name))


def clean_corpus_to_bags(spark: SparkSession, root: str) -> DataFrame:
    """The cleaning job: stored lemma bags, malformed token rows quarantined."""
    corpus = Corpus(spark, root)
    return jobs.clean_corpus_to_bags(corpus.token_lines, corpus.stop_list, _run_paths(spark, "clean"))


def build_topic_features(spark: SparkSession, root: str) -> DataFrame:
    """The feature job over the stored bags: stored vectors, returned in long form."""
    corpus = Corpus(spark, root)
    paths = _run_paths(spark, "features")
    bags = jobs.clean_corpus_to_bags(corpus.token_lines, corpus.stop_list, paths)
    return jobs.build_topic_features(bags, paths, CORPUS_MIN_DF)


def _chain_paths(spark: SparkSession, root: str) -> jobs.StagePaths:
    """The stage folder shared by the train and inference jobs of one corpus in this session."""
    return jobs.StagePaths(f"{scratch_root(spark)}/chain-{models.model_key(spark, root, TopicSettings())}")


def train_topic_models(spark: SparkSession, root: str) -> DataFrame:
    """The training job: one saved model (k=10) on a half sample, with its leading terms."""
    corpus = Corpus(spark, root)
    paths = _chain_paths(spark, root)
    bags = jobs.clean_corpus_to_bags(corpus.token_lines, corpus.stop_list, paths)
    jobs.build_topic_features(bags, paths, CORPUS_MIN_DF)
    return jobs.train_topic_models(spark, paths, ks=(10,))


def trained_chain(spark: SparkSession, root: str) -> jobs.StagePaths:
    """The stage folder with the model saved by the training job, which runs first if there is none."""
    paths = _chain_paths(spark, root)
    if not models.is_saved(spark, paths.model(10)):
        train_topic_models(spark, root).collect()
    return paths


def infer_article_topics(spark: SparkSession, root: str) -> DataFrame:
    """The inference job: the model saved by the training job applied to every bag article."""
    paths = trained_chain(spark, root)
    return jobs.infer_article_topics(spark.read.parquet(paths.bags), paths.model(10), paths)


def country_and_month_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The profile job on stand-in mixtures: stored country profile and monthly series."""
    corpus = Corpus(spark, root)
    return jobs.country_and_month_profiles(corpus.stand_in_mixtures, corpus.metadata,
                                           _run_paths(spark, "profiles"))


def top_topic_articles_with_text(spark: SparkSession, root: str) -> DataFrame:
    """The selection job: the 1000 US articles richest in topic 8, with their full text."""
    corpus = Corpus(spark, root)
    return jobs.top_topic_articles_with_text(corpus.stand_in_mixtures, corpus.metadata, corpus.text_lines,
                                             _run_paths(spark, "top-articles"))


def corpus_topic_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Token tables to per-country profiles of a freshly fitted ten-topic model."""
    corpus = Corpus(spark, root)
    return jobs.corpus_topic_analysis(corpus.token_lines, corpus.stop_list, corpus.metadata,
                                      _run_paths(spark, "analysis"), k=10, seed=0, min_df=CORPUS_MIN_DF)


def notebook_sample_run(spark: SparkSession, root: str) -> DataFrame:
    """The trial run: cleaning, features and a 100-iteration model on all bags."""
    corpus = Corpus(spark, root)
    return jobs.notebook_sample_run(corpus.token_lines, corpus.stop_list, _run_paths(spark, "trial"))


def quarantined_rows(spark: SparkSession, root: str) -> DataFrame:
    """The malformed input rows themselves, with input, file, line number and reason."""
    corpus = Corpus(spark, root)
    return quarantine.malformed_rows(corpus.token_lines, corpus.source_lines, corpus.text_lines)


def dominant_topic_share(spark: SparkSession, root: str) -> DataFrame:
    """Per country, the share of articles whose largest stand-in topic is each topic."""
    return profiles.dominant_topic_share(Corpus(spark, root).attached)


def country_yearly_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Mean stand-in topic shares per country and publication year."""
    return trends.country_yearly_profiles(Corpus(spark, root).attached)


def topic_yearly_change(spark: SparkSession, root: str) -> DataFrame:
    """Each topic's pooled mean share per year and its change from the year before."""
    return trends.topic_yearly_change(Corpus(spark, root).attached)
