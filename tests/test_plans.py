"""Physical plans: no Python evaluation, pushed filters, pruned columns, bounded top-n."""

import pytest

from topiclens.plans import queries

PLAIN_QUERIES = [
    "parse_tokens", "filter_tokens", "lemma_frequencies", "frequency_cutoffs", "frequency_band", "retention",
    "keep_lemmas", "lemma_bags", "top_lemmas", "distinct_lemma_count", "distinct_lemmas_approx",
    "parse_sources", "parse_articles", "article_metadata", "quarantine_report", "read_country_scores",
    "fit_vocabulary", "term_frequencies", "normalized_features", "vocabulary_size_by_min_df",
    "widen_topics", "attach_metadata", "topics_by_month", "compare_countries", "top_documents",
    "top_documents_all_countries", "corpus_summary", "late_article_report", "moving_average",
    "topic_correlation", "country_monthly_series", "score_topic_correlation", "topic_terms",
]


def plan_of(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize("name", PLAIN_QUERIES)
def test_no_python_evaluation(spark, root, name):
    plan = plan_of(getattr(queries, name)(spark, root))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_token_filters_reach_the_scan_and_columns_are_pruned(spark, root):
    plan = plan_of(queries.lemma_frequencies(spark, root))
    assert "PushedFilters: [IsNotNull(word), IsNotNull(lemma), IsNotNull(pos)" in plan
    assert "ReadSchema: struct<word:string,lemma:string,pos:string>" in plan


def test_stop_list_is_broadcast_and_counts_combine_before_the_shuffle(spark, root):
    plan = plan_of(queries.filter_tokens(spark, root))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    plan = plan_of(queries.lemma_frequencies(spark, root))
    assert "partial_count" in plan


def test_top_documents_is_a_bounded_top_n(spark, root):
    assert "TakeOrderedAndProject" in plan_of(queries.top_documents(spark, root))


def test_per_group_top_n_limits_before_the_shuffle(spark, root):
    plan = plan_of(queries.top_documents_all_countries(spark, root))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_band_is_broadcast_and_article_counts_combine_before_the_shuffle(spark, root):
    plan = plan_of(queries.lemma_bags(spark, root))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "partial_count" in plan


@pytest.mark.parametrize("query", [queries.keep_lemmas, queries.lemma_bags])
def test_tokens_are_not_shuffled_by_lemma_when_they_exceed_the_broadcast_limit(spark, root, query):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "65536")
    try:
        assert "hashpartitioning(lemma" not in plan_of(query(spark, root))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_the_country_of_a_shard_is_filtered_in_the_scan(spark, root):
    assert "StringContains(shard,-us)" in plan_of(queries.scan_corpus_shards(spark, root))
