"""Laws of the batch jobs and model queries whose values depend on the fit."""

import pytest

from topiclens.plans import queries


@pytest.fixture(scope="module")
def small_root(data_root):
    return str(data_root / "sf0.001")


def test_training_job_reports_leading_terms(spark, small_root):
    rows = queries.train_topic_models(spark, small_root).collect()
    vocabulary = {r.term for r in queries.fit_vocabulary(spark, small_root).collect()}
    assert {r.k for r in rows} == {10} and {r.topic for r in rows} == set(range(10))
    for topic in range(10):
        ranked = sorted((r for r in rows if r.topic == topic), key=lambda r: r.rank)
        assert [r.rank for r in ranked] == list(range(1, min(10, len(vocabulary)) + 1))
        assert all(0 < r.weight <= 1 for r in ranked)
        assert all(a.weight >= b.weight for a, b in zip(ranked, ranked[1:]))
        assert len({r.term for r in ranked}) == len(ranked) and {r.term for r in ranked} <= vocabulary


def test_inference_job_gives_distributions_for_every_bag(spark, small_root):
    rows = queries.infer_article_topics(spark, small_root).collect()
    assert len(rows) == queries.lemma_bags(spark, small_root).count()
    for row in rows:
        assert len(row.topics) == 10 and min(row.topics) >= 0
        assert abs(sum(row.topics) - 1) < 1e-6 or sum(row.topics) == 0


def test_end_to_end_profiles_are_bounded(spark, small_root):
    rows = queries.corpus_topic_analysis(spark, small_root).collect()
    countries = {r.country for r in queries.country_and_month_profiles(spark, small_root).collect()}
    assert {r.country for r in rows} == countries
    for row in rows:
        values = [row[f"topic{i}"] for i in range(10)]
        assert all(0 <= v <= 1 for v in values) and sum(values) <= 1 + 1e-6


def test_count_weighted_fit_and_prior_sweep_shapes(spark, small_root):
    vocabulary = queries.fit_vocabulary(spark, small_root).count()
    weights = queries.fit_topics_on_counts(spark, small_root).collect()
    assert len(weights) == 10 * vocabulary
    for topic in range(10):
        assert abs(sum(r.weight for r in weights if r.topic == topic) - 1) < 1e-6
    sweep = queries.sweep_priors(spark, small_root).collect()
    assert len({r.config for r in sweep}) == len(queries.PRIOR_GRID)
