"""Laws of the topic-model steps, and recovery of planted topics from counts."""

import random

import numpy as np
import pytest

from topiclens.operators import features as fe
from topiclens.operators import topics as tp
from topiclens.plans import queries


@pytest.fixture(scope="module")
def small_root(data_root):
    return str(data_root / "sf0.001")


def test_fit_topics_weights_are_distributions(spark, small_root):
    rows = queries.fit_topics(spark, small_root).collect()
    vocabulary = queries.fit_vocabulary(spark, small_root).count()
    assert len(rows) == 10 * vocabulary
    for topic in range(10):
        weights = [r.weight for r in rows if r.topic == topic]
        assert len(weights) == vocabulary
        assert min(weights) >= 0
        assert abs(sum(weights) - 1) < 1e-6


def test_describe_topics_agrees_with_fit(spark, small_root):
    described = queries.describe_topics(spark, small_root).collect()
    weights = {(r.topic, r.term_id): r.weight for r in queries.fit_topics(spark, small_root).collect()}
    vocabulary = queries.fit_vocabulary(spark, small_root).count()
    assert sorted(r.topic for r in described) == list(range(10))
    for row in described:
        assert len(row.term_ids) == min(10, vocabulary)
        assert all(a >= b for a, b in zip(row.term_weights, row.term_weights[1:]))
        for term_id, weight in zip(row.term_ids, row.term_weights):
            assert abs(weights[(row.topic, term_id)] - weight) < 1e-9


def test_inferred_mixtures_sum_to_one_or_zero(spark, small_root):
    mixtures = queries.infer_topics(spark, small_root).collect()
    bags = queries.lemma_bags(spark, small_root).count()
    assert len(mixtures) == bags
    for row in mixtures:
        assert len(row.topics) == 10
        assert min(row.topics) >= 0
        total = sum(row.topics)
        assert abs(total - 1) < 1e-6 or total == 0


def test_reloaded_model_infers_the_same_mixtures(spark, small_root):
    diffs = [r.max_abs_diff for r in queries.save_and_reload_model(spark, small_root).collect()]
    assert diffs and max(diffs) <= 1e-9


def test_sweep_reports_k_topics_per_model(spark, small_root):
    rows = queries.sweep_topics(spark, small_root).collect()
    for k in (5, 10, 15):
        assert {r.topic for r in rows if r.k == k} == set(range(k))
    for k in (5, 10, 15):
        for topic in range(k):
            weights = [r.weight for r in sorted(rows, key=lambda r: r.rank) if r.k == k and r.topic == topic]
            assert all(0 < w <= 1 for w in weights)
            assert all(a >= b for a, b in zip(weights, weights[1:]))


def test_empty_mixture_for_all_zero_features(spark):
    # Made-up bags: article 4 holds only a term present in every bag, so its TF-IDF is zero.
    bags = spark.createDataFrame(
        [(1, ["court", "court", "judge", "news"]), (2, ["court", "goal", "news"]),
         (3, ["goal", "goal", "goal", "news"]), (4, ["news"])], "text_id bigint, lemmas array<string>")
    vocabulary = fe.fit_vocabulary(bags, 2)
    pipeline = fe.feature_pipeline(bags, fe.vocabulary_terms(vocabulary))
    vectors = fe.vector_features(pipeline, bags)
    model = tp.fit_topics(tp.training_set(vectors), 3, 20, seed=1)
    mixtures = {r.text_id: r.topics for r in tp.infer_topics(model, vectors).collect()}
    assert mixtures[4] == [0.0, 0.0, 0.0]
    assert abs(sum(mixtures[2]) - 1) < 1e-6


def test_planted_topics_are_recovered_from_counts(spark):
    # Made-up corpus: three disjoint 20-word vocabularies, 100 articles of 50 words from each.
    rng = random.Random(7)
    groups = [[f"g{g}w{i:02d}" for i in range(20)] for g in range(3)]
    rows = [(g * 1000 + j, sorted(rng.choice(groups[g]) for _ in range(50)))
            for g in range(3) for j in range(100)]
    bags = spark.createDataFrame(rows, "text_id bigint, lemmas array<string>")
    vocabulary = fe.fit_vocabulary(bags, 1).cache()
    pipeline = fe.feature_pipeline(bags, fe.vocabulary_terms(vocabulary), "count")
    train = tp.training_set(fe.vector_features(pipeline, bags), partitions=1)
    model = tp.fit_topics(train, 3, 100, seed=3, subsampling_rate=1.0, doc_concentration=[1.0, 0.5, 1 / 3])
    terms = tp.leading_terms(model, vocabulary, 10).collect()
    sources = [{r.term[:2] for r in terms if r.topic == k} for k in range(3)]
    assert all(len(s) == 1 for s in sources)
    assert set().union(*sources) == {"g0", "g1", "g2"}


def test_long_form_features_equal_ml_vectors(spark, small_root):
    bags = queries.lemma_bags(spark, small_root)
    vocabulary = fe.fit_vocabulary(bags, 2)
    terms = fe.vocabulary_terms(vocabulary)
    vectors = fe.vector_features(fe.feature_pipeline(bags, terms), bags).collect()
    tf = fe.term_frequencies(bags, vocabulary)
    long_form = fe.normalized_features(fe.tfidf_weights(tf, fe.inverse_document_frequency(vocabulary, bags)))
    expected = {(r.text_id, r.term_id): r.weight for r in long_form.collect()}
    got = {}
    for row in vectors:
        for index, value in zip(row.features.indices, row.features.values):
            if value != 0:
                got[(row.text_id, int(index))] = value
    assert got.keys() == expected.keys()
    assert np.allclose([got[k] for k in expected], [expected[k] for k in expected], atol=1e-12)


def test_fit_repeats_for_a_fixed_seed_and_partitioning(spark, small_root):
    bags = queries.lemma_bags(spark, small_root)
    vocabulary = fe.fit_vocabulary(bags, 2)
    pipeline = fe.feature_pipeline(bags, fe.vocabulary_terms(vocabulary))
    vectors = fe.vector_features(pipeline, bags).where(fe.sample_condition("text_id", 0.5, 0))
    runs = []
    for _ in range(2):
        train = tp.training_set(vectors, partitions=2)
        runs.append(tp.fit_topics(train, 4, 30, seed=11).topicsMatrix().toArray())
    assert np.allclose(runs[0], runs[1], atol=1e-9)
