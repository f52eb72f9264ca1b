"""Fits that don't depend on each other run at the same time, on partitions that don't multiply with the corpus."""

import threading

import pytest
from pyspark.ml.linalg import Vectors

from topiclens.operators import topics
from topiclens.plans import fitted, jobs, models
from topiclens.plans.jobs import StagePaths

WORDS = ["tax", "vote", "goal", "match"]


@pytest.fixture
def training(spark):
    rows = [(i, Vectors.dense([3.0, 2.0, 0.0, 0.0] if i % 2 else [0.0, 0.0, 2.0, 3.0])) for i in range(40)]
    return topics.training_set(spark.createDataFrame(rows, ["text_id", "features"]))


@pytest.fixture
def meeting(monkeypatch):
    """Makes each fit wait until as many have begun as the test says."""
    def expect(fits: int) -> None:
        barrier, fit = threading.Barrier(fits), topics.fit_topics

        def wait_and_fit(*args, **settings):
            barrier.wait(timeout=60)
            return fit(*args, **settings)
        monkeypatch.setattr(topics, "fit_topics", wait_and_fit)
    return expect


def test_repeated_fits_run_together(spark, training, meeting):
    vocabulary = spark.createDataFrame(enumerate(WORDS), "term_id int, term string")
    base = topics.leading_terms(topics.fit_topics(training, 2, 5), vocabulary, 2)
    meeting(2)
    found = fitted.topic_stability(training, vocabulary, base, k=2, seeds=(0, 3), max_iter=5).collect()
    assert sorted((r.run, r.topic) for r in found) == [(1, 0), (1, 1), (2, 0), (2, 1)]
    assert all(r.shared == 2 for r in found if r.run == 1)  # results keep the order of the seeds


def test_models_of_all_topic_counts_are_fitted_together(spark, meeting, tmp_path):
    paths = StagePaths(str(tmp_path))
    bags = spark.createDataFrame([(i, WORDS[:2] if i % 2 else WORDS[2:]) for i in range(40)], "text_id int, lemmas array<string>")
    jobs.build_topic_features(bags, paths, min_df=1)
    meeting(2)
    terms = jobs.train_topic_models(spark, paths, ks=(2, 3), max_iter=5).collect()
    assert {(r.k, r.topic) for r in terms} == {(2, 0), (2, 1), (3, 0), (3, 1), (3, 2)}
    assert all(models.is_saved(spark, paths.model(k)) for k in (2, 3))


def test_training_partitions_hardly_grow_with_the_corpus():
    assert [topics.training_partitions(n) for n in (0, 1, 1000, 2500)] == [1, 1, 1, 3]
    assert topics.training_partitions(12_000) == topics.training_partitions(750_000) == 12
    assert topics.training_partitions(5_000_000) == 50
