"""Profiles, coherence, clusters, trends and keywords against direct calculations on small made-up rows."""

import datetime
import itertools
import math
import random
import statistics
from collections import Counter, defaultdict

import pytest

from topiclens.operators import features, keywords, profiles, topics, trends
from topiclens.plans import fitted, jobs
from topiclens.plans.corpus import Corpus
from topiclens.plans.jobs import StagePaths

K = 3


def mixtures_with_metadata(spark, n=300):
    """Mixtures over three topics, some all zero, with dates that leave one month without any article."""
    r = random.Random(5)
    rows, meta = [], []
    for i in range(n):
        weights = [r.random() for _ in range(K)]
        rows.append((i, [0.0] * K if i % 17 == 0 else [w / sum(weights) for w in weights]))
        month = r.choice([1, 2, 3, 5, 6, 7, 8, 9])
        meta.append((i + 3, datetime.date(2012, month, r.randint(1, 28)), r.choice(["US", "GB", "us", "KE", "IN", "NZ"])))
    return (spark.createDataFrame(rows, "text_id bigint, topics array<double>"),
            spark.createDataFrame(meta, "text_id bigint, pub_date date, country string"))


@pytest.fixture(scope="module")
def joined(spark):
    mixtures, metadata = mixtures_with_metadata(spark)
    return profiles.attach_metadata(mixtures, metadata, columns=("pub_date", "country")).collect()


def test_mixture_profiles_obey_their_laws(spark, joined, tmp_path):
    paths = StagePaths(str(tmp_path))
    found = fitted.mixture_profiles(*mixtures_with_metadata(spark), paths, K).collect()
    groups = defaultdict(list)
    for r in joined:
        groups["country", r.country].append(r.topic)
        groups["month", f"{r.pub_date:%Y-%m}"].append(r.topic)
    assert {(r.grain, r.value) for r in found} == groups.keys()
    for r in found:
        members = groups[r.grain, r.value]
        shares = [r[f"topic{i}"] for i in range(K)]
        assert (r.articles, r.zero_articles) == (len(members), sum(not any(m) for m in members))
        assert shares == pytest.approx([statistics.fmean(m[i] for m in members) for i in range(K)])
        assert sum(shares) == pytest.approx(1 - r.zero_articles / r.articles)
    for i in range(K):
        sums = [sum(r.articles * r[f"topic{i}"] for r in found if r.grain == grain) for grain in ("country", "month")]
        assert sums[0] == pytest.approx(sums[1])
    assert spark.read.parquet(paths.country_profile).count() == 6
    assert spark.read.parquet(paths.monthly_series).select("year", "month").distinct().count() == 8


def leading_terms(spark):
    rows = [(t, rank, f"{word}{t}", 0.5 / rank) for t in range(K) for rank, word in ((1, "first"), (2, "second"))]
    return spark.createDataFrame(rows, "topic int, rank int, term string, weight double")


def test_fitted_trends_follow_from_the_monthly_shares(spark, tmp_path):
    paths = StagePaths(str(tmp_path))
    fitted.mixture_profiles(*mixtures_with_metadata(spark), paths, K)
    monthly = spark.read.parquet(paths.monthly_series)
    rows = fitted.topic_trends(monthly, leading_terms(spark), paths, ["law"], k=K).collect()
    shares = {(datetime.date(r.year, r.month, 1), t): r[f"topic{t}"] for r in monthly.collect() for t in range(K)}
    assert {(r.month_start, r.topic): r.share for r in rows} == shares
    assert {(r.topic, r.label) for r in rows} == {(0, "law"), (1, "first1"), (2, "first2")}
    for t in range(K):
        series = sorted((r for r in rows if r.topic == t), key=lambda r: r.month_start)
        assert [r.smoothed for r in series[:2]] == [None, None]
        for i in range(2, len(series)):
            assert series[i].smoothed == pytest.approx(statistics.fmean(r.share for r in series[i - 2:i + 1]))
    for r in spark.read.parquet(paths.topic_correlation).collect():
        months = sorted(m for m, t in shares if t == 0)
        assert r.r == pytest.approx(statistics.correlation(*([shares[m, t] for m in months] for t in (r.a, r.b))))


def test_coherence_equals_a_direct_count(spark):
    r = random.Random(8)
    words = [f"w{i}" for i in range(12)] + ["always"]
    bags = [sorted([*r.choices(words[:12], k=r.randint(0, 9)), "always"]) for _ in range(80)]
    lists = {("tfidf", 5, 0): ["w3", "w1", "always", "w7"], ("tfidf", 5, 1): ["w2", "never"], ("count", 10, 0): ["w4"],
             ("count", 10, 1): ["w1", "w2", "w9", "w11"]}
    terms = spark.createDataFrame([(*key, i + 1, w) for key, listed in lists.items() for i, w in enumerate(listed)],
                                  "weighting string, k int, topic int, rank int, term string")
    got = topics.topic_coherence(terms, spark.createDataFrame(enumerate(bags), "text_id int, lemmas array<string>"),
                                 ["weighting", "k"]).collect()

    def share(*wanted):
        return sum(all(w in bag for w in wanted) for bag in bags) / len(bags)

    def pair(a, b):
        both = share(a, b)
        return -1 if both == 0 else 1 if both == 1 else math.log(both / share(a) / share(b)) / -math.log(both)

    assert {(x.weighting, x.k, x.topic): x.terms for x in got} == lists
    for x in got:
        pairs = [pair(a, b) for a, b in itertools.combinations(x.terms, 2)]
        assert x.coherence == (pytest.approx(statistics.fmean(pairs)) if pairs else None)


def test_shifts_need_both_sides_and_survive_empty_months(spark):
    rows = [(datetime.date(2012, m, 5 + i), [0.5, 0.1 * i + (0.4 if m >= 6 else 0.0)])
            for m in (1, 2, 3, 5, 6, 7, 8, 12) for i in range(2)]
    attached = spark.createDataFrame(rows, "pub_date date, topic array<double>")
    got = {(r.month_start.month, r.topic): r for r in trends.topic_event_shifts(attached, k=2).collect()}
    assert {m for m, _ in got} == {4, 5, 6, 7, 8, 10}  # nothing was published from September to November
    assert all(r.score is None for (_, topic), r in got.items() if topic == 0)  # the first topic never changes
    for m in (4, 5, 6, 7, 8, 10):
        before = [t[1] for d, t in rows if m - 3 <= d.month < m]
        after = [t[1] for d, t in rows if m <= d.month < m + 3]
        error = math.sqrt(statistics.variance(before) / len(before) + statistics.variance(after) / len(after))
        assert (got[m, 1].articles_before, got[m, 1].articles_after) == (len(before), len(after))
        assert got[m, 1].score == pytest.approx((statistics.fmean(after) - statistics.fmean(before)) / error)


def test_keywords_of_a_known_case(spark):
    counts = spark.createDataFrame(
        [("US", "b", 10), ("US", "a", 10), ("US", "c", 80), ("GB", "c", 80), ("GB", "d", 20)],
        "country string, lemma string, count bigint")
    got = [tuple(r) for r in keywords.country_keywords(counts, 1).orderBy("country").collect()]
    assert got == [("GB", 1, "d", 20, 0, pytest.approx(2 * 20 * math.log(2))),
                   ("US", 1, "a", 10, 0, pytest.approx(2 * 10 * math.log(2)))]  # b ties with a


def test_balanced_quota_is_the_largest_that_fits():
    r = random.Random(1)
    for _ in range(300):
        sizes = [r.randint(1, 30) for _ in range(r.randint(1, 8))]
        half = sum(sizes) // 2
        fits = [c for c in range(1, 40) if sum(min(c, s) for s in sizes) <= half]
        want = max(fits, default=1)
        got = features.balanced_quota(sizes)
        assert [min(got, s) for s in sizes] == [min(want, s) for s in sizes]


def test_balanced_sample_takes_the_quota_from_each_group(spark):
    rows = [(i, "big" if i % 10 else r) for i, r in enumerate(["small", None, "one"] * 700)]
    rows = [row for row in rows if row[1] != "one" or row[0] == 20]
    documents = spark.createDataFrame(rows, "text_id bigint, country string").repartition(5)
    sizes = Counter(country for _, country in rows)
    for quota in (1, 60, 500, 10_000):
        drawn = features.balanced_sample(documents, "country", quota, seed=3).collect()
        assert len({r.text_id for r in drawn}) == len(drawn)
        assert Counter(r.country for r in drawn) == {c: min(n, quota) for c, n in sizes.items()}
        again = features.balanced_sample(documents.repartition(2), "country", quota, seed=3).collect()
        assert sorted(r.text_id for r in again) == sorted(r.text_id for r in drawn)


def test_topics_are_paired_one_to_one_with_the_most_terms_in_common(spark):
    r = random.Random(6)
    for _ in range(20):
        shared = [[r.randint(0, 10) for _ in range(5)] for _ in range(5)]
        pairing = topics.best_pairing(shared)
        assert sorted(pairing) == list(range(5))
        assert sum(row[c] for row, c in zip(shared, pairing)) == max(
            sum(shared[i][c] for i, c in enumerate(p)) for p in itertools.permutations(range(5)))
    base = leading_terms(spark)
    other = base.withColumn("topic", (base.topic + 1) % K)
    assert {(m.topic, m.match, m.shared) for m in topics.topic_matches(base, other).collect()} == {(0, 1, 2), (1, 2, 2), (2, 0, 2)}


def test_balanced_model_and_repeated_fits_on_a_corpus(spark, data_root, tmp_path):
    corpus, built = Corpus(spark, str(data_root / "sf0.001")), StagePaths(str(tmp_path / "built"))
    bags = jobs.clean_corpus_to_bags(corpus.token_lines, corpus.stop_list, built)
    jobs.build_topic_features(bags, built, min_df=2)
    rows = fitted.balanced_topic_model(built, corpus.metadata, StagePaths(str(tmp_path / "run")), K, max_iter=10).collect()
    articles = bags.join(corpus.metadata, "text_id").count()
    assert sum(r.articles for r in rows) == articles and all(r.training_articles >= 1 for r in rows)
    assert sum(r.training_articles for r in rows) <= max(articles // 2, len(rows))
    assert all(0.5 < sum(r[f"topic{i}"] for i in range(K)) < 1 + 1e-6 for r in rows)
    training, vocabulary = topics.training_set(spark.read.parquet(built.features)), spark.read.parquet(built.vocabulary)
    base = topics.leading_terms(topics.fit_topics(training, K, 10, seed=0), vocabulary, 10)
    found = fitted.topic_stability(training, vocabulary, base, K, seeds=(0, 7), max_iter=10).collect()
    for run in (1, 2):
        matched = [r for r in found if r.run == run]
        assert sorted(r.topic for r in matched) == sorted(r.match for r in matched) == list(range(K))
        assert all(r.shared == len(set(r.terms) & set(r.match_terms)) for r in matched)
    assert all(r.shared == 10 for r in found if r.run == 1)  # the same seed gives the same topics
