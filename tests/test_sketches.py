"""Approximate cutoffs and distinct counts stay within their stated error."""

from topiclens.plans import queries


def test_approximate_cutoffs_within_rank_error(spark, data_root):
    root = str(data_root / "sf0.01")
    counts = sorted(r["count"] for r in queries.lemma_frequencies(spark, root).collect())
    n = len(counts)
    row = queries.frequency_cutoffs_approx(spark, root).first()
    assert row.lemmas == n
    for p, value in ((0.8, row.lo), (0.99, row.hi)):
        target = -(-int(round(p * n * 1e6)) // 1_000_000)
        ranks = [i + 1 for i, c in enumerate(counts) if c == value]
        assert ranks, "cutoff must be an observed count"
        assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_approximate_band_matches_its_cutoffs(spark, data_root):
    root = str(data_root / "sf0.01")
    cut = queries.frequency_cutoffs_approx(spark, root).first()
    band = {r.lemma for r in queries.frequency_band_approx(spark, root).collect()}
    expected = {r.lemma for r in queries.lemma_frequencies(spark, root).collect() if cut.lo < r["count"] < cut.hi}
    assert band == expected


def test_distinct_estimates_within_five_percent(spark, data_root):
    for folder in ("sf0.01", "odd"):
        root = str(data_root / folder)
        exact = queries.distinct_lemma_count(spark, root).first()
        estimate = queries.distinct_lemmas_approx(spark, root).first()
        for name in ("valid_lemmas", "filtered_lemmas"):
            assert abs(estimate[name] - exact[name]) <= 0.05 * exact[name]
