"""Small cases with known answers, built in the tests."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from topiclens.functions.formatting import four_decimals
from topiclens.functions.stats import pearson
from topiclens.operators import cleaning, features as fe, topics as tp, trends
from topiclens.sources import articles, metadata, scores


def test_frequency_cutoffs_and_band_on_counts_one_to_hundred(spark):
    freq = spark.createDataFrame([(f"l{i:03d}", i) for i in range(1, 101)], "lemma string, count bigint")
    cutoffs = cleaning.frequency_cutoffs(freq)
    assert tuple(cutoffs.first()) == (80, 99, 100)
    band = cleaning.frequency_band(freq, cutoffs).collect()
    assert sorted(r["count"] for r in band) == list(range(81, 99))
    kept = cleaning.retention(freq, cutoffs).first()
    assert (kept.kept, kept.total, kept.pct) == (18, 100, 18.0)


def test_approximate_cutoffs_stay_within_rank_error(spark):
    counts = list(range(1, 10001))
    freq = spark.createDataFrame([(f"l{i}", c) for i, c in enumerate(counts)], "lemma string, count bigint")
    row = cleaning.frequency_cutoffs(freq, relative_error=0.01).first()
    for p, value in ((0.8, row.lo), (0.99, row.hi)):
        target = -(-int(p * 10000 * 1000) // 1000)
        assert value in counts and abs(value - target) <= 0.01 * 10000


def test_retention_of_empty_frequencies_is_null(spark):
    freq = spark.createDataFrame([], "lemma string, count bigint")
    kept = cleaning.retention(freq, cleaning.frequency_cutoffs(freq)).first()
    assert (kept.kept, kept.total, kept.pct) == (0, 0, None)


def test_tfidf_example(spark):
    # Made-up bags with min_df 2: judge is dropped, news has IDF 0.
    bags = spark.createDataFrame(
        [(1, ["court", "court", "judge", "news"]), (2, ["court", "goal", "news"]),
         (3, ["goal", "goal", "goal", "news"]), (4, ["news"])], "text_id bigint, lemmas array<string>")
    vocabulary = fe.fit_vocabulary(bags, 2)
    assert [(r.term_id, r.term) for r in vocabulary.orderBy("term_id").collect()] == \
        [(0, "goal"), (1, "news"), (2, "court")]
    idf = {r.term: r.idf for r in fe.inverse_document_frequency(vocabulary, bags).collect()}
    assert idf["news"] == 0 and idf["court"] == pytest.approx(0.510826, abs=1e-6)
    tf = fe.term_frequencies(bags, vocabulary)
    normed = fe.normalized_features(fe.tfidf_weights(tf, fe.inverse_document_frequency(vocabulary, bags)))
    got = {(r.text_id, r.term): round(r.weight, 6) for r in normed.collect()}
    assert got == {(1, "court"): 1.0, (2, "court"): 0.707107, (2, "goal"): 0.707107, (3, "goal"): 1.0}


def test_empty_vocabulary_fails(spark):
    bags = spark.createDataFrame([(1, ["a"])], "text_id bigint, lemmas array<string>")
    with pytest.raises(fe.EmptyVocabularyError):
        fe.require_terms(fe.fit_vocabulary(bags, 200))


def test_sample_is_seeded_and_independent_of_partitioning(spark):
    bags = spark.range(20000).select(F.col("id").alias("text_id"), F.array(F.lit("x")).alias("lemmas"))
    first = {r.text_id for r in fe.sample_documents(bags.repartition(3), 0.5, 7).collect()}
    second = {r.text_id for r in fe.sample_documents(bags.repartition(11), 0.5, 7).collect()}
    assert first == second
    assert abs(len(first) - 10000) <= 4 * (20000 * 0.25) ** 0.5
    other = {r.text_id for r in fe.sample_documents(bags, 0.5, 8).collect()}
    assert other != first


def test_moving_average_counts_rows_not_months(spark):
    monthly = spark.createDataFrame([(2012, 1, 0.1), (2012, 2, 0.2), (2012, 4, 0.6), (2012, 5, 0.4)],
                                    "year int, month int, topic0 double")
    rows = trends.moving_average(monthly, ["topic0"], ["ma0"], 3).orderBy("year", "month").collect()
    assert [None if r.ma0 is None else round(r.ma0, 9) for r in rows] == [None, None, 0.3, 0.4]


def test_pearson_is_minus_one_or_null_on_constant(spark):
    df = spark.createDataFrame([(1.0, 3.0, 1.0), (2.0, 2.0, 1.0), (3.0, 1.0, 1.0)], "a double, b double, c double")
    row = df.agg(pearson("a", "b").alias("ab"), pearson("a", "c").alias("ac")).first()
    assert row.ab == pytest.approx(-1.0) and row.ac is None


def test_four_decimal_format_rounds_half_up(spark):
    df = spark.createDataFrame([(0.03125,), (0.06255,), (1.0,)], "w double")
    assert [r[0] for r in df.select(four_decimals(F.col("w"))).collect()] == ["0.0313", "0.0626", "1.0000"]


def test_topic_report_lines(spark):
    terms = spark.createDataFrame([(0, 1, "court", 0.03125), (0, 2, "judge", 0.02), (2, 1, "goal", 0.5)],
                                  "topic int, rank int, term string, weight double")
    lines = [tuple(r) for r in tp.topic_report_lines(terms).orderBy("line_no").collect()]
    assert lines == [(1, "Topic 0:"), (2, "0.0313*court + 0.0200*judge"), (3, "Topic 2:"), (4, "0.5000*goal")]


def test_metadata_lines(spark):
    # Made-up metadata lines, including malformed ones.
    header = ["textid\tnwords\tdate\tcountry\twebsite\turl\ttitle", "-----", ""]
    body = [
        "7\t310\t12-03-09\tUS\tExample Post\thttp://example.com/7\t\"Late\" ruling",
        "8\t95\t12-02-30\tKE\tExample Star\thttp://example.org/8\tRain",
        "9\t10\t2012-01-05\tKE\tS\tu\tt",
        "10\t12\t13-01-05",
        "11\tx\t13-01-05\tKE\tS\tu\tt",
        "12\t5\t13-01-05\tKE\tS\tu\t\textra",
        "7\t999\t12-03-10\tUS\tExample Post\thttp://example.com/7\tNew title",
    ]
    lines = spark.createDataFrame(
        [("a", i + 1, text) for i, text in enumerate(header + body)] + [("b", 1, header[0]), ("b", 2, "")],
        "shard string, line_no bigint, line string")
    parsed = metadata.parse_sources(lines).orderBy("text_id", "n_words").collect()
    assert [(r.text_id, r.n_words, r.pub_date, r.title) for r in parsed] == [
        (7, 310, datetime.date(2012, 3, 9), '"Late" ruling'), (7, 999, datetime.date(2012, 3, 10), "New title"),
        (12, 5, datetime.date(2013, 1, 5), "")]
    reasons = {(r.line_no, r.reason) for r in metadata.malformed_sources(lines).collect()}
    assert reasons == {(5, "bad_date"), (6, "bad_date"), (7, "short_line"), (8, "bad_number")}
    latest = metadata.article_metadata(lines).where("text_id = 7").first()
    assert latest.n_words == 999
    assert metadata.skip_preamble(lines, 3).where("shard = 'b'").count() == 0


def test_article_lines(spark):
    # Made-up article lines, including malformed ones.
    lines = spark.createDataFrame(
        [("s", 1, "@@7 <p> Judges ruled ."), ("s", 2, "@@8"), ("s", 3, "@@1234567890123 x"), ("s", 4, ""),
         ("s", 5, " stray"), ("s", 6, "@@9 ")], "shard string, line_no bigint, line string")
    assert [(r.text_id, r.text) for r in articles.parse_articles(lines).orderBy("text_id").collect()] == \
        [(7, " <p> Judges ruled ."), (9, " ")]
    assert articles.malformed_articles(lines).count() == 4


def test_country_scores(spark):
    lines = spark.createDataFrame([(1, "country,freedom"), (2, 'AA,"12,50"'), (3, "BB,"), (4, 'CC,"27.80"'),
                                   (5, 'AA,"9,5"')], "line_no bigint, line string")
    rows = [tuple(r) for r in scores.read_country_scores(lines).orderBy("line_no").collect()]
    assert rows == [(2, "AA", Decimal("12.50")), (3, "BB", None), (4, "CC", Decimal("27.80")),
                    (5, "AA", Decimal("9.50"))]
    latest = {r.country: r.freedom for r in scores.latest_scores(scores.read_country_scores(lines)).collect()}
    assert latest == {"AA": Decimal("9.50"), "CC": Decimal("27.80")}


def test_label_topics(spark):
    from topiclens.operators.profiles import label_topics
    df = spark.createDataFrame([("US", 0.1, 0.9)], "country string, topic0 double, topic1 double")
    assert label_topics(df, ["law", "sport"]).columns == ["country", "law", "sport"]


def test_metadata_upserts_are_idempotent_and_later_lines_win(spark):
    import tempfile
    from topiclens.plans import jobs
    table = tempfile.mkdtemp(prefix="meta-") + "/table"
    # Made-up metadata lines in two files; the second re-issues id 7.
    header = ["textid\tnwords\tdate\tcountry\twebsite\turl\ttitle", "-----", ""]
    first = spark.createDataFrame(
        [("a", i + 1, t) for i, t in enumerate(header + ["7\t1\t12-03-09\tUS\tS\tu\tOld", "8\t2\t12-03-10\tKE\tS\tu\tT"])],
        "shard string, line_no bigint, line string")
    second = spark.createDataFrame(
        [("b", i + 1, t) for i, t in enumerate(header + ["7\t5\t12-03-11\tUS\tS\tu\tNew"])],
        "shard string, line_no bigint, line string")
    jobs.upsert_article_metadata(first, table)
    jobs.upsert_article_metadata(second, table)
    once = sorted(tuple(r) for r in jobs.read_article_metadata(spark, table).collect())
    jobs.upsert_article_metadata(second, table)
    jobs.upsert_article_metadata(first, table)
    assert sorted(tuple(r) for r in jobs.read_article_metadata(spark, table).collect()) == once
    assert [(r[0], r[1], r[6]) for r in once] == [(7, 5, "New"), (8, 2, "T")]


@pytest.mark.parametrize("markers", ["true", "false"])
def test_metadata_upserts_keep_all_rows_after_pruning_and_without_success_markers(spark, tmp_path, markers):
    from topiclens.plans import jobs
    table = str(tmp_path / "table")
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", markers)
    try:
        for i in range(4):
            lines = ["textid", "-----", "", f"{i}\t1\t12-03-09\tUS\tS\tu\tMade up"]
            jobs.upsert_article_metadata(spark.createDataFrame(
                [(f"f{i}", n + 1, line) for n, line in enumerate(lines)],
                "shard string, line_no bigint, line string"), table)
            if i == 2:
                (tmp_path / "table" / "v00000").rename(tmp_path / "pruned-0")
                (tmp_path / "table" / "v00001").rename(tmp_path / "pruned-1")
        assert jobs.read_article_metadata(spark, table).count() == 4
    finally:
        hadoop.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


def test_an_id_followed_by_a_newline_is_not_a_number(spark):
    from topiclens.functions.text import is_id_number
    df = spark.createDataFrame([("7",), ("7\n",)], "v string")
    assert [r[0] for r in df.select(is_id_number(df.v)).collect()] == [True, False]


def test_shards_with_a_file_per_month_and_country(spark):
    from topiclens.sources.tokens import scan_corpus_shards
    df = spark.createDataFrame([("text/10-01-us.txt",), ("text/10-01-us/part-00000.txt",), ("text/10-us-ke/p",)],
                               "shard string")
    assert scan_corpus_shards(df).count() == 2


def test_malformed_tokens_fail_only_when_asked(spark):
    from topiclens.sources import quarantine
    tokens = spark.createDataFrame([(1, 1, "w", None, "nn1", "wlp/10-01-us/part-00000.txt")],
                                   "text_id bigint, seq bigint, word string, lemma string, pos string, shard string")
    malformed = quarantine.malformed_rows(tokens=tokens)
    quarantine.check_malformed(malformed)
    with pytest.raises(quarantine.MalformedInputError):
        quarantine.check_malformed(malformed, "fail")


def test_bags_in_band_equal_bags_of_kept_tokens(spark):
    filtered = spark.createDataFrame(
        [(1, "a"), (1, "a"), (1, "b"), (1, "z"), (2, "b"), (2, None), (3, "z"), (3, "z"), (4, "a")],
        "text_id bigint, lemma string")
    band = spark.createDataFrame([("a", 3), ("b", 2), ("c", 9)], "lemma string, count bigint")
    expected = cleaning.lemma_bags(cleaning.keep_lemmas(filtered, band))
    got = cleaning.bags_in_band(filtered, band)
    rows = sorted((r.text_id, r.lemmas) for r in got.collect())
    assert rows == sorted((r.text_id, r.lemmas) for r in expected.collect())
    assert rows == [(1, ["a", "a", "b"]), (2, ["b"]), (4, ["a"])]


def test_attach_text_is_the_same_with_or_without_a_bound(spark):
    from topiclens.operators import profiles
    from topiclens.operators.joins import BROADCAST_MAX_ROWS
    selected = spark.createDataFrame(
        [(1, datetime.date(2015, 1, 2), 0.9), (2, datetime.date(2015, 1, 3), 0.5), (5, None, 0.1)],
        "text_id bigint, pub_date date, share double")
    article_rows = spark.createDataFrame(
        [(1, "first"), (1, "first again"), (2, "second"), (3, "not selected")],
        "text_id bigint, text string")
    results = [sorted(tuple(r) for r in profiles.attach_text(selected, article_rows, bound).collect())
               for bound in (3, None, BROADCAST_MAX_ROWS + 1)]
    assert results[0] == results[1] == results[2] == [
        (1, datetime.date(2015, 1, 2), "first"), (1, datetime.date(2015, 1, 2), "first again"),
        (2, datetime.date(2015, 1, 3), "second")]
