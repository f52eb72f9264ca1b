"""Streaming jobs: two arrivals with a restart between them equal the batch results."""

import os
import tempfile
from datetime import date
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.compare import rows_of
from topiclens.operators import cleaning, topics
from topiclens.plans import jobs
from topiclens.plans.corpus import Corpus
from topiclens.sources import metadata as metadata_source
from topiclens.sources import stoplist, tokens
from topiclens.sources.tables import read_table
from topiclens.streaming import metadata as metadata_stream
from topiclens.streaming import mixtures as mixture_stream
from topiclens.streaming import profiles as profile_stream
from topiclens.streaming import tokens as token_stream
from topiclens.streaming.common import run, write_batch
from topiclens.streaming.keyed import article_bucket, merge_batch, read_keyed


@pytest.fixture(scope="module")
def root(data_root):
    return str(data_root / "odd")


def scratch():
    return tempfile.mkdtemp(prefix="stream-", dir=os.environ.get("TMPDIR", "/tmp"))


def arrive_in_two_waves(df, landing):
    cut = sorted(r.shard for r in df.select("shard").distinct().collect())
    middle = cut[len(cut) // 2]
    df.where(F.col("shard") < middle).write.mode("append").parquet(landing)
    yield
    df.where(F.col("shard") >= middle).write.mode("append").parquet(landing)
    yield


def test_clean_tokens_and_counts_survive_a_restart(spark, root):
    base = scratch()
    table = read_table(spark, root, "wlp_tokens")
    stop = stoplist.read_stop_list(read_table(spark, root, "stop_lemmas"))
    for _ in arrive_in_two_waves(table, f"{base}/landing"):
        run(token_stream.start_clean_tokens(spark, f"{base}/landing", stop, f"{base}/clean",
                                            f"{base}/quarantine", f"{base}/ck-clean"))
        run(token_stream.start_lemma_frequencies(spark, f"{base}/landing", stop, f"{base}/counts",
                                                 f"{base}/ck-counts"))
    valid = tokens.valid_tokens(table)
    assert rows_of(token_stream.read_clean_tokens(spark, f"{base}/clean").collect()) == \
        rows_of(cleaning.filter_tokens(valid, stop).collect())
    assert rows_of(token_stream.read_lemma_frequencies(spark, f"{base}/counts").collect()) == \
        rows_of(cleaning.lemma_frequencies(valid, stop).collect())


def test_replayed_batch_replaces_its_output(spark):
    base = scratch()
    first = spark.createDataFrame([("a", 1)], "lemma string, count bigint")
    write_batch(first, f"{base}/t", 0)
    write_batch(first, f"{base}/t", 0)
    assert spark.read.parquet(f"{base}/t").count() == 1


def test_metadata_upserts_equal_the_keyed_table(spark, root):
    base = scratch()
    lines = read_table(spark, root, "source_lines")
    for _ in arrive_in_two_waves(lines, f"{base}/landing"):
        for query in metadata_stream.start_article_metadata(spark, f"{base}/landing", f"{base}/meta",
                                                            f"{base}/quarantine", f"{base}/ck"):
            run(query)
    got = metadata_stream.read_article_metadata(spark, f"{base}/meta")
    assert rows_of(got.collect()) == rows_of(metadata_source.article_metadata(lines).collect())


def test_an_article_split_over_batches_gets_the_mixture_of_all_its_terms(spark, data_root):
    base = scratch()
    corpus = Corpus(spark, str(data_root / "sf0.001"))
    paths = jobs.StagePaths(f"{base}/chain")
    bags = jobs.clean_corpus_to_bags(corpus.token_lines, corpus.stop_list, paths)
    jobs.build_topic_features(bags, paths, min_df=2)
    jobs.train_topic_models(spark, paths, ks=(4,), max_iter=20).collect()
    model, vocabulary = PipelineModel.load(paths.model(4)), spark.read.parquet(paths.vocabulary)
    for half in (0, 1):
        corpus.token_lines.where(F.col("seq") % 2 == half).write.mode("append").parquet(f"{base}/landing")
        for query in mixture_stream.start_article_topics(spark, f"{base}/landing", corpus.stop_list, vocabulary, model,
                                                         f"{base}/mixtures", f"{base}/quarantine", f"{base}/ck"):
            run(query)
    got = {r.text_id: r for r in mixture_stream.read_article_topics(spark, f"{base}/mixtures").collect()}
    terms = {r.text_id: r.n for r in corpus.filtered_tokens.join(vocabulary, F.col("lemma") == F.col("term"), "left")
             .groupBy("text_id").agg(F.count("term").alias("n")).collect()}
    assert {i: r.terms for i, r in got.items()} == terms
    batch = {r.text_id: r.topics for r in topics.infer_topics(model, bags).collect()}
    assert batch and max(abs(a - b) for i, t in batch.items() for a, b in zip(t, got[i].topics)) < 1e-6
    assert all(sum(r.topics) == pytest.approx(1 if r.terms else 0, abs=1e-6) for r in got.values())
    malformed = corpus.token_lines.count() - corpus.valid_tokens.count()
    assert spark.read.parquet(f"{base}/quarantine").count() == malformed


def test_profiles_follow_tokens_and_metadata_in_any_order(spark, data_root):
    base = scratch()
    corpus = Corpus(spark, str(data_root / "sf0.001"))
    paths = jobs.StagePaths(f"{base}/chain")
    bags = jobs.clean_corpus_to_bags(corpus.token_lines, corpus.stop_list, paths)
    jobs.build_topic_features(bags, paths, min_df=2)
    jobs.train_topic_models(spark, paths, ks=(4,), max_iter=20).collect()
    model, vocabulary = PipelineModel.load(paths.model(4)), spark.read.parquet(paths.vocabulary)
    lines = read_table(spark, str(data_root / "sf0.001"), "source_lines")
    moved = corpus.metadata.orderBy("text_id").first()
    # Made up for this test: a later line that moves one article to another country and month.
    later = spark.createDataFrame([("zz", 1, f"{moved.text_id}\t5\t15-03-09\tXX\tsite\turl\ttitle")],
                                  "shard string, line_no bigint, line string")
    halves = [corpus.token_lines.where(F.col("seq") % 2 == half) for half in (0, 1)]
    for tokens_now, lines_now in ((halves[0], lines.limit(0)), (halves[1].limit(0), lines), (halves[1], later)):
        tokens_now.write.mode("append").parquet(f"{base}/tokens")
        lines_now.write.mode("append").parquet(f"{base}/lines")
        for query in profile_stream.start_topic_profiles(
                spark, f"{base}/tokens", f"{base}/lines", corpus.stop_list, vocabulary, model, 4, f"{base}/table",
                f"{base}/quarantine", f"{base}/ck"):
            run(query)
    got = {(r.country, r.month_start): r for r in profile_stream.read_topic_profiles(spark, f"{base}/table", 4).collect()}
    everyone = corpus.filtered_tokens.select("text_id").distinct().join(bags, "text_id", "left").withColumn(
        "lemmas", F.coalesce("lemmas", F.array().cast("array<string>")))
    metadata = metadata_source.article_metadata(lines.union(later.select(lines.columns)))
    want = {}
    for r in topics.infer_topics(model, everyone).join(metadata, "text_id").collect():
        want.setdefault((r.country, r.pub_date.replace(day=1)), []).append(r.topics)
    assert ("XX", date(2015, 3, 1)) in want
    assert {key: r.articles for key, r in got.items()} == {key: len(rows) for key, rows in want.items()}
    for key, rows in want.items():
        assert got[key].zero_articles == sum(not any(r) for r in rows)
        for i in range(4):
            assert got[key][f"topic{i}"] == pytest.approx(sum(r[i] for r in rows) / len(rows), abs=1e-6)


def test_keyed_table_holds_one_row_per_key_after_each_batch(spark):
    table, schema = f"{scratch()}/t", "text_id bigint, v string"

    def merge(batch_id, *rows):
        merge_batch(spark.createDataFrame(rows, schema), table, batch_id, ["text_id"], article_bucket(), schema)
        return sorted(map(tuple, read_keyed(spark, table, schema).collect()))

    assert read_keyed(spark, table, schema).count() == 0
    assert merge(0, (1, "a"), (2, "b"), (10**11, "c")) == [(1, "a"), (2, "b"), (10**11, "c")]
    assert merge(1, (2, "B"), (3, None)) == [(1, "a"), (2, "B"), (3, None), (10**11, "c")]
    assert merge(1, (2, "again"),) == [(1, "a"), (2, "B"), (3, None), (10**11, "c")]  # a finished batch changes nothing
    rewritten = [p.name for p in Path(table, "data", "1").iterdir() if p.name.startswith("bucket=")]
    assert len(rewritten) == 1  # the block of ids 0 to 4095 alone


def test_a_batch_without_rows_writes_no_buckets(spark):
    table, schema = f"{scratch()}/table", "text_id bigint, n bigint"
    for batch_id, rows in enumerate([[], [(1, 1)], []]):
        merge_batch(spark.createDataFrame(rows, schema), table, batch_id, ["text_id"], article_bucket(), schema)
    assert [tuple(r) for r in read_keyed(spark, table, schema).collect()] == [(1, 1)]
    assert [p.name for p in Path(table, "data").iterdir()] == ["1"]
