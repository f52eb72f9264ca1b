"""Command-line entry points for the batch jobs, for ``spark-submit`` or ``python -m topiclens``.

Inputs are either a folder of corpus tables (``--corpus``) or raw text files
(``--token-files``, ``--stop-files``, ``--metadata-files``, ``--text-files``).
Tokens and texts may also be imported first, from files named by year, month
and country below ``--files``; the later stages use them if nothing else is
given.  Every stage is written below ``--out``:

    import    files -> token and article tables by year, month and country, printed report
    clean     tokens -> quarantine, lemma frequencies, bags
    features  bags -> vocabulary, feature pipeline, vectors, long form
    train     vectors -> models/k=K for each --k, printed topic report
    infer     bags + models/k=K -> mixtures
    profiles  mixtures + metadata -> country profile, monthly series
    select    mixtures + metadata + text -> top articles of one country and topic
    analyze   all of the above in one run, with a freshly fitted model
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from topiclens.operators import features
from topiclens.plans import jobs
from topiclens.session import build_session
from topiclens.sources import articles, delivery, metadata, stoplist, tokens
from topiclens.sources.tables import read_table

DEFAULT_COUNTRY = "US"


def _tokens(spark: SparkSession, args) -> DataFrame:
    if args.token_files:
        return tokens.read_token_files(spark, args.token_files)
    if not args.corpus:
        return delivery.imported_tokens(spark, jobs.StagePaths(args.out).imported)
    return read_table(spark, args.corpus, "wlp_tokens")


def _stop_list(spark: SparkSession, args) -> DataFrame:
    if args.stop_files:
        return stoplist.read_stop_list_files(spark, args.stop_files)
    return stoplist.read_stop_list(read_table(spark, args.corpus, "stop_lemmas"))


def _metadata(spark: SparkSession, args) -> DataFrame:
    lines = metadata.read_metadata_files(spark, args.metadata_files) if args.metadata_files \
        else read_table(spark, args.corpus, "source_lines")
    return metadata.article_metadata(lines, args.header_lines)


def _texts(spark: SparkSession, args) -> DataFrame:
    country = args.country or DEFAULT_COUNTRY
    if not args.corpus and not args.text_files:
        return delivery.imported_articles(spark, jobs.StagePaths(args.out).imported, country=country)
    lines = articles.read_article_files(spark, args.text_files) if args.text_files \
        else read_table(spark, args.corpus, "text_lines")
    return jobs.country_articles(lines, country)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="topiclens", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("command", choices=["import", "clean", "features", "train", "infer", "profiles", "select", "analyze"])
    p.add_argument("--out", required=True, help="folder for the stage tables and models")
    p.add_argument("--corpus", help="folder of corpus tables")
    p.add_argument("--files", help="folder of corpus files named wlp/YY-MM-cc.txt and text/YY-MM-cc.txt")
    p.add_argument("--year", type=int, help="import this year only")
    p.add_argument("--month", type=int, help="import this month only")
    p.add_argument("--token-files", help="glob of tab-separated token files")
    p.add_argument("--stop-files", help="stop-list file or folder of part files")
    p.add_argument("--metadata-files", help="glob of metadata files")
    p.add_argument("--text-files", help="glob of article text files (one country's shards)")
    p.add_argument("--header-lines", type=int, default=3)
    p.add_argument("--min-df", type=int, default=features.DEFAULT_MIN_DF)
    p.add_argument("--k", type=int, action="append", help="topic count; repeat for a sweep (default 10)")
    p.add_argument("--iterations", type=int, default=1000)
    p.add_argument("--seed", type=int, default=0)
    p.add_argument("--sample-fraction", type=float, default=0.5)
    p.add_argument("--country", help="import this country only; or the country to select articles of (default US)")
    p.add_argument("--topic", type=int, default=8)
    p.add_argument("--n", type=int, default=1000)
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = build_session()
    paths = jobs.StagePaths(args.out)
    ks = tuple(args.k or [10])
    if args.command == "import":
        report = delivery.import_corpus(spark, args.files, paths.imported, args.year, args.month, args.country)
        report.orderBy("kind", "year", "month", "country").show(10_000, truncate=False)
    elif args.command == "clean":
        jobs.clean_corpus_to_bags(_tokens(spark, args), _stop_list(spark, args), paths)
    elif args.command == "features":
        jobs.build_topic_features(spark.read.parquet(paths.bags), paths, args.min_df)
    elif args.command == "train":
        jobs.train_topic_models(spark, paths, ks, args.iterations, args.seed, args.sample_fraction).collect()
    elif args.command == "infer":
        jobs.infer_article_topics(spark.read.parquet(paths.bags), paths.model(max(ks)), paths)
    elif args.command == "profiles":
        jobs.country_and_month_profiles(spark.read.parquet(paths.mixtures), _metadata(spark, args), paths, max(ks))
    elif args.command == "select":
        jobs.save_top_articles(spark.read.parquet(paths.mixtures), _metadata(spark, args), _texts(spark, args), paths,
                               args.country or DEFAULT_COUNTRY, args.topic, args.n)
    elif args.command == "analyze":
        jobs.corpus_topic_analysis(_tokens(spark, args), _stop_list(spark, args), _metadata(spark, args),
                                   paths, max(ks), args.seed, args.min_df, args.iterations)


if __name__ == "__main__":
    main()
