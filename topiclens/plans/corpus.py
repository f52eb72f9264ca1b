"""One corpus folder and the stages derived from it, built lazily.

``Corpus(spark, root)`` reads the token, metadata, article, stop-list and
score tables of ``root`` and exposes each stage of the chain as a
DataFrame.  Stages are plain lazy plans: Spark plans each query as a whole
and reuses shared exchanges inside it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from topiclens.operators import cleaning, profiles
from topiclens.session import new_scratch_dir
from topiclens.sources import articles, metadata, scores, stoplist, tokens
from topiclens.sources.stages import rewrite_stage
from topiclens.sources.tables import read_table


class Corpus:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    # inputs
    @cached_property
    def token_lines(self) -> DataFrame:
        return self.table("wlp_tokens")

    @cached_property
    def valid_tokens(self) -> DataFrame:
        return tokens.valid_tokens(self.token_lines)

    @cached_property
    def stop_list(self) -> DataFrame:
        return stoplist.read_stop_list(self.table("stop_lemmas"))

    @cached_property
    def source_lines(self) -> DataFrame:
        return self.table("source_lines")

    @cached_property
    def text_lines(self) -> DataFrame:
        return self.table("text_lines")

    @cached_property
    def metadata(self) -> DataFrame:
        return metadata.article_metadata(self.source_lines)

    @cached_property
    def articles(self) -> DataFrame:
        return articles.parse_articles(self.text_lines)

    @cached_property
    def country_scores(self) -> DataFrame:
        return scores.read_country_scores(self.table("press_lines"))

    # cleaning
    @cached_property
    def filtered_tokens(self) -> DataFrame:
        return cleaning.filter_tokens(self.valid_tokens, self.stop_list)

    @cached_property
    def lemma_frequencies(self) -> DataFrame:
        return cleaning.lemma_frequencies(self.valid_tokens, self.stop_list)

    @cached_property
    def cutoffs(self) -> DataFrame:
        return cleaning.frequency_cutoffs(self.lemma_frequencies)

    @cached_property
    def band(self) -> DataFrame:
        """Stored, so that its size is known and a small band is broadcast to the token scan."""
        band = cleaning.frequency_band(self.lemma_frequencies, self.cutoffs)
        return rewrite_stage(band, new_scratch_dir(self.spark, "band"))

    @cached_property
    def kept_lemmas(self) -> DataFrame:
        return cleaning.keep_lemmas(self.filtered_tokens, self.band)

    @cached_property
    def bags(self) -> DataFrame:
        return cleaning.bags_in_band(self.filtered_tokens, self.band)

    # analysis over the deterministic stand-in mixtures
    @cached_property
    def stand_in_mixtures(self) -> DataFrame:
        return profiles.stand_in_mixtures(self.bags)

    @cached_property
    def attached(self) -> DataFrame:
        return profiles.attach_metadata(self.stand_in_mixtures, self.metadata)

    @cached_property
    def country_profile(self) -> DataFrame:
        return profiles.topics_by_country(self.attached)

    @cached_property
    def monthly(self) -> DataFrame:
        return profiles.topics_by_month(self.attached)
