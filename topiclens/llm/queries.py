"""The operators applied to whole tables; each takes (spark, folder of tables).

Tokenizer files are read from the folder that the environment variable
TOKENIZER_DIR names, which every executor must be able to read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from topiclens.llm import (bpe, compression, counts, infill, neighbours, packing, pages, phrases, quality, shingles,
                           suffixes, tokenfile, toxicity)
from topiclens.llm.tables import read
from topiclens.session import new_scratch_dir


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts per document, the rules it breaks, and whether it and its source may stay."""
    return quality.judge(read(spark, root, "documents"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once passages of 100 bytes seen earlier are cut out."""
    return suffixes.remove_repeats(read(spark, root, "documents"))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, root, "documents"), tokenizer("word_bpe_49k.json"))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, by a classifier trained on the labelled ones."""
    return toxicity.classify(read(spark, root, "documents"), read(spark, root, "labels"))


def link_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings with a cosine of 0.98 or more, and the groups they form."""
    return neighbours.near_vectors(read(spark, root, "embeddings"))


def write_and_read_token_file(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place and checksum in a token file written from all documents."""
    path = new_scratch_dir(spark, "tokens")
    tokenfile.write_token_file(read(spark, root, "documents"), tokenizer("byte_bpe_50k.json"), path)
    return tokenfile.read_token_file(spark, path)


def link_near_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share 80% of their five-word shingles, and the groups they form."""
    return shingles.near_copies(read(spark, root, "documents"))


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return bpe.encode_and_decode(read(spark, root, "documents"), tokenizer("byte_bpe_50k.json"))


def extract_page_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    return pages.extract_text(read(spark, root, "pages"))


def count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, starting from an empty cache."""
    return counts.count_tokens(read(spark, root, "documents"), tokenizer("word_bpe_49k.json"),
                               new_scratch_dir(spark, "counts"))


def make_infill_examples(spark: SparkSession, root: str) -> DataFrame:
    """Digests of one fill-in-the-middle example per document, and of the text restored from it."""
    return infill.digests(infill.fill_in_middle(read(spark, root, "documents")))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is good, by how well it compresses with good and bad passages."""
    return compression.classify(read(spark, root, "documents"), read(spark, root, "labels"))


def mine_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Each language's 2000 phrases whose words occur together most above chance."""
    return phrases.collocations(read(spark, root, "documents"))
