"""Token counts with a cache keyed by content.

The cache is a table of (content digest, tokenizer digest, count).  A text is
encoded only if its content has no count for this version of the tokenizer,
once for all its copies, and the new counts are appended.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.llm.bpe import encoder
from topiclens.llm.tables import texts

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"


def tokenizer_digest(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def drops_blanks(path: str) -> bool:
    """Whether the tokenizer turns each run of white space into one blank by itself."""
    if not path.endswith(".json"):
        return False
    with open(path, encoding="utf-8") as file:
        steps = (json.load(file)["normalizer"] or {}).get("normalizers", [])
    return any(s.get("type") == "Replace" and s["pattern"].get("Regex") == r"\s+" for s in steps)


def normalised(text: Column, path: str) -> Column:
    """The text in a form that has the same count: runs of blanks shortened where they don't matter."""
    return F.regexp_replace(F.btrim(text), " {2,}", " ") if drops_blanks(path) else text


def count_texts(path: str, texts: Iterator[str]) -> Iterator[int]:
    if path.endswith(".json"):
        bpe = encoder(path)
        for text in texts:
            yield len(bpe.encode(text)) // 4
    else:
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=path)
        for text in texts:
            yield len(pieces.encode(text, num_threads=1, add_bos=False, add_eos=False))


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The counts stored so far; none if the table doesn't exist yet."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    exists = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)
    return spark.read.schema(CACHE_SCHEMA).parquet(path) if exists else spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every row of ``docs``.

    A null text counts as empty: 0 bytes and 0 tokens.  Rows with a null or
    repeated doc_id are counted like any other.  Two runs at once may store
    the same count twice, so the cache is read with its repeats removed.
    """
    spark = docs.sparkSession
    version = tokenizer_digest(tokenizer_path)
    rows = texts(docs).withColumn("text_form", normalised(F.col("text"), tokenizer_path))
    rows = rows.withColumn("content", F.unhex(F.sha2("text_form", 256)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.array(count_texts(tokenizer_path, (t.as_py() for t in batch.column("text"))), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("content"), pa.array([version] * len(counts)), counts],
                names=["content", "tokenizer", "n_tokens"])
        if tokenizer_path.endswith(".json"):
            encoder(tokenizer_path).rest()

    stored = read_cache(spark, cache_path).where(F.col("tokenizer") == version)
    distinct = rows.groupBy("content").agg(F.any_value("text_form").alias("text"))
    misses = distinct.join(stored.select("content"), "content", "left_anti")
    misses.mapInArrow(run, CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    counts = (read_cache(spark, cache_path).where(F.col("tokenizer") == version)
              .groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))
    return (rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content")
            .join(counts, "content")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
