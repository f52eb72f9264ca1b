"""Quality rules on documents and on the hosts they come from.

A document fails by itself if it is too short or mostly repeats itself.  The
failures are also counted per host.  A host with few documents says little,
so its failure rate is drawn towards that of all hosts by a beta prior fitted
to the hosts themselves; a host that fails even then takes its other
documents with it.  Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclens.llm.tables import WORD_BREAKS, staged

SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _blank(text: Column) -> Column:
    for char in WORD_BREAKS[1:]:
        text = F.replace(text, F.lit(char), F.lit(" "))
    return text


def signals(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """Add a struct column ``into`` with the counts of each whole text.

    word_chars counts characters in words, n_symbols those of ``#*$%&|<>``,
    n_dup_lines lines that hold a word and equal an earlier line, and
    n_repeat_words the words inside any three-word window that occurs at least
    twice.  A null or empty text has zeros.
    """
    # Each step is a column of its own, so that Spark computes it once.
    steps = [f"__{into}_{i}" for i in range(5)]
    spaced, words, lines, windows, repeated = steps
    word = F.col(words)
    df = docs.withColumn(spaced, _blank(F.coalesce(text, F.lit(""))))
    df = df.withColumn(words, F.array_remove(F.split(spaced, " "), ""))
    df = df.withColumn(lines, F.filter(F.split(F.coalesce(text, F.lit("")), "\n"),
                                       lambda line: F.btrim(line, F.lit(WORD_BREAKS)) != ""))
    df = df.withColumn(windows, F.sort_array(F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda first, i: F.struct(F.concat_ws(" ", first, F.get(word, i + 1), F.get(word, i + 2)).alias("w"),
                                  i.alias("i")))))
    window = F.col(windows)
    same = lambda x, i: F.coalesce(x["w"] == F.get(window, i)["w"], F.lit(False))
    df = df.withColumn(repeated, F.sort_array(F.transform(
        F.filter(windows, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"])))
    starts = F.col(repeated)
    # A repeated window adds three words, or fewer if the next one starts inside it.
    covered = F.aggregate(
        F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return df.withColumn(into, F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.replace(spaced, F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
        F.regexp_count(F.coalesce(text, F.lit("")), F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"))).drop(*steps)


def fails(quality: Column, min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    return ((quality["n_words"] < min_words)
            | (100 * quality["n_repeat_words"] > max_repeat_percent * quality["n_words"]))


def host_failure_rates(judged: DataFrame) -> DataFrame:
    """host, n, failed and the shrunk failure rate, from rows with host and base_failed.

    The prior has the mean of all documents and the concentration that
    explains how far host rates differ beyond chance (method of moments).
    """
    hosts = (judged.where(F.col("host").isNotNull()).groupBy("host")
             .agg(F.count("*").alias("n"), F.count_if("base_failed").alias("failed")))
    prior = hosts.agg(
        (F.sum("failed") / F.sum("n")).alias("mean"),
        F.var_pop(F.col("failed") / F.col("n")).alias("spread"),
        F.avg(1 / F.col("n")).alias("noise"))
    chance = F.col("mean") * (1 - F.col("mean"))
    between = F.greatest(F.col("spread") - chance * F.col("noise"), chance * 1e-6)
    weight = F.when(chance > 0, F.greatest(chance / between - 1, F.lit(1.0))).otherwise(F.lit(1.0))
    prior = prior.select("mean", weight.alias("weight"))  # always one row
    return hosts.join(F.broadcast(prior)).select(
        "host", "n", "failed",
        ((F.col("failed") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))).alias("failure_rate"))


def judge(docs: DataFrame, host: str = "source", max_host_failure: float = 0.5) -> DataFrame:
    """doc_id, the counts, base_failed, the host's failure rate and kept, one row per row of ``docs``.

    A document without a host is judged by itself alone.
    """
    rows = signals(docs.select("doc_id", F.col(host).alias("host"), "text"))
    # The verdicts need every document's counts first; the stored table holds no text.
    rows = staged(rows.select("doc_id", "host", "quality.*", fails(F.col("quality")).alias("base_failed")), "quality")
    rates = host_failure_rates(rows).select("host", F.col("failure_rate").alias("host_failure_rate"))
    return rows.join(rates, "host", "left").select(
        "doc_id", *SIGNALS, "base_failed", "host_failure_rate",
        (~F.col("base_failed") & (F.coalesce("host_failure_rate", F.lit(0.0)) <= max_host_failure)).alias("kept"))


def keep_good(docs: DataFrame, host: str = "source", max_host_failure: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns; repeated rows and null ids are kept apart."""
    mark = "__quality"
    marked = signals(docs, into=mark).withColumn(mark, fails(F.col(mark)))
    stored = staged(marked, "judged")  # text included: one pass over it instead of two
    rates = host_failure_rates(stored.select(F.col(host).alias("host"), F.col(mark).alias("base_failed")))
    # Stored, so that its size is known and Spark broadcasts it only if it is small.
    bad = staged(rates.where(F.col("failure_rate") > max_host_failure).select(F.col("host").alias("__host")), "hosts")
    return (stored.where(~F.col(mark)).join(bad, F.col(host) == F.col("__host"), "left_anti").select(*docs.columns))
