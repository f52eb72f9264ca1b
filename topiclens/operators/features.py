"""Document-term features: vocabulary, term counts, IDF, TF-IDF, unit length.

Two equal representations are built from the same lemma bags:

* long form ``(text_id, term_id, term, weight)`` with joins and aggregates,
  for inspection and SQL checks, never materialising a dense vector;
* Spark ML sparse vectors (``CountVectorizerModel`` over the fitted
  vocabulary, ``IDF``, ``Normalizer``), the input of the topic model.

The vocabulary is capped at ``max_size`` terms, so it is the one table
here with a proven size bound; it is broadcast to every join.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IDF, CountVectorizerModel, Normalizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_MIN_DF = 200
MAX_VOCABULARY = 262144
DEFAULT_MIN_DF_GRID = (1, 2, 5, 10, 20, 50, 100, 200, 500)


class EmptyVocabularyError(ValueError):
    """Raised when no term reaches min_df; continuing would fit a model on nothing."""


def bag_term_counts(bags: DataFrame) -> DataFrame:
    """(text_id, term, tf): how often each lemma occurs in each bag."""
    return (bags.select("text_id", F.explode("lemmas").alias("term"))
            .groupBy("text_id", "term").agg(F.count("*").alias("tf")))


def term_document_stats(bags: DataFrame) -> DataFrame:
    """(term, df, count): bags containing the term, and its entries over all bags."""
    return bag_term_counts(bags).groupBy("term").agg(
        F.count("*").alias("df"), F.sum("tf").alias("count"))


def fit_vocabulary(bags: DataFrame, min_df: int = DEFAULT_MIN_DF,
                   max_size: int = MAX_VOCABULARY) -> DataFrame:
    """Terms in at least ``min_df`` bags, most frequent first, ties by term; ids from 0.

    The order is total, so term ids are stable across runs and partitionings.
    The top-``max_size`` selection keeps at most max_size rows per task
    before the final merge; ids are numbered on that bounded result.
    """
    order = [F.desc("count"), F.asc("term")]
    ranked = (term_document_stats(bags).where(F.col("df") >= min_df)
              .orderBy(*order).limit(max_size))
    return ranked.select(
        (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("term_id"),
        "term", "count", "df")


def require_terms(vocabulary: DataFrame) -> DataFrame:
    if vocabulary.isEmpty():
        raise EmptyVocabularyError("no term reaches min_df; lower min_df or add documents")
    return vocabulary


def term_frequencies(bags: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Long-form document-term matrix: (text_id, term_id, term, tf); unknown terms ignored."""
    terms = F.broadcast(vocabulary.select("term_id", "term"))
    return bag_term_counts(bags).join(terms, "term").select("text_id", "term_id", "term", "tf")


def inverse_document_frequency(vocabulary: DataFrame, bags: DataFrame) -> DataFrame:
    """(term_id, term, df, idf) with idf = ln((N + 1) / (df + 1)), N = number of bags."""
    n_bags = bags.select(F.count("*")).scalar()
    idf = F.log((n_bags + F.lit(1.0)) / (F.col("df") + F.lit(1.0)))
    return vocabulary.select("term_id", "term", "df", idf.alias("idf"))


def tfidf_weights(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """(text_id, term_id, term, weight = tf * idf); zero weights are kept."""
    weights = F.broadcast(idf.select("term_id", "idf"))
    return tf.join(weights, "term_id").select(
        "text_id", "term_id", "term", (F.col("tf") * F.col("idf")).alias("weight"))


def normalized_features(tfidf: DataFrame) -> DataFrame:
    """Each article's weights divided by its Euclidean norm; zero vectors give no rows.

    The norm is a window sum over one article's terms, so a group is never
    larger than one article's vocabulary.
    """
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("text_id")))
    return (tfidf.withColumn("norm", norm)
            .where((F.col("norm") > 0) & (F.col("weight") != 0))
            .select("text_id", "term_id", "term", (F.col("weight") / F.col("norm")).alias("weight")))


def sample_condition(text_id: Column | str = "text_id", fraction: float = 0.5, seed: int = 0) -> Column:
    """Bernoulli draw from a hash of (seed, text_id): independent of partitioning."""
    column = F.col(text_id) if isinstance(text_id, str) else text_id
    unit = F.pmod(F.xxhash64(F.lit(seed), column), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return unit < F.lit(float(fraction))


def sample_documents(bags: DataFrame, fraction: float = 0.5, seed: int = 0) -> DataFrame:
    """The articles drawn for training: each bag independently with probability ``fraction``."""
    return bags.where(sample_condition("text_id", fraction, seed)).select("text_id")


def balanced_quota(sizes: list[int], fraction: float = 0.5) -> int:
    """The largest number of documents to take from each group so that all together are at most ``fraction`` of them.

    Smaller groups give all they have.  Every group gives one at least.
    """
    allowed, left = int(sum(sizes) * fraction), len(sizes)
    for size in sorted(sizes):  # groups below the quota give everything; the others share what is left
        if size * left > allowed:
            break
        allowed, left = allowed - size, left - 1
    return max(1, allowed // left) if left else max(sizes, default=1)


def balanced_sample(documents: DataFrame, group: str, quota: int, seed: int = 0, key: str = "text_id") -> DataFrame:
    """``documents`` with exactly min(quota, size) rows of each group, drawn without replacement.

    Documents are drawn in the order of a hash of seed and key, so the same
    input gives the same sample.  Counting them in 4096 ranges of the hash
    first shows which ranges are taken whole; only the range in which the
    quota is reached must be sorted, so a group that holds most documents
    doesn't end up in one task.
    """
    drawn = documents.withColumn("draw", F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 40)))
    span = F.shiftright("draw", 28)
    spans = drawn.groupBy(group, span.alias("span")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy(group).orderBy("span")) - F.col("n")
    rest = spans.select(F.col(group).alias("of"), "span", "n", (F.lit(quota) - before).alias("rest")).where("rest > 0")
    taken = drawn.join(rest, F.col(group).eqNullSafe(F.col("of")) & (span == F.col("span")))
    whole = taken.where("n <= rest").select(*documents.columns)
    order = Window.partitionBy(group, "span").orderBy("draw", key)
    part = taken.where("n > rest").withColumn("at", F.row_number().over(order)).where("at <= rest")
    return whole.unionByName(part.select(*documents.columns))


def vocabulary_size_by_min_df(bags: DataFrame, thresholds=DEFAULT_MIN_DF_GRID,
                              max_size: int = MAX_VOCABULARY) -> DataFrame:
    """Terms surviving each candidate min_df (capped at max_size), from one aggregation."""
    levels = sorted({int(t) for t in thresholds})
    stats = term_document_stats(bags)
    counts = stats.agg(*[
        F.least(F.count_if(F.col("df") >= t), F.lit(max_size)).alias(f"n{t}") for t in levels])
    stacked = ", ".join(f"{t}, n{t}" for t in levels)
    return counts.select(F.expr(f"stack({len(levels)}, {stacked}) AS (min_df, terms)")) \
        .select(F.col("min_df").cast("int"), F.col("terms").cast("bigint"))


# ------------------------------------------------------------ ML vectors
def vocabulary_terms(vocabulary: DataFrame) -> list[str]:
    """The vocabulary in term-id order (at most max_size strings: model-sized)."""
    return [row.term for row in vocabulary.orderBy("term_id").select("term").collect()]


def feature_pipeline(bags: DataFrame, terms: list[str], weighting: str = "tfidf") -> PipelineModel:
    """Fitted stages from a bag column ``lemmas`` to a vector column ``features``.

    ``tfidf``: counts over the fixed vocabulary, IDF fitted on all bags,
    unit Euclidean length.  ``count``: raw counts, which recover planted
    topics far better on small corpora.
    """
    counts_output = "features" if weighting == "count" else "tf"
    counter = CountVectorizerModel.from_vocabulary(terms, inputCol="lemmas", outputCol=counts_output)
    if weighting == "count":
        return PipelineModel(stages=[counter])
    if weighting != "tfidf":
        raise ValueError(f"unknown weighting {weighting!r}")
    idf = IDF(inputCol="tf", outputCol="tfidf").fit(counter.transform(bags))
    return PipelineModel(stages=[counter, idf, Normalizer(inputCol="tfidf", outputCol="features", p=2.0)])


def vector_features(pipeline: PipelineModel, bags: DataFrame) -> DataFrame:
    """(text_id, features): one sparse vector per bag."""
    return pipeline.transform(bags).select("text_id", "features")
