"""A toxicity classifier on character n-grams.

A word is the bag of its character n-grams, so a misspelling shares most of
its vectors with the word it hides.  The n-gram vectors are averaged over the
text and go into a linear softmax; vectors and softmax are trained jointly.
Because both steps are linear, a trained model gives each n-gram one number,
and scoring a text is a mean of those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclens.llm.tables import slices, texts

N_GRAMS = (3, 4, 5)
BUCKETS = 1 << 18
DIMENSIONS = 8
#: At most so many labelled documents of each class are used for training.
TRAIN_PER_CLASS = 1000
#: Standard errors by which an n-gram's share of documents must differ between the classes.
SIGNIFICANCE = 4
#: The score of every text if the labels teach nothing; below one half, so that no document counts as toxic then.
UNTAUGHT = 0.25
#: Scoring holds some 70 bytes for each byte of text, so a slice is small beside what a worker needs anyway.
SLICE_BYTES = 1 << 19
ODD = np.uint64(0x9E3779B97F4A7C15)

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[:33] = 32  # white space and control characters all end a word


def n_gram_buckets(data: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each n-gram inside a word starts, and its bucket; a word's edges count as blanks."""
    if len(data) < n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    windows = len(data) - n + 1
    key = np.zeros(windows, np.uint64)
    for i in range(n):
        key = (key << np.uint64(8)) | data[i:i + windows]
    blanks = np.concatenate([[0], np.cumsum(data == 32)])
    inner = blanks[n - 1:windows + n - 1] - blanks[1:windows + 1] == 0  # a blank only at either edge
    at = np.flatnonzero(inner)
    hashed = (key[at] * np.uint64(8) + np.uint64(n)) * ODD
    return at, (hashed >> np.uint64(46)).astype(np.int64) % BUCKETS


def text_bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in lower case with blanks around each, and where each starts."""
    data = _FOLD[np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)]
    return data, np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]).astype(np.int64)


def telling(column: np.ndarray, label: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which n-grams occur in clearly more documents of one class than chance explains."""
    toxic = np.bincount(column, label, BUCKETS)
    found = np.bincount(column, minlength=BUCKETS)
    share = found / len(y)
    error = np.sqrt(share * (1 - share) * (1 / y.sum() + 1 / (1 - y).sum()))
    return np.abs(toxic / y.sum() - (found - toxic) / (1 - y).sum()) > SIGNIFICANCE * error


def train(texts: list[str], labels: list[int], epochs: int = 60, rate: float = 0.5, seed: int = 0) -> np.ndarray:
    """One weight per n-gram bucket, the last entry being the bias.

    Without labels of both classes, or an n-gram that tells them apart, only
    the bias is set and every score is UNTAUGHT.
    """
    y = np.array(labels, np.float64)
    weights = np.zeros(BUCKETS + 1)
    weights[-1] = np.log(UNTAUGHT / (1 - UNTAUGHT))
    if len(set(labels)) < 2:
        return weights
    rows, columns, values = [], [], []
    for row, text in enumerate(texts):
        data, _ = text_bytes([text.encode()])
        found = np.concatenate([n_gram_buckets(data, n)[1] for n in N_GRAMS])
        bucket, count = np.unique(found, return_counts=True)
        rows.append(np.full(len(bucket), row))
        columns.append(bucket)
        values.append(count / max(len(found), 1))
    row, column, value = map(np.concatenate, (rows, columns, values))
    keep = telling(column, y[row], y)[column]
    row, column, value = row[keep], column[keep], value[keep]
    if not len(row):
        return weights
    used, column = np.unique(column, return_inverse=True)
    by_column = np.argsort(column, kind="stable")
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (len(used), DIMENSIONS))
    softmax = random.normal(0, 0.1, (DIMENSIONS, 2))
    bias = np.zeros(2)
    wanted = np.stack([1 - y, y], axis=1)
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))[:, None] / len(y)
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (vectors, softmax, bias)]

    row_c, value_r, value_c = row[by_column], value[:, None].astype(np.float32), value[by_column, None].astype(np.float32)
    row_ends, column_starts = np.searchsorted(row, np.arange(len(y) + 1)), np.searchsorted(column[by_column],
                                                                                           np.arange(len(used)))
    filled = np.diff(row_ends) > 0
    for step in range(1, epochs + 1):
        mean = np.zeros((len(y), DIMENSIONS))
        mean[filled] = np.add.reduceat(vectors.astype(np.float32)[column] * value_r, row_ends[:-1][filled])
        logits = mean @ softmax + bias
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (p / p.sum(axis=1, keepdims=True) - wanted) * balance
        back = (error @ softmax.T).astype(np.float32)
        gradients = [np.add.reduceat(back[row_c] * value_c, column_starts), mean.T @ error, error.sum(axis=0)]
        for parameter, gradient, (first, second) in zip((vectors, softmax, bias), gradients, state):  # Adam
            first += 0.1 * (gradient - first)
            second += 0.001 * (gradient ** 2 - second)
            parameter -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-10)
    weights[used] = vectors @ (softmax[:, 1] - softmax[:, 0])
    weights[-1] = bias[1] - bias[0]
    return weights


def score_texts(texts: list[bytes], weights: np.ndarray) -> np.ndarray:
    """The probability of the toxic class for each text."""
    data, starts = text_bytes(texts)
    total, count = np.zeros(len(texts)), np.zeros(len(texts))
    for n in N_GRAMS:
        at, bucket = n_gram_buckets(data, n)
        edges = np.searchsorted(at, starts)
        sums = np.concatenate([[0], np.cumsum(weights[bucket])])
        total += sums[edges[1:]] - sums[edges[:-1]]
        count += np.diff(edges)
    return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + weights[-1], -500, 500)))


def labelled_sample(docs: DataFrame, labels: DataFrame) -> tuple[list[str], list[int]]:
    """A bounded training set: each class's documents with the smallest hashes of their ids.

    Held-out documents, those whose crc32(doc_id) is divisible by 5, are
    never taken, nor are documents whose labels contradict each other.
    """
    known = (labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("other"))
             .where("toxic = other"))
    picked = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_PER_CLASS)
              for c in (0, 1)]
    chosen = picked[0].union(picked[1]).select("doc_id", "toxic")  # 2 * TRAIN_PER_CLASS rows at most
    rows = texts(docs).join(F.broadcast(chosen), "doc_id").select("text", "toxic").collect()
    rows.sort()
    return [r.text for r in rows], [r.toxic for r in rows]


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the score of each whole text; a null text is scored as the empty one."""
    from pyspark.sql.types import DoubleType, StructType

    sent = docs.sparkSession.sparkContext.broadcast(weights)  # 2 MB, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, SLICE_BYTES):
                found = [(t.as_py() or "").encode() for t in part.column(text)]
                yield part.append_column(pa.field(into, pa.float64()), pa.array(score_texts(found, sent.value)))

    return docs.mapInArrow(run, StructType([*docs.schema.fields]).add(into, DoubleType()))


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.5) for every row of ``docs``."""
    weights = train(*labelled_sample(docs, labels))
    return score(texts(docs), weights).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that aren't predicted toxic, with their own columns."""
    mark = "__toxicity"
    weights = train(*labelled_sample(docs, labels))
    return score(docs, weights, into=mark).where(F.col(mark) < 0.5).select(*docs.columns)
