"""A quality classifier that has no features: it compares how well a text compresses.

Two zstandard dictionaries are filled with passages of good and of bad
labelled texts.  A text like the good ones takes fewer bytes with the first
dictionary than with the second.  The difference, per byte of text, goes
through a logistic curve fitted on other labelled texts, which turns it into
the share of good texts to expect at that difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from topiclens.llm.tables import slices, texts

#: At most so many labelled documents of each class give a passage to its dictionary, and as many set the curve.
SAMPLE_PER_CLASS = 1000
PASSAGE_CHARS = 500
#: Texts are compressed in pieces of this size, so that a long one is compared with the dictionaries to its end.
PIECE_BYTES = 4096
LEVEL = 6
#: Added to each text's length, so that a few bytes more or less decide nothing about a short one.
EXTRA_BYTES = 200
#: The score of every text if the labels teach nothing: above one half, so that no document counts as bad then.
UNTAUGHT = 0.75
SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class Model:
    """Passages of both classes and the logistic curve over the difference; no passages if nothing was learnt."""
    good: bytes = b""
    bad: bytes = b""
    slope: float = 0.0
    offset: float = float(np.log(UNTAUGHT / (1 - UNTAUGHT)))


@lru_cache(maxsize=4)
def _compressor(passages: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(passages, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False)


def difference(text: bytes, good: bytes, bad: bytes) -> float:
    """Bytes saved by the good passages over the bad ones, per byte of text; 0 for an empty text."""
    with_good, with_bad = _compressor(good).compress, _compressor(bad).compress
    saved = 0
    for start in range(0, len(text), PIECE_BYTES):
        piece = text[start:start + PIECE_BYTES]
        saved += len(with_bad(piece)) - len(with_good(piece))
    return saved / (len(text) + EXTRA_BYTES)


def differences(docs: DataFrame, good: bytes, bad: bytes, into: str = "difference") -> DataFrame:
    """The columns of ``docs`` but for ``text``, and the difference of each whole text."""
    sent = docs.sparkSession.sparkContext.broadcast((good, bad))  # SAMPLE_PER_CLASS passages each
    kept = [f for f in docs.schema.fields if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        good, bad = sent.value
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                found = [difference(t.as_py().encode(), good, bad) for t in part.column("text")]
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), pa.array(found, pa.float64())],
                                                 names=[*(f.name for f in kept), into])

    return docs.mapInArrow(run, StructType([*kept]).add(into, DoubleType()))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learnt from: those with crc32(doc_id) = 1 modulo 3."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def logistic_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the weighted logistic regression of ``y`` on one variable, by Newton's method."""
    scale = x.std() or 1.0
    columns = np.stack([x / scale, np.ones(len(x))], axis=1)
    found = np.zeros(2)
    ridge = np.diag([1e-3, 1e-3])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(columns @ found, -30, 30)))
        gradient = columns.T @ (weight * (y - p)) - ridge @ found
        curvature = (columns * (weight * p * (1 - p))[:, None]).T @ columns + ridge
        step = np.clip(np.linalg.solve(curvature, gradient), -2, 2)
        found += step
        if np.abs(step).max() < 1e-9:
            break
    return float(found[0] / scale), float(found[1])


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fill the dictionaries and fit the curve, on different documents of a bounded sample.

    Each class's sample holds the documents with the smallest hashes of their
    ids; documents that are held out or have contradicting labels are left
    out.  The driver gets one passage of PASSAGE_CHARS from some of them, and
    two numbers from the others.  The curve weighs the classes as they are
    among all usable labels.
    """
    known = (labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
             .where("quality = other").select("doc_id", "quality"))
    totals = {r.quality: r["count"] for r in known.groupBy("quality").count().collect()}
    if len(totals) < 2:
        return Model()
    order = F.xxhash64("doc_id")
    picked = [known.where(F.col("quality") == c).orderBy(order, "doc_id").limit(2 * SAMPLE_PER_CLASS) for c in (0, 1)]
    chosen = picked[0].union(picked[1])  # 4 * SAMPLE_PER_CLASS rows at most
    sample = texts(docs).where(F.col("text") != "").join(F.broadcast(chosen), "doc_id")
    teaches = F.xxhash64("doc_id", F.lit("passage")) % 2 == 0
    room = F.greatest(F.char_length("text") - PASSAGE_CHARS, F.lit(0)) + 1
    passage = F.substring("text", (F.pmod(order, room) + 1).cast("int"), F.lit(PASSAGE_CHARS))
    rows = sorted(sample.where(teaches).select("quality", "doc_id", passage.alias("passage")).collect())
    bad, good = ("\n".join(r.passage for r in rows if r.quality == c).encode() for c in (0, 1))
    if min(len(bad), len(good)) < 8:  # the shortest content that a dictionary can have
        return Model()
    size = min(len(bad), len(good))  # the class with more passages must not win by their number
    bad, good = bad[:size], good[:size]
    scored = differences(sample.where(~teaches).select("quality", "text"), good, bad).collect()
    x, y = np.array([r.difference for r in scored]), np.array([r.quality for r in scored], float)
    if len(set(y)) < 2:
        return Model()
    weight = np.where(y == 1, totals[1] / y.sum(), totals[0] / (1 - y).sum()) * len(y) / sum(totals.values())
    slope, offset = logistic_curve(x, y, weight)
    return Model(good, bad, slope, offset) if slope > 0 else Model()


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score): the probability that each text is good."""
    rows = texts(docs)
    if not model.good:
        return rows.select("doc_id", F.lit(UNTAUGHT).alias("score"))
    logit = F.col("difference") * model.slope + model.offset
    return differences(rows, model.good, model.bad).select("doc_id", (1 / (1 + F.exp(-logit))).alias("score"))


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1, good, from a score of 0.5) for every row of ``docs``.

    A null text counts as empty, and an empty text scores as one that both
    dictionaries fit equally.  Rows that repeat an id each give a row, a null
    id stays null.  If the labels hold only one class, or teach nothing, every
    score is UNTAUGHT.
    """
    return score(docs, train(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
