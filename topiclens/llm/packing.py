"""Best-fit packing of tokenized documents into training sequences.

The plan is made from the histogram of piece lengths, which has at most one
entry per length however many documents there are: lengths descend, and each
goes to the open sequences with the least room that still holds it, many
sequences at a time.  A piece then takes the slot planned for its rank among
the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiclens.llm.bpe import encoder
from topiclens.llm.tables import staged, texts

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long")


def cut_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """The pieces of every document, each numbered among those of its length in its task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, task, seen = encoder(tokenizer_path), TaskContext.get().partitionId(), {}
        for batch in batches:
            rows = []
            for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = bpe.encode(text.as_py()) + end_id.to_bytes(4, "little")
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    part = ids[4 * start:4 * (start + capacity)]
                    length = len(part) // 4
                    seen[length] = seen.get(length, -1) + 1
                    rows.append((name, piece, start, length, zlib.crc32(part), task, seen[length]))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)], schema=schema)
        bpe.rest()

    whole, small = pa.int64(), pa.int32()
    schema = pa.schema([("doc_id", whole), ("piece", small), ("start", whole), ("length", whole),
                        ("ids_crc32", whole), ("task", small), ("place", whole)])
    return texts(docs).mapInArrow(run, PIECES)


def plan(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over counts.

    Each row is a run of slots: length, rank of its first piece, first
    sequence, offset there, and how many pieces each sequence takes.
    """
    runs, room, open_runs, sequences = [], [], {}, 0  # open_runs: free ids -> [(first sequence, sequences)]

    def free(left: int, first: int, count: int) -> None:
        if left and count:
            if left not in open_runs:
                insort(room, left)
                open_runs[left] = []
            open_runs[left].append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(room, length)
            if at < len(room):
                space = room[at]
                first, count = open_runs[space].pop()
                if not open_runs[space]:
                    del open_runs[space], room[at]
            else:
                space, first, count = capacity, sequences, -(-left // (capacity // length))
                sequences += count
            each = space // length
            filled = min(count, left // each)
            if filled:
                runs.append((length, rank, first, capacity - space, each))
                free(space - each * length, first, filled)
                rank, left = rank + filled * each, left - filled * each
            if filled < count and left:  # fewer than ``each`` are left: they share one sequence
                runs.append((length, rank, first + filled, capacity - space, each))
                free(space - left * length, first + filled, 1)
                filled, left = filled + 1, 0
            free(space, first + filled, count - filled)
    return np.array(runs, np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` ids.

    Returns per piece: doc_id, piece, start, length, ids_crc32, sequence_id
    and offset.  A document is its ids and ``end_id``; only one longer than a
    sequence is cut.  A null text counts as empty and is the end id alone.
    Rows with a null or repeated doc_id are packed like any other.
    """
    # The plan and the ranks must see the same rows, so the pieces are stored once.
    pieces = staged(cut_pieces(docs, tokenizer_path, capacity, end_id), "pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    histogram = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = plan(histogram, capacity)
    rank_bits = 62 - capacity.bit_length()  # what a length leaves of a number for the rank: 2^50 pieces at 2048 ids
    keys = (runs[:, 0] << rank_bits) + runs[:, 1]
    order = np.argsort(keys)
    keys, runs = keys[order], runs[order]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            run = runs[np.searchsorted(keys, (length << rank_bits) + rank, side="right") - 1]
            nth = rank - run[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(run[:, 2] + nth // run[:, 4]),
                 pa.array(run[:, 3] + nth % run[:, 4] * length)],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    ranked = pieces.join(before, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("place")).alias("rank"))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")
