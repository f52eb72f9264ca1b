"""Token ids on disk as directly addressable codes.

Each id is split into chunks of eight bits.  Level 0 holds the lowest chunk
of every id, level 1 the next chunk of those ids that need one, and so on; a
bitmap on each level marks the ids that continue.  How many bits are set
before a position tells where its next chunk lies, and a directory of counts
every 512 bits makes that a constant step.  So any token can be read without
decoding its neighbours.

A token file is a Parquet table of segments.  A segment holds whole documents
in ascending doc_id order with their codes, and can be read by itself.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topiclens.llm.bpe import encoder
from topiclens.llm.tables import texts

#: A segment is closed once it holds this many ids; one longer document makes a longer segment.
SEGMENT_IDS = 1 << 20
#: Bytes of bitmap between two entries of the rank directory.
RANK_STEP = 64
SEGMENTS = "shard int, segment int, n_ids long, doc_ids array<bigint>, ends array<bigint>, codes binary"


def pack(ids: np.ndarray) -> bytes:
    """The codes of an array of unsigned 32-bit ids."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 255
        bitmap = np.packbits(more, bitorder="little")
        bitmap = np.pad(bitmap, (0, -len(bitmap) % RANK_STEP))
        ones = np.bitwise_count(bitmap).reshape(-1, RANK_STEP).sum(axis=1, dtype=np.uint64)
        ranks = np.concatenate([[0], np.cumsum(ones)[:-1]]).astype("<u8") if len(ones) else np.zeros(0, "<u8")
        levels.append(struct.pack("<Q", len(rest)) + (rest & 255).astype(np.uint8).tobytes()
                      + bitmap.tobytes() + ranks.tobytes())
        if not more.any():
            return struct.pack("<B", len(levels)) + b"".join(levels)
        rest = rest[more] >> 8


class Codes:
    """Random and whole access to packed ids."""

    def __init__(self, data: bytes):
        self.levels, at = [], 1
        for _ in range(data[0]):
            (n,) = struct.unpack_from("<Q", data, at)
            steps = -(-n // (8 * RANK_STEP))
            chunks = np.frombuffer(data, np.uint8, n, at + 8)
            bitmap = np.frombuffer(data, np.uint8, steps * RANK_STEP, at + 8 + n)
            ranks = np.frombuffer(data, "<u8", steps, at + 8 + n + steps * RANK_STEP)
            self.levels.append((chunks, bitmap, ranks))
            at += 8 + n + steps * (RANK_STEP + 8)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        """The id at position ``i``, from one chunk per level."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for depth, (chunks, bitmap, ranks) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * depth
            byte, bit = divmod(i, 8)
            if not bitmap[byte] >> bit & 1:
                break
            block = byte // RANK_STEP
            before = np.bitwise_count(bitmap[block * RANK_STEP:byte]).sum(dtype=np.int64)
            i = int(ranks[block]) + int(before) + (int(bitmap[byte]) & ((1 << bit) - 1)).bit_count()
        return value

    def all(self) -> np.ndarray:
        """Every id, level by level."""
        values = None
        for chunks, bitmap, _ in reversed(self.levels):
            level = chunks.astype("<u4")
            if values is not None:
                level[np.unpackbits(bitmap, count=len(chunks), bitorder="little").astype(bool)] |= values << 8
            values = level
        return values


def write_token_file(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 0) -> None:
    """Encode every whole text, end each with ``end_id`` and write the segments to ``path``.

    A null text counts as empty and leaves only the end id.  Documents with a
    null doc_id come first; repeated ids stand together, ordered by text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, shard, segment = encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        names, ends, held, total = [], [], [], 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "segment": segment, "n_ids": total, "doc_ids": names, "ends": ends,
                "codes": pack(ids)}], schema=schema)

        for batch in batches:
            for name, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = bpe.encode(text.as_py()) + end_id.to_bytes(4, "little")
                held.append(ids)
                total += len(ids) // 4
                names.append(name.as_py())
                ends.append(total)
                if total >= SEGMENT_IDS:
                    yield close()
                    names, ends, held, total, segment = [], [], [], 0, segment + 1
        if names:
            yield close()
        bpe.rest()

    schema = pa.schema([("shard", pa.int32()), ("segment", pa.int32()), ("n_ids", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("codes", pa.binary())])
    (texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, SEGMENTS).write.parquet(path))


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token file: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it in the file's order.
    """
    segments = spark.read.schema(SEGMENTS).parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                at = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids, ends = Codes(at["codes"]).all(), [0, *at["ends"]]
                n = len(at["ends"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([at["shard"]] * n, pa.int32()), pa.array([at["segment"]] * n, pa.int32()),
                     pa.array(at["doc_ids"], pa.int64()), pa.array(ends[:-1], pa.int64()),
                     pa.array(np.diff(ends), pa.int64()),
                     pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())],
                    names=["shard", "segment", "doc_id", "within", "n_tokens", "ids_crc32"])

    documents = segments.mapInArrow(
        run, "shard int, segment int, doc_id long, within long, n_tokens long, ids_crc32 long")
    # Segments count up inside their shard, and shards among each other, so neither window holds more than one level.
    sizes = segments.select("shard", "segment", "n_ids")
    shards = sizes.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("shard_start"))
    inside = Window.partitionBy("shard").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.withColumn("inside", F.coalesce(F.sum("n_ids").over(inside), F.lit(0))).join(shards, "shard")
              .select("shard", "segment", (F.col("shard_start") + F.col("inside")).alias("segment_start")))
    return documents.join(starts, ["shard", "segment"]).select(
        "doc_id", (F.col("segment_start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
