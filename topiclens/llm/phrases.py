"""Phrases whose words occur together far more often than chance explains.

Each task turns the texts it reads into shards: the words of one language as
numbers, with a break wherever a phrase can't go on.  A shard gets a small
full-text index: its places sorted by the words that follow, and for each
place the word in front of it.  Places that start with the same phrase form
one interval.  An interval is widened to the left through the word in front,
and to the right by splitting it where the next word changes, so all phrases
up to a given length are listed with their counts without looking at any text
again.

The shards' counts are summed by phrase.  A phrase can't be frequent unless
its pairs of words are, so the shards first list their pairs in short form,
each is told which of its own are frequent in the whole language, and it goes
on with those alone.  Nothing that grows with the corpus is broadcast or held
by one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclens.llm.tables import staged

#: Text that goes into one shard; only a single longer document makes it larger.
SHARD_BYTES = 4 << 20
#: Words in the corpus for each part that the pairs are dealt into, which bounds what a task counts at once.
PAIRS_PER_PART = 4_000_000
LONGEST = 5
UNKNOWN_LANGUAGE = "und"

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_COUNTED = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("a", pa.int64())])
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_WORD, _BLANK, _BREAK = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 32]] = _BLANK
_KIND[[*b".,;:!?", *range(10, 14)]] = _BREAK


# ---------------------------------------------------------------- words of a shard
def numbered_words(texts: pa.StringArray | pa.LargeStringArray) -> tuple[np.ndarray, pa.Array]:
    """The texts as word numbers from 1, with a 0 between pieces, and the words in the order of their numbers."""
    column = texts.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or ends[0] == ends[-1]:
        return np.zeros(0, np.int32), pa.array([], pa.string())
    data = _FOLD[np.frombuffer(column.buffers()[2], np.uint8)[ends[0]:ends[-1]]]
    limits = ends[1:-1] - ends[0]
    kind = _KIND[data]
    inside = kind == _WORD
    edge = np.ones(len(data) + 1, bool)  # where a byte and the one before it can't be in the same word
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[limits] = True
    starts = np.flatnonzero(edge[:-1] & inside)
    stops = np.flatnonzero(edge[1:] & inside) + 1
    if not len(starts):
        return np.zeros(0, np.int32), pa.array([], pa.string())
    offsets = np.concatenate([[0], np.cumsum(stops - starts)])
    found = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    coded = found.dictionary_encode()
    piece = np.searchsorted(np.flatnonzero(kind == _BREAK), starts) + np.searchsorted(limits, starts, "right")
    places = np.arange(len(starts)) + np.concatenate([[0], np.cumsum(np.diff(piece) > 0)])
    codes = np.zeros(places[-1] + 2, np.int32)
    codes[places] = coded.indices.to_numpy() + 1
    return codes, coded.dictionary.cast(pa.string())


def shards(docs: DataFrame) -> DataFrame:
    """(shard, lang, words, counts, codes): the words of one language among the texts of one task.

    ``codes`` are 32-bit word numbers, ``words`` and ``counts`` give the word
    of each number from 1 and how often it occurs.
    """
    def shard(number: str, lang: str, parts: list) -> pa.RecordBatch:
        codes, words = numbered_words(pa.chunked_array(parts).combine_chunks())
        counts = np.bincount(codes, minlength=len(words) + 1)[1:]
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([lang]), pa.array([words.to_pylist()], pa.list_(pa.string())),
             pa.array([counts], pa.list_(pa.int64())), pa.array([codes.tobytes()], pa.binary())],
            names=["shard", "lang", "words", "counts", "codes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId(), 0
        waiting, held = {}, {}
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang)).cast(pa.large_string())
                size, start = 0, 0
                for row, length in enumerate(pc.binary_length(texts).to_pylist()):
                    size += length
                    if held.get(lang, 0) + size >= SHARD_BYTES:
                        waiting.setdefault(lang, []).append(texts.slice(start, row + 1 - start))
                        yield shard(f"{task}-{made}", lang, waiting.pop(lang))
                        made, size, start = made + 1, 0, row + 1
                        held[lang] = 0
                if start < len(texts):
                    waiting.setdefault(lang, []).append(texts.slice(start))
                    held[lang] = held.get(lang, 0) + size
        for lang, parts in waiting.items():
            yield shard(f"{task}-{made}", lang, parts)
            made += 1

    rows = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
                       F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "shard string, lang string, words array<string>, counts array<long>, codes binary")


# ---------------------------------------------------------------- index of a shard
@dataclass
class Phrases:
    """All phrases of one length in an index: where each one's interval starts, its size, and its words' numbers."""
    row: np.ndarray
    count: np.ndarray
    words: np.ndarray


class WordIndex:
    """The places of a word sequence, sorted by the ``depth`` words from there on.

    ``front[r]`` is the word before the place in row r.  Because rows are
    sorted, the places that have word w in front come in the same order as
    the rows that start with w, so sorting ``front`` alone tells which row
    lies one word to the left of which: ``tail[r]`` is the row whose place is
    one word to the right of row r's.
    """

    def __init__(self, codes: np.ndarray, depth: int):
        size = len(codes)
        around = np.concatenate([codes, np.zeros(depth, codes.dtype)])
        order = np.arange(size)
        for k in reversed(range(depth)):
            order = order[np.argsort(around[k:k + size][order], kind="stable")]
        self.codes, self.place = around, order
        self.first = codes[order]
        front = codes[order - 1]  # the sequence counts as a ring; a break closes it
        self.tail = np.argsort(front, kind="stable")

    def phrases(self, longest: int) -> Iterator[Phrases]:
        """The phrases of 1, 2, ... words.

        ``interval`` numbers the intervals of the current length from 1, in
        row order; rows outside any have 0.  A row's phrase with one more
        word in front is its first word and the interval of its tail; its
        interval lies inside the one that it has without its last word.
        """
        interval = np.where(self.first > 0, 1, 0)
        for length in range(1, longest + 1):
            inner = interval[self.tail] if length > 1 else interval
            valid = (self.first > 0) & (inner > 0)
            new = np.ones(len(valid), bool)
            new[1:] = (self.first[1:] != self.first[:-1]) | (inner[1:] != inner[:-1])
            rows = np.flatnonzero(new)
            ends = np.append(rows, len(valid))[1:]
            kept = valid[rows]
            interval = np.where(valid, np.cumsum(new), 0)
            rows, ends = rows[kept], ends[kept]
            yield Phrases(rows, ends - rows, self.codes[self.place[rows][:, None] + np.arange(length)])


def pair_keys(first: np.ndarray, second: np.ndarray, parts: int) -> np.ndarray:
    """A number for each pair of words, from their hashes: its part in the upper half, a 32-bit key in the lower."""
    mixed = (first * _ODD[0] + second) * _ODD[1]
    mixed ^= mixed >> np.uint64(29)
    mixed *= _ODD[0]
    return ((mixed >> np.uint64(32)) % np.uint64(parts)) << np.uint64(32) | mixed & np.uint64(0xFFFFFFFF)


def keep_pairs(codes: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """The sequence with a break after each word that isn't linked to the next; words without any link are left out."""
    used = linked | np.concatenate([[False], linked[:-1]])
    spaced = np.zeros((len(codes), 2), codes.dtype)
    spaced[:, 0] = codes
    return spaced[np.stack([used, used & ~linked], axis=1)]


def spelt(words: pa.Array, numbers: np.ndarray) -> pa.Array:
    """Phrases as text, from the numbers of their words."""
    return pc.binary_join_element_wise(*(words.take(pa.array(column - 1)) for column in numbers.T), " ")


def pair_counts(stored: DataFrame, parts: int, least: int) -> DataFrame:
    """(part, shard, keys, counts): each shard's pairs of words by part, six bytes a pair, counts up to ``least``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, codes, hashes in zip(*(batch.column(c) for c in ("shard", "codes", "hashes"))):
                _, pairs = WordIndex(np.frombuffer(codes.as_py(), np.int32), 2).phrases(2)
                hashes = np.asarray(hashes.values).view(np.uint64)[pairs.words - 1]
                keys = pair_keys(hashes[:, 0], hashes[:, 1], parts)
                order = np.argsort(keys)
                keys, counts = keys[order], np.minimum(pairs.count[order], least).astype(np.uint16)
                part = (keys >> np.uint64(32)).astype(np.int64)
                edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1)).tolist() if len(part) else [0]
                slots = list(zip(edges, edges[1:]))
                short = keys.astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[edges[:-1]], pa.int64()), pa.repeat(shard, len(slots)),
                     pa.array([short[a:b].tobytes() for a, b in slots], pa.binary()),
                     pa.array([counts[a:b].tobytes() for a, b in slots], pa.binary())],
                    names=["part", "shard", "keys", "counts"])

    return stored.mapInArrow(run, "part long, shard string, keys binary, counts binary")


def frequent_keys(counted: DataFrame, least: int) -> DataFrame:
    """(shard, part, keys): of each shard's pairs, the keys of those that all shards together hold ``least`` times."""
    def run(group: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k.as_py(), np.uint32) for k in group.column("keys")]
        counts = np.concatenate([np.frombuffer(c.as_py(), np.uint16) for c in group.column("counts")])
        _, which = np.unique(np.concatenate(keys), return_inverse=True)
        often = (np.bincount(which, counts) >= least)[which]
        ends = np.cumsum([len(k) for k in keys])[:-1]
        kept = [k[o].tobytes() for k, o in zip(keys, np.split(often, ends))]
        return pa.table({"shard": group.column("shard"), "part": group.column("part"), "keys": pa.array(kept, pa.binary())})

    return counted.groupBy("part").applyInArrow(run, "shard string, part long, keys binary")


def phrase_counts(stored: DataFrame, told: DataFrame, parts: int, longest: int) -> DataFrame:
    """(lang, phrase, a): the phrases of two words or more in each shard whose pairs are all among those told to it."""
    def run(shard: pa.Table, told: pa.Table) -> pa.Table:
        names, tables = ["lang", "phrase", "a"], []
        if len(shard) and len(told):
            lang, words, codes, hashes = (shard.column(c)[0] for c in ("lang", "words", "codes", "hashes"))
            codes = np.frombuffer(codes.as_py(), np.int32)
            hashes = np.concatenate([[0], np.asarray(hashes.values)]).view(np.uint64)[codes]
            known = np.concatenate([np.frombuffer(k.as_py(), np.uint32) | np.uint64(p.as_py() << 32)
                                    for p, k in zip(told.column("part"), told.column("keys"))])
            linked = np.isin(pair_keys(hashes[:-1], hashes[1:], parts), known) & (codes[:-1] > 0) & (codes[1:] > 0)
            index = WordIndex(keep_pairs(codes, np.append(linked, False)), longest)
            for found in list(index.phrases(longest))[1:]:
                tables.append(pa.table([pa.repeat(lang, len(found.row)), spelt(words.values, found.words),
                                        pa.array(found.count, pa.int64())], names=names))
        return pa.concat_tables(tables) if tables else pa.table([[], [], []], schema=_COUNTED)

    return stored.groupBy("shard").cogroup(told.groupBy("shard")).applyInArrow(run, "lang string, phrase string, a long")


# ---------------------------------------------------------------- frequent phrases and their scores
def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, length, a) for each phrase of 1 to ``longest`` words found ``least`` times, and (lang, n).

    ``a`` counts every occurrence inside a piece of text, overlapping ones
    too; ``n`` counts all words of the language.
    """
    stored = staged(shards(docs), "word-shards")
    totals = stored.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda s, c: s + c)).alias("n"))
    total = totals.agg(F.sum("n")).first()[0] or 0
    parts = 1 + total // PAIRS_PER_PART
    words = stored.select("lang", F.inline(F.arrays_zip(F.col("words").alias("phrase"), F.col("counts").alias("a"))))
    hashed = stored.select("shard", "lang", "words", "codes", F.transform("words", lambda w: F.xxhash64("lang", w)).alias("hashes"))
    told = frequent_keys(pair_counts(hashed.select("shard", "codes", "hashes"), parts, least), least)
    longer = phrase_counts(hashed, told.where(F.length("keys") > 0), parts, longest)
    found = [counted.groupBy("lang", "phrase").agg(F.sum("a").alias("a")).where(F.col("a") >= least)
             for counted in (words, longer)]
    return staged(found[0].unionByName(found[1]).withColumn("length", F.size(F.split("phrase", " "))), "phrases"), totals


def _part(start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("w", start, length), " ")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, longest: int = LONGEST) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase of 2 to ``longest`` words that occurs ``a`` times is cut in two
    parts, which occur ``l`` and ``r`` times among the language's ``n`` words.
    Its score is 1000 * a * n / (l * r), rounded down, at the cut where that is
    lowest (the first such cut).  A phrase that never occurs outside a longer
    one is left out.  Phrases are ranked by score, then by ``a``, then in the
    order of their bytes.

    Letters A to Z count as lower case.  A null text counts as empty, a null
    language as ``und``; ids and repeated rows don't matter, each row counts.
    Without any frequent phrase the result is empty.
    """
    found, totals = frequent_phrases(docs, least, longest)
    several = found.where("length > 1").withColumn("w", F.split("phrase", " "))
    # A phrase inside a longer one with the same count is also inside one that is longer by one word.
    ends = F.array(_part(1, F.col("length") - 1), _part(2, F.col("length") - 1))
    wider = several.where("length > 2").select("lang", F.explode(F.array_distinct(ends)).alias("phrase"), "a") \
        .groupBy("lang", "phrase").agg(F.max("a").alias("wider"))
    whole = several.join(wider, ["lang", "phrase"], "left").where(F.coalesce("wider", F.lit(0)) < F.col("a"))
    cuts = whole.select("lang", "phrase", "a", "w", "length", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k")) \
        .select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("first"),
                _part(F.col("k") + 1, F.col("length") - F.col("k")).alias("rest"))
    counts = found.select("lang", "phrase", "a")
    scored = cuts.join(counts.toDF("lang", "first", "l"), ["lang", "first"]) \
        .join(counts.toDF("lang", "rest", "r"), ["lang", "rest"]).join(totals, "lang")
    long, short = "decimal(18,0)", "decimal(15,0)"  # a product of two stays below 38 digits, 1000 included
    product = F.col("a").cast(short) * F.col("n").cast(long) * F.lit(1000).cast("decimal(4,0)")
    parts = F.col("l").cast(long) * F.col("r").cast(long)
    scored = scored.withColumn("top", product).withColumn("bottom", parts).withColumn("score", F.expr("top div bottom"))
    lowest = scored.groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("c")).select("lang", "phrase", "c.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    return lowest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top) \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
