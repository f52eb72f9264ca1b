"""Documents that share most of their word shingles, by an exact grouped prefix join.

All shingles have one global order, common ones last.  Two sets with a
Jaccard similarity of at least 80% share a shingle among the first few of
both (their prefixes), so only documents that meet there are compared.
Large sets meet in whole blocks of shingles instead, as long documents that
only quote the same passages share many single shingles but few blocks.

* Documents with equal sets are one class, and classes with the same prefix
  and size are one group; only groups meet in the join.
* Where groups meet, all members are compared with a few of them at a time,
  which then leave.  What is already connected needs no comparison, so large
  groups of copies take few, and everything else gets one.
* A pair is compared shingle by shingle only if the parities of both sets
  allow enough similarity; large sets have a second, wider sketch for that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclens.llm.components import components
from topiclens.llm.tables import WORD_BREAKS, RoundTables, slices, staged, texts

WORDS = 5
PERCENT = 80
SLICE_BYTES = 2 << 20
#: A shingle in more than one of so many documents is ordered after all others.
COMMON_SHARE = 4000
#: Bits of a set's parity sketch; two sets differ in at least as many shingles as their sketches in bits.
PARITY_BITS = 1024
#: Members of a bucket that meet all others in the second round; the first has one, later ones twice as many each.
PIVOTS = 32

#: Sets of 2**LARGE shingles or more meet in blocks, which hold BLOCK to 2 * BLOCK shingles on average.
LARGE = 10
BLOCK = 4

_BREAK = np.zeros(256, bool)
_BREAK[[ord(c) for c in WORD_BREAKS]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_random = np.random.default_rng(7)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE = _random.integers(1, 1 << 63, WORDS + 1, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x5851F42D4C957F2D)
_UNBASE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _distinct(x: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order; sorting is several times faster here than np.unique."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def shingle_sets(batch: pa.RecordBatch) -> list[np.ndarray]:
    """For each text its distinct shingles as sorted 64-bit hashes.

    A text with fewer than five words has one, its whole word sequence; one
    without words has none.
    """
    found = [t.as_py().encode() for t in batch.column("text")]
    data = _FOLD[np.frombuffer(b" ".join([*found, b""]), np.uint8)]
    if not len(data):
        return [np.zeros(0, np.uint64) for _ in found]
    gap = _BREAK[data]
    edge = np.diff(np.concatenate([[True], gap, [True]]).astype(np.int8))
    first, last = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * _powers(_BASE, len(data)))])
    words = _mix((sums[last] - sums[first]) * _powers(_UNBASE, len(data) + 1)[first] + (last - first).astype(np.uint64))
    ends = np.searchsorted(first, np.cumsum([len(t) + 1 for t in found]))
    n = max(len(words) - WORDS + 1, 0)
    rolled = np.zeros(n, np.uint64)
    for i in range(WORDS):
        rolled += words[i:i + n] * _PLACE[i]
    rolled = _mix(rolled)
    sets, start = [], 0
    for end in ends.tolist():
        if end - start >= WORDS:
            sets.append(_distinct(rolled[start:end - WORDS + 1]))
        elif end > start:
            few = words[start:end]
            sets.append(_mix((few * _PLACE[:len(few)]).sum(keepdims=True) + _PLACE[len(few):len(few) + 1]))
        else:
            sets.append(np.zeros(0, np.uint64))
        start = end
    return sets


def _each_set(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            yield part, shingle_sets(part)


def common_shingles(docs: DataFrame) -> np.ndarray:
    """Hashes of the shingles in more than one of COMMON_SHARE documents, rarest first.

    A shingle that common in the corpus is that common in some task as well,
    so tasks report only those, and few enough are left to send everywhere.
    The order decides what is compared first, never what is found.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, size = [], 0, 0
        seen, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

        def merged() -> tuple[np.ndarray, np.ndarray]:
            new = np.sort(np.concatenate([seen[:0], *held]))
            starts = np.flatnonzero(np.concatenate([[True], new[1:] != new[:-1]])) if size else np.zeros(0, np.int64)
            new, total = new[starts], np.diff(starts, append=size)
            if len(seen):
                at = np.minimum(np.searchsorted(new, seen), max(len(new) - 1, 0))
                known = new[at] == seen if len(new) else np.zeros(len(seen), bool)
                total[at[known]] += counts[known]
                new, total = np.concatenate([new, seen[~known]]), np.concatenate([total, counts[~known]])
            # Lossy counting: what is rarer than half the share so far can't end above the share unnoticed.
            keep = total > max(1, rows // (2 * COMMON_SHARE))
            return new[keep], total[keep]

        for part, sets in _each_set(batches):
            held += sets
            rows += part.num_rows
            size += sum(map(len, sets))
            if size > 4_000_000:
                seen, counts = merged()
                held, size = [], 0
        seen, counts = merged()
        keep = counts * COMMON_SHARE > rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen[keep].view(np.int64)), pa.array(counts[keep]), pa.array(np.full(keep.sum(), rows))],
            names=["shingle", "n", "rows"])

    found = docs.mapInArrow(run, "shingle long, n long, rows long").groupBy("shingle").agg(F.sum("n").alias("n"))
    limit = docs.count() / COMMON_SHARE
    rows = found.where(F.col("n") > limit).orderBy("n", "shingle").toPandas()
    return rows["shingle"].to_numpy(np.int64).view(np.uint64)


def blocks(shingles: np.ndarray, level: int) -> np.ndarray:
    """A hash of what a set holds in each of 2**level / BLOCK equal ranges of hashes; empty ranges are left out."""
    which = (shingles >> np.uint64(32)) * np.uint64((1 << level) // BLOCK) >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate([[True], which[1:] != which[:-1]]))
    return _mix(np.add.reduceat(_mix(shingles), starts) + np.uint64(level))


def large_set_keys(shingles: np.ndarray) -> np.ndarray:
    """The blocks in which a large set meets all large ones that are similar enough.

    Sets of fewer than 2**(level + 1) shingles are cut alike, and so are sets
    of up to a quarter more, as those can still be similar to them.  Similar
    sets then differ in at most two shingles for each block, which leaves some
    13% of the blocks equal.  There are 256 or more, so that none is equal is
    as unlikely (below 1e-15) as that hashes of different shingles are.
    """
    level = len(shingles).bit_length() - 1
    smallest = (PERCENT * len(shingles) + 99) // 100
    levels = range(max(smallest.bit_length() - 1, LARGE), level + 1)
    return np.concatenate([blocks(shingles, i) for i in levels])


def prefixes(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a 128-bit digest of the set, its parity sketch and its prefix, for every row.

    The prefix of a large set are its blocks; only if smaller sets can be
    similar to it, it has its first shingles as well.
    """
    common = common_shingles(docs)
    order = np.argsort(common)
    sent = docs.sparkSession.sparkContext.broadcast((common[order], order))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ranks = sent.value
        for part, sets in _each_set(batches):
            first, digests, parities = [], [], []
            for s in sets:
                smallest = (PERCENT * len(s) + 99) // 100
                n = len(s) - smallest + 1 if 0 < smallest < 1 << LARGE else 0
                if len(keys) and n:
                    at = np.minimum(np.searchsorted(keys, s), len(keys) - 1)
                    is_common = keys[at] == s
                    rare = s[~is_common]
                    if len(rare) < n:
                        late = s[is_common][np.argsort(ranks[at[is_common]])]
                        rare = np.concatenate([rare, late[:n - len(rare)]])
                    first.append(rare[:n].view(np.int64))
                else:
                    first.append(s[:n].view(np.int64))
                if len(s) >= 1 << LARGE:
                    first[-1] = np.concatenate([first[-1], large_set_keys(s).view(np.int64)])
                parities.append(parity(s, PARITY_BITS))
                digests.append((_mix(s).sum(dtype=np.uint64), _mix(s ^ _PLACE[0]).sum(dtype=np.uint64)))
            low, high = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64).T
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(low), pa.array(high), pa.array(parities, pa.list_(pa.int64())),
                 pa.array(first, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "low", "high", "parity", "prefix"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, low long, high long, parity array<bigint>, "
                                "prefix array<bigint>")


def parity(shingles: np.ndarray, bits: int) -> np.ndarray:
    """For each of ``bits`` classes of shingles, whether the set holds an odd number of them, as 64-bit integers."""
    odd = np.bincount((shingles >> np.uint64(32)).astype(np.int64) % bits, minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _whole_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The whole shingle sets of the documents that are to be compared, and a parity bit for each shingle of large ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _each_set(batches):
            wide = [parity(s, 1 << (len(s) - 1).bit_length()) if len(s) > PARITY_BITS else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                 pa.array(wide, pa.list_(pa.int64()))],
                names=["doc_id", "shingles", "wide"])

    return docs.join(ids, "doc_id", "left_semi").mapInArrow(
        run, "doc_id long, shingles array<bigint>, wide array<bigint>")


def _differing(p: str, q: str) -> Column:
    """In how many bits two wide sketches differ, the larger one folded to the size of the other."""
    p, q = F.col(p), F.col(q)
    size = F.least(F.size(p), F.size(q))

    def bits(i: Column) -> Column:
        folded = [F.when(F.size(s) > size, F.get(s, i + size)).otherwise(F.lit(0).cast("long")) for s in (p, q)]
        return F.bit_count(F.get(p, i).bitwiseXOR(F.get(q, i)).bitwiseXOR(folded[0]).bitwiseXOR(folded[1]))

    return F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0), lambda total, i: total + bits(i))


def _linked(docs: DataFrame, pairs: DataFrame, tables: RoundTables) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough; ``most`` is how many shingles they may differ in."""
    sets = tables.staged(_whole_sets(docs, pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b"))), "sets")
    wide = sets.where("wide IS NOT NULL")
    large = (pairs.where("large").join(wide.select(F.col("doc_id").alias("b"), F.col("wide").alias("q")), "b")
             .join(wide.select(F.col("doc_id").alias("a"), F.col("wide").alias("p")), "a")
             .where(_differing("p", "q") <= F.col("most")).select("a", "b"))
    pairs = tables.staged(pairs.where("NOT large").select("a", "b").union(large), "near")
    both = F.size(F.array_intersect("x", "y"))
    return (pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
            .join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
            .where(100 * both >= PERCENT * (F.size("x") + F.size("y") - both)).select("a", "b"))


def _most_differing(n: str, m: str) -> Column:
    """In how many shingles sets of these sizes can differ and still be similar enough."""
    return F.floor((F.col(n) + F.col(m)) * (100 - PERCENT) / (100 + PERCENT))


def _may_link(n: str, parity: str, m: str, other: str) -> Column:
    """Whether sets of these sizes and parities can be similar enough; false only if they can't."""
    n, m = F.col(n), F.col(m)
    differ = sum((F.bit_count(F.col(parity)[i].bitwiseXOR(F.col(other)[i])) for i in range(PARITY_BITS // 64)), F.lit(0))
    return (F.least(n, m) * 100 >= F.greatest(n, m) * PERCENT) & (differ * (100 + PERCENT) <= (n + m) * (100 - PERCENT))


def _connected(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """node and component over all links between documents that share a bucket.

    ``rows`` has bucket, doc_id, n_shingles and parity.  Pivots are taken by
    turns at random, which joins groups of copies, and from the smallest
    components, which are through once each has met the others.
    """
    rows = rows.withColumn("component", F.col("doc_id"))
    parts, turn, tables = None, 0, RoundTables()
    while parts is None or not rows.isEmpty():
        order = [F.xxhash64("doc_id", F.lit(turn)), "doc_id", "n_shingles", F.xxhash64("parity")]
        if turn and turn % 2 == 0:
            sizes = rows.groupBy("bucket", "component").agg(F.count("*").alias("alike"))
            rows = rows.join(sizes, ["bucket", "component"])
            order = ["alike", *order]
        ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("bucket").orderBy(*order)))
        n_pivots = PIVOTS << turn - 1 if turn else 1
        pivots = ranked.where(F.col("rank") <= n_pivots).select(
            "bucket", F.col("doc_id").alias("pivot"), F.col("n_shingles").alias("m"), F.col("parity").alias("other"),
            F.col("component").alias("its"))
        pairs = tables.staged(rows.join(pivots, "bucket").where("component <> its")
                              .where(_may_link("n_shingles", "parity", "m", "other"))
                              .groupBy(F.least("doc_id", "pivot").alias("a"), F.greatest("doc_id", "pivot").alias("b"))
                              .agg(F.min(F.least("n_shingles", "m") > PARITY_BITS).alias("large"),
                                   F.max(_most_differing("n_shingles", "m")).alias("most")), "pairs")
        links = _linked(docs, pairs, tables)
        parts = components(links if parts is None else links.union(parts))
        left = (ranked.where(F.col("rank") > n_pivots).select("bucket", "doc_id", "n_shingles", "parity")
                .join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                .withColumn("component", F.coalesce("component", "doc_id")))
        spread = (left.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                  .where("low <> high").select("bucket"))
        following = RoundTables()
        rows, turn = following.staged(left.join(spread, "bucket", "left_semi"), "buckets"), turn + 1
        tables.drop(docs.sparkSession)
        tables = following
    return parts


def near_copies(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs``.

    component_id is the smallest doc_id that can be reached over links, the
    own one included.  Null, empty and blank texts have no shingles and link
    with nothing.  A row without doc_id has no component.  Rows that repeat an
    id are one document, linked with whatever any of their texts is.
    """
    docs = texts(docs)
    sets = staged(prefixes(docs), "prefixes")
    usable = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    keyed = usable.withColumn("alike", F.xxhash64("n_shingles", "prefix"))
    classes = staged(keyed.groupBy("n_shingles", "low", "high", "alike").agg(
        F.min("doc_id").alias("first"), F.any_value("parity").alias("parity")), "classes")
    copies = (usable.join(classes, ["n_shingles", "low", "high"])
              .select(F.col("first").alias("a"), F.col("doc_id").alias("b")).where("a <> b"))

    # Groups meet in the buckets of their prefix shingles; a group with several members is a bucket as well.
    groups = classes.groupBy("alike").agg(F.min("first").alias("doc_id"), F.count("*").alias("members"))
    # Rows that repeat an id count once, or a group would cancel itself out below.
    shared = (keyed.join(groups, ["alike", "doc_id"], "left_semi").select("alike", "doc_id", "prefix").distinct()
              .select("alike", F.explode("prefix").alias("bucket")))
    # Shingles that the same groups share make one bucket.
    often = shared.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("alike")).alias("x"),
                                         F.bit_xor(F.xxhash64("alike", F.lit(1))).alias("y")).where("n > 1")
    often = often.groupBy("n", "x", "y").agg(F.min("bucket").alias("bucket"))
    met = shared.join(often.select("bucket"), "bucket", "left_semi").union(
        groups.where("members > 1").select("alike", F.col("alike").alias("bucket")))
    rows = staged(met.join(classes, "alike").select("bucket", F.col("first").alias("doc_id"), "n_shingles", "parity"),
                  "buckets")
    parts = components(_connected(docs, rows).union(copies))
    return (sets.select("doc_id", "n_shingles").join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies of documents with a smaller id, with their own columns.

    Rows without an id stay.  Of rows that repeat an id all stay or go.
    """
    found = near_copies(docs).where("component_id <> doc_id").select(F.col("doc_id").alias("__copy")).distinct()
    return docs.join(staged(found, "copies"), F.col("doc_id") == F.col("__copy"), "left_anti").select(*docs.columns)
