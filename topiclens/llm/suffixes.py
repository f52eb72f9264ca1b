"""Passages that repeat, found by suffix sorting, and their removal.

Every byte covered by a string of at least ``length`` bytes that also starts
earlier in the corpus goes.  Matches never cross documents.

1. Each string of that length is owned by one anchor inside it, the place
   whose short hash is smallest.  Equal strings have equal anchors, so only
   places with a repeated anchor can hold repeats.
2. The bytes around those places meet by anchor.  They are trimmed to what
   some other place shares, and equal ones become one entry.  Where several
   are left, a suffix array puts equal strings side by side.
3. Each string is compared with its neighbours byte by byte, and all but the
   first occurrence is marked.

The suffix array is built by grouping: suffixes with the same first letter
form a group, and groups are refined from the highest down until each holds
the suffixes with one Lyndon prefix.  Reading the result from the lowest up
then fixes the order inside the groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiclens.llm.tables import slices, staged, texts

#: Bytes hashed at an anchor.
GRAM = 16
SLICE_BYTES = 1 << 19
#: Positions inside a slice take so many bits; longer documents are cut into overlapping parts.
POSITION_BITS = 24
#: Surroundings are sorted together up to so many bytes.
SORT_BYTES = 1 << 18

_BYTE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x5851F42D4C957F2D)
_UNBASE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def suffix_array(text: bytes) -> list[int]:
    """The start of every suffix of ``text`` in ascending order."""
    n = len(text)
    if not n:
        return []
    order = np.argsort(np.frombuffer(text, np.uint8), kind="stable")
    letters = np.frombuffer(text, np.uint8)[order]
    starts = np.flatnonzero(np.concatenate([[True], letters[1:] != letters[:-1]]))
    sizes = np.diff(np.concatenate([starts, [n]]))
    group = np.empty(n, np.int64)
    group[order] = np.repeat(starts, sizes)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    order, group, place = order.tolist(), group.tolist(), place.tolist()
    end = [0] * n  # of each group, by its start
    for start, size in zip(starts.tolist(), sizes.tolist()):
        end[start] = start + size
    group.append(-1)  # so that before[...] = -1 ends every walk
    before = [-1] * n  # the nearest smaller suffix to the left

    high = n
    while high:
        low = group[order[high - 1]]
        members = order[low:high] if high - low == 1 else sorted(order[low:high])
        followers: dict[int, int] = {}
        for s in members:
            p = s - 1
            while group[p] >= low:
                p = before[p]
            before[s] = p
            if p >= 0:
                followers[p] = followers.get(p, 0) + 1
        # A suffix followed by more copies of this group's prefix is larger than its own group's others.
        by_count: dict[int, list[int]] = {}
        for p, count in followers.items():
            by_count.setdefault(count, []).append(p)
        for count in sorted(by_count, reverse=True):
            split: dict[int, int] = {}
            for p in by_count[count]:
                old = group[p]
                last = split.get(old, end[old]) - 1
                q, at = order[last], place[p]
                order[at], order[last], place[q], place[p] = q, p, at, last
                split[old] = last
            for old, new in split.items():
                if new != old:
                    stop, end[old] = end[old], new
                    end[new] = stop
                    for i in range(new, stop):
                        group[order[i]] = new
        high = low

    result, free, done = [-1] * n, group[:n], bytearray(n)
    slot = list(range(n))  # next free place of each group, by its start
    s = n - 1  # suffixes whose next smaller one is the end of the text
    turn = 0
    while True:
        while s >= 0 and not done[s]:
            start = free[s]
            result[slot[start]] = s
            slot[start] += 1
            done[s] = 1
            s = before[s]
        if turn == n:
            return result
        s = result[turn] - 1
        turn += 1


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which anchor owns each string of ``length`` bytes: key, place, first string, number of strings."""
    grams, span = len(data) - GRAM + 1, length - GRAM + 1
    powers = np.full(len(data), _BASE, np.uint64)
    powers[0] = 1
    back = np.full(grams, _UNBASE, np.uint64)
    back[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * np.multiply.accumulate(powers))])
    key = (sums[GRAM:] - sums[:-GRAM]) * np.multiply.accumulate(back)
    key = (key ^ (key >> np.uint64(29))) * np.uint64(0x7FB5D329728EA185)
    key ^= key >> np.uint64(32)
    bits = np.uint64(POSITION_BITS)
    ranked = (key >> bits << bits) | np.arange(grams, dtype=np.uint64)
    # Smallest value of each run of ``span`` places, from running minima of blocks in both directions.
    blocks = np.pad(ranked, (0, -grams % span), constant_values=np.iinfo(np.uint64).max).reshape(-1, span)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(right[:grams - span + 1], left[span - 1:grams]) & np.uint64((1 << POSITION_BITS) - 1)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    place = least[first].astype(np.int64)
    return key[place], place, first, np.diff(np.concatenate([first, [len(least)]]))


def _parts(data: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    step = (1 << POSITION_BITS) - length
    for start in range(0, max(len(data) - length + 1, 0), step):
        yield start, data[start:start + step + length - 1]


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents in corpus order: by id, rows of one id by a digest of their text."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"),
                       F.xxhash64("doc_id", text).alias("tie"), text.alias("text"))


def repeated_places(keyed: DataFrame, length: int) -> DataFrame:
    """For each document, by its digest, the places whose anchor occurs more than once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                rows, found = [], []
                for row, text in enumerate(part.column("text")):
                    data = np.frombuffer(text.as_py().encode(), np.uint8)
                    for at, piece in _parts(data, length):
                        key, place, first, n = anchors(piece, length)
                        rows.append(np.full(len(key), row))
                        found.append((key.view(np.int64), first + at, n, place - first))
                if rows:
                    rows = np.concatenate(rows)
                    key, first, n, within = map(np.concatenate, zip(*found))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("tie").take(pa.array(rows)), pa.array(key), pa.array(first),
                         pa.array(n, pa.int16()), pa.array(within, pa.int16())],
                        names=["tie", "anchor", "first", "n", "within"])

    found = keyed.mapInArrow(run, "tie long, anchor long, first long, n short, within short")
    often = found.withColumn("times", F.count("*").over(Window.partitionBy("anchor"))).where("times > 1")
    return often.groupBy("tie").agg(F.collect_set(F.struct("anchor", "first", "n", "within")).alias("places"))


def surroundings(keyed: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The bytes of all strings that each repeated anchor owns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data = batch.column("text")[row].as_py().encode()
                anchor, first, n, within = (batch.column("places")[row].values.field(i) for i in range(4))
                yield pa.RecordBatch.from_arrays(
                    [anchor, pa.array([data[a:a + k + length - 1] for a, k in zip(first.to_pylist(), n.to_pylist())],
                                      pa.binary()),
                     pa.array([batch.column("doc")[row].as_py()] * len(anchor), pa.int64()),
                     pa.array([batch.column("tie")[row].as_py()] * len(anchor), pa.int64()), first, within],
                    names=["anchor", "bytes", "doc", "tie", "first", "within"])

    return keyed.join(places, "tie").select("doc", "tie", "text", "places").mapInArrow(
        run, "anchor long, bytes binary, doc long, tie long, first long, within short")


def _shared(strings: list[bytes]) -> list[int]:
    """How many leading bytes each string has in common with the closest other one."""
    order = sorted(range(len(strings)), key=strings.__getitem__)
    shared = [0] * len(strings)
    for i, j in zip(order, order[1:]):
        n = min(len(strings[i]), len(strings[j]))
        differ = int.from_bytes(strings[i][:n]) ^ int.from_bytes(strings[j][:n])
        same = n - (differ.bit_length() + 7) // 8
        shared[i], shared[j] = max(shared[i], same), max(shared[j], same)
    return shared


def _trimmed(group: list[tuple], length: int) -> tuple[list[tuple], list[tuple]]:
    """Surroundings of one anchor cut to what another place shares: distinct entries, and spans of later equal ones.

    A string that occurs elsewhere lies inside the bytes shared to the left
    and to the right of the anchor, so nothing is lost.
    """
    lefts = _shared([data[:within][::-1] for data, _, _, _, within in group])
    rights = _shared([data[within:] for data, _, _, _, within in group])
    first, spans = {}, []
    for (data, doc, tie, start, within), left, right in sorted(zip(group, lefts, rights), key=lambda e: e[0][1:4]):
        if left + right >= length:
            kept, start = data[within - left:within + right], start + within - left
            if kept in first:
                spans.append((doc, tie, start, start + len(kept)))
            else:
                first[kept] = (kept, doc, tie, start)
    return list(first.values()), spans


def _later_strings(entries: list[tuple], length: int) -> Iterator[tuple]:
    """For distinct surroundings, the runs of strings that start earlier elsewhere."""
    text = b"".join(e[0] for e in entries)
    sizes = np.array([len(e[0]) for e in entries])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    order = np.array(suffix_array(text))
    entry = np.repeat(np.arange(len(entries)), sizes)
    offset = np.arange(len(text)) - starts[entry]
    order = order[offset[order] + length <= sizes[entry[order]]]  # whole strings only
    data = np.frombuffer(text, np.uint8)
    strings = np.lib.stride_tricks.sliding_window_view(data, length)
    new = np.ones(len(order), bool)
    for at in range(1, len(order), 1 << 16):
        stop = min(at + (1 << 16), len(order))
        new[at:stop] = (strings[order[at:stop]] != strings[order[at - 1:stop - 1]]).any(axis=1)
    same = np.cumsum(new) - 1
    where = [np.array([e[i] for e in entries], np.int64)[entry[order]] for i in (1, 2, 3)]
    where[2] = where[2] + offset[order]
    rank = np.lexsort((*where[::-1], same))
    later = np.ones(len(order), bool)
    later[rank[np.flatnonzero(np.concatenate([[True], same[rank][1:] != same[rank][:-1]]))]] = False
    marked = np.sort(order[later])
    if len(marked):
        breaks = np.flatnonzero((np.diff(marked) > 1) | (np.diff(entry[marked]) > 0)) + 1
        for run in np.split(marked, breaks):
            e = entries[entry[run[0]]]
            begin = e[3] + int(run[0] - starts[entry[run[0]]])
            yield e[1], e[2], begin, begin + len(run) - 1 + length


def repeated_spans(around: DataFrame, length: int) -> DataFrame:
    """doc, tie, start and end of bytes whose string also starts earlier."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, size, anchor, last, place = [], [], 0, None, None, None

        def close() -> list[tuple]:
            nonlocal group, size
            spans = []
            if len(group) > 1:
                entries, spans = _trimmed(group, length)
                if len(entries) > 1:  # a single entry is in order as it is
                    held.extend(entries)
                    size += sum(len(e[0]) for e in entries)
            group = []
            return spans

        def send(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                              names=["doc", "tie", "start", "end"])

        for batch in batches:
            found = []
            for key, data, doc, tie, first, within in zip(*(c.to_pylist() for c in batch.columns)):
                if key != anchor:
                    found += close()
                    anchor, last, place = key, None, None
                    if size > SORT_BYTES:
                        found += _later_strings(held, length)
                        held, size = [], 0
                if (doc, tie, first) == place:  # a row that repeats id and text is the same document
                    continue
                place = doc, tie, first
                if (data, within) == last:  # rows are sorted, so the first of equal surroundings has come before
                    found.append((doc, tie, first, first + len(data)))
                else:
                    group.append((data, doc, tie, first, within))
                    last = data, within
            if found:
                yield send(found)
        found = close()
        if held:
            found += _later_strings(held, length)
        if found:
            yield send(found)

    return (around.repartition("anchor").sortWithinPartitions("anchor", "bytes", "within", "doc", "tie", "first")
            .mapInArrow(run, "doc long, tie long, start long, end long"))


def find_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """The spans of bytes to remove, for the digest (tie) of each document that has any."""
    keyed = _keyed(docs)
    around = surroundings(keyed, staged(repeated_places(keyed, length), "places"), length)
    return staged(repeated_spans(around, length).groupBy("tie")
                  .agg(F.collect_list(F.struct("start", "end")).alias("spans")), "spans")


def _with_spans(docs: DataFrame, length: int) -> DataFrame:
    """The rows of ``docs`` and, as __spans, what to cut from their texts.

    Rows without id are documents of their own.  One that repeats the text of
    another consists of repeats only, so all but one of them lose it whole.
    """
    text = F.coalesce("text", F.lit(""))
    tie, size = F.xxhash64("doc_id", text), F.octet_length(text).cast("long")
    turn = F.row_number().over(Window.partitionBy(tie).orderBy(tie))
    rows = docs.where("doc_id IS NOT NULL").withColumn("__again", F.lit(False)).union(
        docs.where("doc_id IS NULL").withColumn("__again", turn > 1))
    spans = find_repeats(docs, length).select(F.col("tie").alias("__tie"), F.col("spans").alias("__spans"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), size.alias("end")))
    return rows.join(spans, tie == F.col("__tie"), "left").select(
        *docs.columns, F.when(F.col("__again") & (size >= length), whole).otherwise(F.col("__spans")).alias("__spans"))


def _cut(data: bytes, spans: list[dict] | None) -> tuple[bytes, int]:
    """What is left of a text, and how many runs of bytes went."""
    kept, at, runs = [], 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if start > at or not runs:
            kept.append(data[at:start])
            runs += 1
        at = max(at, end)
    return b"".join([*kept, data[at:]]), runs


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the SHA-256 of the bytes kept, for every row.

    Documents count in ascending doc_id order, those without id first.  A
    null text is empty.  Rows of one id with different texts are ordered by a
    digest of the text; rows that repeat id and text are one document, and
    each has its result.  Rows without id are documents of their own, so of
    those with equal texts one counts as the first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, text, spans in zip(*(batch.column(c) for c in ("doc_id", "text", "__spans"))):
                data = text.as_py().encode()
                kept, runs = _cut(data, spans.as_py())
                rows.append((name.as_py(), len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    whole = pa.int64()
    schema = pa.schema([("doc_id", whole), ("n_bytes", whole), ("n_removed", whole), ("n_spans", whole),
                        ("kept_sha256", pa.string())])
    return _with_spans(texts(docs), length).mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """The rows of ``docs`` with repeated passages cut from their texts; characters cut in two go as well.

    All other columns stay as they are, and so does a null text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t if t is None or s is None else _cut(t.encode(), s)[0].decode("utf-8", "ignore")
                     for t, s in zip(batch.column("text").to_pylist(), batch.column("__spans").to_pylist())]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type)).select(
                names)

    names = docs.columns
    return _with_spans(docs, length).mapInArrow(run, docs.schema)
