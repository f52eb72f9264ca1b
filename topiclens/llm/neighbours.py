"""Near-duplicate vectors, found with navigable small-world graphs.

Equal vectors are one entry.  The entries of each label are dealt into shards
of bounded size, and each shard gets a hierarchy of neighbour graphs.  Every
entry is looked up in every shard of its label.  Random lookups are audited
against a full scan of the shard until enough of them have links, and the
search beams are widened until the audit finds nearly everything.  Where too
few have links for an audit, all are scanned.  All similarities that count
are computed anew in double precision.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclens.llm.components import components
from topiclens.llm.tables import staged

SHARD_ROWS = 20_000
DEGREE = 16
BATCH = 1024
QUERIES = 256
#: Lookups with links, but too few to fill a beam, that an audit needs.
AUDITED = 200
RECALL = 0.995
FIRST_BEAM = 24


def _top(similar: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k largest values of each row."""
    k = min(k, similar.shape[1])
    return np.argpartition(-similar, k - 1, axis=1)[:, :k]


class SmallWorld:
    """Graphs over unit vectors: layer 0 has all of them, each next layer about a sixteenth."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        self.exact, self.vectors = vectors, vectors.astype(np.float32)
        n = len(vectors)
        levels = np.floor(-np.log(np.random.default_rng(seed).random(n) + 1e-12) / np.log(DEGREE)).astype(int)
        order = np.argsort(-levels, kind="stable")
        self.layers: list[tuple[np.ndarray, np.ndarray]] = []  # top first: nodes so far and their neighbours
        for level in range(levels.max(initial=0), -1, -1):
            nodes = order[:np.count_nonzero(levels >= level)]
            links = np.full((n, 2 * DEGREE), -1, np.int32)
            near = np.full((n, 2 * DEGREE), -np.inf, np.float32)
            for start in range(0, len(nodes), BATCH):
                self._insert(nodes[start:start + BATCH], nodes[0] if start else -1, links, near)
            self.layers.append((nodes, links))

    def _insert(self, new: np.ndarray, entry: int, links: np.ndarray, near: np.ndarray) -> None:
        own = self.vectors[new] @ self.vectors[new].T
        np.fill_diagonal(own, -np.inf)
        columns = _top(own, DEGREE)
        found, similar = new[columns], np.take_along_axis(own, columns, axis=1)
        if entry >= 0:
            ids, close = self._find(self.vectors[new], 2 * DEGREE, [*self.layers, (None, links)])
            found, similar = np.hstack([found, ids]), np.hstack([similar, close])
            columns = _top(similar, DEGREE)
            found, similar = np.take_along_axis(found, columns, 1), np.take_along_axis(similar, columns, 1)
        source, target, weight = np.repeat(new, found.shape[1]), found.ravel(), similar.ravel()
        good = (target >= 0) & np.isfinite(weight)
        source, target, weight = source[good], target[good], weight[good]
        touched = np.unique(np.concatenate([source, target]))
        a = np.concatenate([source, target, np.repeat(touched, links.shape[1])])
        b = np.concatenate([target, source, links[touched].ravel()])
        w = np.concatenate([weight, weight, near[touched].ravel()])
        a, b, w = a[b >= 0], b[b >= 0], w[b >= 0]
        _, once = np.unique(a.astype(np.int64) << 32 | b, return_index=True)
        a, b, w = a[once], b[once], w[once]
        by = np.lexsort((-w, a))
        a, b, w = a[by], b[by], w[by]
        first = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1]])) if len(a) else np.zeros(0, int)
        rank = np.arange(len(a)) - np.repeat(first, np.diff(np.concatenate([first, [len(a)]])))
        keep = rank < links.shape[1]
        links[touched], near[touched] = -1, -np.inf
        links[a[keep], rank[keep]], near[a[keep], rank[keep]] = b[keep], w[keep]

    def _find(self, queries: np.ndarray, beam: int, layers: list) -> tuple[np.ndarray, np.ndarray]:
        ids = np.full((len(queries), beam), -1, np.int64)
        similar = np.full((len(queries), beam), -np.inf, np.float32)
        for at in range(0, len(queries), QUERIES):
            part = queries[at:at + QUERIES]
            entry = np.full((len(part), 1), (layers[0][0] if layers[0][0] is not None else [0])[0])
            for depth, (_, links) in enumerate(layers):
                width = beam if depth == len(layers) - 1 else 4
                entry, close = self._beam(part, entry, width, links)
            ids[at:at + len(part), :entry.shape[1]], similar[at:at + len(part), :entry.shape[1]] = entry, close
        return ids, similar

    def _beam(self, queries: np.ndarray, entry: np.ndarray, beam: int, links: np.ndarray) -> tuple:
        """Follow the graph for all queries in step, keeping the best ``beam`` nodes of each."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)
        seen[:, -1] = True  # where missing neighbours point
        seen[rows, entry] = True
        ids, similar = entry, np.einsum("qd,qed->qe", queries, self.vectors[entry])
        similar = np.where(entry >= 0, similar, -np.inf)
        open_ = similar > -np.inf
        while open_.any():
            best = _top(np.where(open_, similar, -np.inf), 4)
            chosen = np.where(np.take_along_axis(open_, best, 1), np.take_along_axis(ids, best, 1), -1)
            np.put_along_axis(open_, best, False, 1)
            next_ = np.where(chosen[:, :, None] >= 0, links[chosen], -1).reshape(len(queries), -1)
            next_ = np.sort(next_, axis=1)
            next_[:, 1:][next_[:, 1:] == next_[:, :-1]] = -1
            fresh = ~seen[rows, next_]
            q, c = np.nonzero(fresh)
            seen[q, next_[q, c]] = True
            close = np.full(next_.shape, -np.inf, np.float32)
            close[q, c] = np.einsum("nd,nd->n", queries[q], self.vectors[next_[q, c]])
            ids, similar = np.hstack([ids, next_]), np.hstack([similar, close])
            open_ = np.hstack([open_, fresh])
            keep = _top(similar, beam)
            ids, similar, open_ = (np.take_along_axis(x, keep, 1) for x in (ids, similar, open_))
        return ids, similar

    def within(self, queries: np.ndarray, least: float, own: bool = False, seed: int = 0) -> tuple:
        """Pairs (query, node) with a cosine of at least ``least``.

        With ``own`` the queries are the nodes, and none is paired with itself.
        A query whose beam fills up with hits has more of them, so it scans
        the shard; so does everything once beams are as wide as a tenth of it.
        """
        n, exact = len(self.vectors), queries.astype(np.float32)
        order = np.random.default_rng(seed).permutation(len(queries))
        true_q, true_node, audited, few = np.zeros(0, int), np.zeros(0, int), 0, 0
        beam = FIRST_BEAM
        while audited < len(order) and (few < AUDITED or beam * 10 >= n):
            q, node = self._scan(queries, order[audited:audited + QUERIES], least, own)
            true_q, true_node = np.concatenate([true_q, q]), np.concatenate([true_node, node])
            few += np.count_nonzero(np.unique(q, return_counts=True)[1] * 2 <= FIRST_BEAM)
            audited += QUERIES
        if audited >= len(order):
            return true_q, true_node
        while beam * 10 < n:
            ids, similar = self._find(exact, beam, self.layers)
            hit = similar >= least - 1e-4
            full = hit.sum(axis=1) * 2 > beam
            q, c = np.nonzero(hit & ~full[:, None])
            q, node = self._verify(queries, q, ids[q, c], least, own)
            more_q, more_node = self._scan(queries, np.flatnonzero(full), least, own)
            q, node = np.concatenate([q, more_q]), np.concatenate([node, more_node])
            missed = np.unique(true_q[~np.isin(true_q * n + true_node, q * n + node)])
            if len(missed) <= (1 - RECALL) * few:
                rest = np.isin(q, order[audited:])
                return np.concatenate([true_q, q[rest]]), np.concatenate([true_node, node[rest]])
            beam *= 2
        return self._scan(queries, order, least, own)

    def _scan(self, queries: np.ndarray, rows: np.ndarray, least: float, own: bool) -> tuple[np.ndarray, np.ndarray]:
        found = [(np.zeros(0, int), np.zeros(0, int))]
        for at in range(0, len(rows), QUERIES):
            part = rows[at:at + QUERIES]
            q, node = np.nonzero(queries[part].astype(np.float32) @ self.vectors.T >= least - 1e-4)
            found.append(self._verify(queries, part[q], node, least, own))
        return tuple(np.concatenate(x) for x in zip(*found))

    def _verify(self, queries: np.ndarray, q: np.ndarray, node: np.ndarray, least: float, own: bool) -> tuple:
        keep = [np.einsum("nd,nd->n", queries[q[i:i + 65536]], self.exact[node[i:i + 65536]]) >= least
                for i in range(0, len(q), 65536)]
        keep = np.concatenate(keep) if keep else np.zeros(0, bool)
        if own:
            keep &= q != node
        return q[keep], node[keep]


def _unit(column: pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # so that no square overflows or vanishes
    return vectors / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))


def _build(table: pa.Table) -> pa.Table:
    order = np.argsort(table.column("entry").to_numpy())
    table = table.take(pa.array(order))
    vectors = _unit(table.column("embedding"))
    graph = SmallWorld(vectors)
    return pa.table({
        "label": table.column("label")[:1], "size": table.column("size")[:1], "shard": table.column("shard")[:1],
        "entries": pa.array([table.column("entry").to_pylist()], pa.list_(pa.int64())),
        "copies": pa.array([table.column("copies").to_pylist()], pa.list_(pa.int64())),
        "vectors": pa.array([vectors.tobytes()], pa.binary()),
        "layers": pa.array([pickle.dumps([(nodes[:1], links) for nodes, links in graph.layers])], pa.binary())})


def _lookup(least: float):
    def run(table: pa.Table) -> pa.Table:
        row = {name: table.column(name)[0].as_py() for name in table.column_names}
        side, graphs = {}, {}
        for s in "ab":
            ids = np.array(row[f"entries_{s}"], np.int64)
            side[s] = ids, np.array(row[f"copies_{s}"], np.int64), np.frombuffer(
                row[f"vectors_{s}"]).reshape(len(ids), -1)
            graph = graphs[s] = SmallWorld.__new__(SmallWorld)
            graph.exact, graph.layers = side[s][2], pickle.loads(row[f"layers_{s}"])
            graph.vectors = graph.exact.astype(np.float32)
        same = row["a"] == row["b"]
        there = graphs["b"].within(side["a"][2], least, same)
        back = there if same else graphs["a"].within(side["b"][2], least)
        # A link found from either end counts for both.
        pairs = np.unique(np.concatenate([there[0], back[1]]) * len(side["b"][0]) + np.concatenate([there[1], back[0]]))
        q, node = pairs // len(side["b"][0]), pairs % len(side["b"][0])
        found = []
        sides = [("a", "b", q, node)] if same else [("a", "b", q, node), ("b", "a", node, q)]
        for mine, other, i, j in sides:
            links = np.bincount(i, side[other][1][j], len(side[mine][0])).astype(np.int64)
            found.append((side[mine][0][links > 0], links[links > 0]))
        # One link per entry is enough to keep what is connected: a spanning forest of the links.
        parent = list(range(len(side["a"][0]) + len(side["b"][0])))

        def root(x: int) -> int:
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        shift, names = (0 if same else len(side["a"][0])), np.concatenate([side["a"][0], side["b"][0]])
        for i, j in zip(q.tolist(), (node + shift).tolist()):
            i, j = root(i), root(j)
            if i != j:
                parent[max(i, j)] = min(i, j)
        roots = np.array([root(i) for i in range(len(parent))], np.int64)
        moved = np.flatnonzero(roots != np.arange(len(parent)))
        entries = np.concatenate([*(f[0] for f in found), names[moved]])
        return pa.table({"entry": entries,
                         "links": np.concatenate([*(f[1] for f in found), np.zeros(len(moved), np.int64)]),
                         "linked": np.concatenate([*(f[0] for f in found), names[roots[moved]]])})
    return run


def near_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors``.

    Only vectors with equal labels are compared.  One without a label, a null
    or zero vector, or one with null or non-finite parts links with nothing.
    Rows that repeat id, label and vector are one vector.  A row without
    vec_id links with nothing, has no component and is kept.
    """
    plain = F.col("embedding").cast("array<double>")
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull()
              & F.coalesce(F.forall(plain, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
              & F.exists(plain, lambda x: x != 0))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding", usable.alias("usable"))
    good = rows.where("usable")
    entries = staged(good.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("entry"), F.count_distinct("vec_id").alias("copies"))
        .withColumn("size", F.size("embedding")), "vectors")
    sizes = entries.groupBy("label", "size").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards"))
    dealt = entries.join(sizes, ["label", "size"]).withColumn(
        "shard", F.pmod(F.xxhash64("embedding"), F.col("shards")).cast("int")).drop("shards")
    kind = dict(entries.dtypes)["label"]
    index = staged(dealt.groupBy("label", "size", "shard").applyInArrow(
        _build, f"label {kind}, size int, shard int, entries array<bigint>, copies array<bigint>, "
                "vectors binary, layers binary"), "graphs")

    def named(side: str) -> DataFrame:
        return index.select("label", "size", F.col("shard").alias(side), *(
            F.col(c).alias(f"{c}_{side}") for c in ("entries", "copies", "vectors", "layers")))

    pairs = named("a").join(named("b"), ["label", "size"]).where("a <= b")
    found = staged(pairs.groupBy("label", "size", "a", "b").applyInArrow(
        _lookup(least), "entry long, links long, linked long"), "found")
    links = found.groupBy("entry").agg(F.sum("links").alias("links"))
    copies = good.join(entries.select("label", "embedding", "entry", "copies"), ["label", "embedding"])
    copies = staged(copies.select("vec_id", "entry", "copies"), "copies").distinct()
    parts = components(found.select(F.col("entry").alias("a"), F.col("linked").alias("b")).union(
        copies.select("vec_id", "entry")))
    counted = (copies.join(links, "entry", "left").groupBy("vec_id")
               .agg(F.sum(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return (rows.select("vec_id").join(counted, "vec_id", "left")
            .join(parts.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
