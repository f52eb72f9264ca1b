"""Connected components of a link table.

Each task first replaces the links it holds by stars around the smallest node
they reach.  What spans several tasks is then joined by alternating star
contractions, until every component is one star.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclens.llm.tables import staged

#: Links that a task contracts at a time, which bounds its memory.
LINKS_AT_ONCE = 2_000_000


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point each node's neighbours at the smallest node around it.

    ``larger_only`` moves only the neighbours above the node (large star);
    otherwise each node gathers the neighbours below it (small star).
    """
    pairs = edges.union(edges.select("b", "a")) if larger_only else edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    moved = pairs.join(smallest, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            smallest.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def contract(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node that links reach from a smaller one, and the smallest it reaches."""
    nodes, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = where[:len(a)], where[len(a):]
    root = np.arange(len(nodes))
    while True:
        low, high = np.minimum(root[x], root[y]), np.maximum(root[x], root[y])
        if (low == high).all():
            break
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _contract_in_tasks(edges: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def stars() -> pa.RecordBatch:
            a, b = (np.concatenate([batch.column(c).to_numpy() for batch in held]) for c in ("a", "b"))
            return pa.RecordBatch.from_arrays([pa.array(ids) for ids in contract(a, b)], names=["a", "b"])

        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= LINKS_AT_ONCE:
                yield stars()
                held, size = [], 0
        if size:
            yield stars()

    return edges.mapInArrow(run, "a long, b long")


def _all_stars(edges: DataFrame) -> bool:
    """Whether each node points at one other, which itself points at none."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("out")).union(edges.select("b", F.lit(0)))
    return ends.groupBy("node").agg(F.sum("out").alias("n"), F.min("out").alias("least")).where(
        "n > 1 OR n = 1 AND least = 0").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """node and component, the smallest node reachable, for every node that has a link.

    ``edges`` has two long columns; direction, repeats and self-links
    don't matter, and links with a null end are left out.  Each round is
    stored, so a lost executor repeats one round.
    """
    edges = staged(_contract_in_tasks(edges.toDF("a", "b").where("a <> b").distinct()), "links")
    while not _all_stars(edges):
        edges = staged(_contract_in_tasks(_stars(_stars(edges, True), False)), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
