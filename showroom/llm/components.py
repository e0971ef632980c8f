"""Connected components of very large graphs of long ids.

Tasks first contract their own edges with a union-find forest, so a dense
cluster leaves each task as a star. What is left is settled by alternating
"large star" and "small star" steps: every node hands its larger, then its
smaller, neighbours on to the least node it knows. Both are a join and a
minimum that is combined before it is shuffled, so no node's neighbours ever
meet in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showroom.session import stage


class Forest:
    """Union-find over ``0 .. n-1``; each tree's root is its least member."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        self.parent[max(i, j)] = min(i, j)

    def roots(self) -> np.ndarray:
        return np.array([self.root(i) for i in range(len(self.parent))], np.int64)


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = np.stack([batch.column(c).to_numpy() for c in "ab"])
        nodes, places = np.unique(ends, return_inverse=True)
        forest = Forest(len(nodes))
        for i, j in zip(*places.reshape(2, -1).tolist()):
            forest.join(i, j)
        root = forest.roots()
        moved = root != np.arange(len(nodes))
        yield pa.record_batch({"a": pa.array(nodes[moved]), "b": pa.array(nodes[root[moved]])})


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)`` that has a
    neighbour other than itself; the component is its least node."""
    found = stage(edges.select("a", "b").mapInArrow(_contract, "a long, b long"), "edges")
    before = None
    while True:
        both = found.unionByName(found.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        larger = stage(larger, "large-star")
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        found = stage(smaller.unionByName(least.select("a", F.col("low").alias("b"))).distinct(), "small-star")
        now = found.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return found.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                found.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
