"""Connected components of a distributed edge list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.session import ensure_checkpoint_dir


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 and edges (a, b): the smallest node of each component."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node with an edge to another node.

    ``edges`` holds two long columns ``a`` and ``b``.  The component is the
    smallest node reachable.  Nodes are re-linked to their smallest neighbour
    from both sides in turn until every component is a star.  Each step needs only a
    minimum per node and a join, so a node with very many neighbours is never
    gathered; every step is written to the shared checkpoint folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)

    def settled(frame: DataFrame) -> tuple[DataFrame, tuple]:
        frame = (
            frame.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct()
            .checkpoint()
        )
        return frame, tuple(frame.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges, mark = settled(edges)
    while mark[0]:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        lowest = lowest.select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        below = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(below, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges, new = settled(small.union(below.select("a", F.col("low").alias("b"))))
        if new == mark:
            break
        mark = new
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
