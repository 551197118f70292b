"""Connected components: distributed over an edge table, and inside one block of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.storage import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node that an edge (a, b) touches; component is its smallest reachable node.

    Each round links larger neighbours to a node's smallest neighbour, then smaller ones, so long
    chains halve and no group is gathered in one place. Only edges move, and each round is written out.
    """
    edges = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "edges")
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            break
        before = mark
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = (large.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .union(least)).distinct()
        edges = staged(small, "edges")
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
        edges.select("b", "b").distinct())


def local_components(left: np.ndarray, right: np.ndarray, nodes: int) -> np.ndarray:
    """The smallest index reachable from each of ``nodes`` indexes over the pairs (left, right)."""
    label = np.arange(nodes)
    while True:
        low = np.minimum(label[left], label[right])
        after = label.copy()
        np.minimum.at(after, left, low)
        np.minimum.at(after, right, low)
        np.minimum.at(after, label[left], low)
        np.minimum.at(after, label[right], low)
        after = after[after]
        if np.array_equal(after, label):
            return label
        label = after
