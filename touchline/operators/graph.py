"""Influence ranking on each match's pass network.

The network of one match has at most one node per tracked player, a small
bound independent of match length, so each match's power iteration runs as
one pandas group on an executor; matches are independent and spread over the
cluster by ``applyInPandas``.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship this module's functions to Python workers by value, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAMPING = 0.85
TOLERANCE = 1e-10
MAX_ITERATIONS = 10_000

RANK_SCHEMA = "match_id bigint, object_id int, score double"


def pagerank(nodes: list[int], edges: list[tuple[int, int, float]], damping: float = DAMPING,
             tolerance: float = TOLERANCE) -> dict[int, float]:
    """Weighted PageRank; nodes without out-edges spread uniformly; scores sum to 1."""
    index = {n: i for i, n in enumerate(nodes)}
    size = len(nodes)
    if size == 0:
        return {}
    weights = np.zeros((size, size))
    for src, dst, w in edges:
        weights[index[src], index[dst]] += w
    out = weights.sum(axis=1)
    dangling = out == 0
    transition = np.divide(weights, out[:, None], out=np.zeros_like(weights), where=~dangling[:, None])
    score = np.full(size, 1.0 / size)
    for _ in range(MAX_ITERATIONS):
        spread = score[dangling].sum() / size
        new = (1.0 - damping) / size + damping * (score @ transition + spread)
        new /= new.sum()
        change = np.abs(new - score).max()
        score = new
        if change < tolerance:
            return {n: float(score[index[n]]) for n in nodes}
    raise ArithmeticError(f"scores of {size} players still change after {MAX_ITERATIONS} iterations")


def _rank_group(pdf: pd.DataFrame) -> pd.DataFrame:
    match_id = int(pdf["match_id"].iloc[0])
    nodes = sorted(set(pdf["from_id"].astype(int)) | set(pdf["to_id"].astype(int)))
    edges = list(zip(pdf["from_id"].astype(int), pdf["to_id"].astype(int), pdf["passes"].astype(float)))
    scores = pagerank(nodes, edges)
    return pd.DataFrame({"match_id": [match_id] * len(nodes), "object_id": nodes,
                         "score": [scores[n] for n in nodes]})


def player_influence_rank(network: DataFrame) -> DataFrame:
    """PageRank score per (match, player) over pass_network edges."""
    return (network.select("match_id", "from_id", "to_id", "passes")
            .groupBy("match_id").applyInPandas(_rank_group, RANK_SCHEMA))
