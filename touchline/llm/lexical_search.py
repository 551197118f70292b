"""Rank all documents for many queries at once, sharing the work of terms that queries have in common.

Scores are BM25-like in whole numbers. Sets of terms that occur together in several queries are found first. For every
document the score of such a set is added up once, and queries are sums of sets and single terms along a
graph in which larger sets are built from smaller ones.

Terms are runs of ASCII letters, digits and all characters beyond ASCII; A-Z count as a-z. Queries are
handled in blocks, and each block's terms and graph are all that a task holds besides its documents.

Defined cases: null and empty texts have no terms; such queries get no rows, and such documents do not count.
A repeated query row is ranked again, a repeated document takes a rank of its own. Equal scores rank by doc_id,
null ids last. Other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.storage import staged
from touchline.llm.textarrays import range_hashes, row_chunks, text_buffers

QUERIES_AT_ONCE = 1000
_CHUNK_DOCUMENTS = 512
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] = _LOWER[97:123]
_IN_TERM = np.zeros(256, bool)
_IN_TERM[48:58] = _IN_TERM[65:91] = _IN_TERM[97:123] = _IN_TERM[128:] = True


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and for each row the index of its first term (one more at the end)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_TERM[data]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] |= inside[edges + 1]  # a term never reaches into the next row
    ends[edges - 1] |= inside[edges]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return range_hashes(_LOWER[data], starts, ends), np.searchsorted(starts, offsets)


@dataclass
class SharingGraph:
    """Sums to form, in order: node ``terms + k`` adds the two nodes ``sums[k]``; query ``q`` adds ``queries[q]``."""

    terms: int
    sums: list[tuple[int, int]]
    queries: list[list[int]]


def share_terms(queries: list[list[int]], terms: int) -> SharingGraph:
    """Replace pairs of nodes that several queries have in common by one node, until no pair is shared.

    Queries list their terms from the most to the least common, so those with the same common terms share them as neighbours.
    """
    uses = Counter(t for q in queries for t in q)
    queries = [sorted(q, key=lambda t: (-uses[t], t)) for q in queries]
    sums: list[tuple[int, int]] = []
    while True:
        pairs = Counter(p for q in queries for p in set(zip(q, q[1:])))
        shared = {p: n for p, n in pairs.items() if n > 1}
        if not shared:
            return SharingGraph(terms, sums, queries)
        made: dict[tuple[int, int], int] = {}
        for k, q in enumerate(queries):
            out, i = [], 0
            while i < len(q):
                here, after = shared.get(tuple(q[i:i + 2]), 0), shared.get(tuple(q[i + 1:i + 3]), 0)
                if here and here >= after:
                    pair = q[i], q[i + 1]
                    if pair not in made:
                        made[pair] = terms + len(sums)
                        sums.append(pair)
                    out.append(made[pair])
                    i += 2
                else:
                    out.append(q[i])
                    i += 1
            queries[k] = out


def term_counts(documents: DataFrame, wanted: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, counts): each document's number of terms, and those in the sorted hashes ``wanted``."""
    known = documents.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = known.value
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            for low, high in row_chunks(offsets):
                hashes, first = term_hashes(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
                at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                hit = np.flatnonzero(keys[at] == hashes)
                row = np.searchsorted(first, hit, "right") - 1
                found, counts = np.unique(row * len(keys) + at[hit], return_counts=True)
                ends = np.searchsorted(found, np.arange(high - low + 1) * len(keys)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(v.astype(np.int32))) for v in (found % len(keys), counts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(np.diff(first), pa.int64()), *lists],
                    ["doc_id", "n", "terms", "counts"])

    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(count, "doc_id bigint, n bigint, terms array<int>, counts array<int>")


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the ``k`` best scores above 0, ties by id; ids are sorted already."""
    some = np.flatnonzero(scores > 0)
    if len(some) > k:
        limit = np.partition(scores[some], len(some) - k)[len(some) - k]
        some = some[scores[some] >= limit]
    return some[np.argsort(-scores[some], kind="stable")[:k]]


def _partial_ranks(counted: DataFrame, graph: SharingGraph, weights: np.ndarray, documents: int, length: int, k: int) -> DataFrame:
    """(query, doc_id, score) of the ``k`` best documents of each partition for each query."""
    plan = counted.sparkSession.sparkContext.broadcast((graph, weights))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph, weights = plan.value
        last = np.iinfo(np.int64).max
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in graph.queries]
        for batch in batches:
            for low in range(0, batch.num_rows, _CHUNK_DOCUMENTS):
                part = batch.slice(low, _CHUNK_DOCUMENTS)
                ids = np.asarray(part.column(0).fill_null(last))
                lengths = np.asarray(part.column(2).value_lengths()).astype(np.int64)
                terms, tf = (np.asarray(part.column(c).flatten()).astype(np.int64) for c in (2, 3))
                order = np.argsort(ids, kind="stable")
                place = np.empty(len(ids), np.int64)
                place[order] = np.arange(len(ids))
                ids = ids[order]
                m = 25 + (75 * np.asarray(part.column(1)) * documents) // length
                nodes = np.zeros((graph.terms + len(graph.sums), len(ids)), np.int64)
                nodes[terms, np.repeat(place, lengths)] = weights[terms] * ((10**9 * tf) // (1000 * tf + 8 * np.repeat(m, lengths)))
                for node, (a, b) in enumerate(graph.sums, graph.terms):
                    np.add(nodes[a], nodes[b], out=nodes[node])
                for q, parts in enumerate(graph.queries):
                    if not parts:
                        continue
                    scores = nodes[parts].sum(0)
                    held = best[q]
                    if len(held[0]) == k and scores.max() < held[0][-1]:
                        continue
                    some = _best(scores, ids, k)
                    both, both_ids = np.concatenate([held[0], scores[some]]), np.concatenate([held[1], ids[some]])
                    top = np.lexsort((both_ids, -both))[:k]
                    best[q] = both[top], both_ids[top]
        sizes = [len(b[0]) for b in best]
        ids = np.concatenate([b[1] for b in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), sizes), pa.int32()), pa.array(ids, pa.int64(), mask=ids == last),
             pa.array(np.concatenate([b[0] for b in best]), pa.int64())], ["query", "doc_id", "score"])

    return counted.where("size(terms) > 0").mapInArrow(rank, "query int, doc_id bigint, score bigint")


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents (doc_id, text) for each row of ``queries`` (item_id, text)."""
    spark, kind = documents.sparkSession, queries.schema["item_id"].dataType.simpleString()
    ranked = None
    for block in batched(queries.select("item_id", F.col("text").cast("string")).toLocalIterator(), QUERIES_AT_ONCE):
        data, offsets = text_buffers(pa.array([row[1] for row in block], pa.string()))
        hashes, first = term_hashes(data, offsets)
        if not len(hashes):
            continue
        wanted, of = np.unique(hashes, return_inverse=True)
        graph = share_terms([of[a:b].tolist() for a, b in zip(first, first[1:])], len(wanted))
        counted = staged(term_counts(documents, wanted), "term-counts")
        total, length = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        if not total:
            continue
        holding = np.zeros(len(wanted), np.int64)
        for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = count
        weights = np.floor(1000 * np.log((2 * total + 2) / (2 * holding + 1))).astype(np.int64)
        best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        names = spark.createDataFrame([(q, row[0]) for q, row in enumerate(block)], f"query int, item_id {kind}")
        found = (_partial_ranks(counted, graph, weights, total, length, k)
                 .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                 .join(names, "query").select("item_id", "rank", "doc_id", "score"))
        ranked = found if ranked is None else ranked.union(found)
    return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint") if ranked is None else ranked
