"""Near-duplicate embeddings by product quantisation, reranked by exact cosine.

Unit vectors are filed in inverted lists by their nearest coarse centre, and their residuals are coded
per subspace. A query probes every list that can hold a vector within the threshold: such a vector lies
on its own list's side of the plane between two centres, so the query can be no further than the
threshold distance from that plane. Table lookups give the distance to each code; a code is dropped only if
its stored coding error cannot bring the vector within the threshold. The rest are compared exactly.
No link is lost whatever the centres are, so these are trained on a bounded sample.

Only vectors of equal length are compared. The centres have the most frequent length; other vectors are cut or padded
with zeros to find lists and codes, which moves no two of them further apart, and are compared whole afterwards.

Defined cases: vectors link only within equal labels that are not null. Null vectors, zero vectors, and
vectors with null or non-finite components stay alone.
Copies of a vector are compared once and count as links of each other. Rows repeating a vec_id are one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import connected_components, local_components
from touchline.llm.storage import staged

BLOCK = 2000
SLACK = 1e-6


def _squares(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(1), 0)


def _fitted(x: np.ndarray, width: int) -> np.ndarray:
    """Rows cut or padded with zeros to ``width`` components."""
    return np.pad(x[:, :width], ((0, 0), (0, max(0, width - x.shape[1]))))


def k_means(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    centres = x[np.random.default_rng(0).permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        of = _squares(x, centres).argmin(1)
        n = np.bincount(of, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, of, x)
        centres[n > 0] = sums[n > 0] / n[n > 0, None]
    return centres


@dataclass
class Codebooks:
    """Coarse centres, and ``words`` (subspaces, codes, width) for the residuals."""

    centres: np.ndarray
    words: np.ndarray

    @classmethod
    def train(cls, sample: np.ndarray, lists: int, subspaces: int = 8, codes: int = 64) -> Codebooks:
        centres = k_means(sample, lists)
        rest = cls._split(sample - centres[_squares(sample, centres).argmin(1)], subspaces)
        return cls(centres, np.stack([np.resize(k_means(part, codes), (codes, part.shape[1])) for part in rest]))

    @staticmethod
    def _split(x: np.ndarray, subspaces: int) -> np.ndarray:
        width = -(-x.shape[1] // subspaces)
        padded = np.zeros((len(x), width * subspaces))
        padded[:, :x.shape[1]] = x
        return padded.reshape(len(x), subspaces, width).transpose(1, 0, 2)

    def file(self, x: np.ndarray, reach: float) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
        """Each vector's list, the lists it must probe, its codes and its coding error."""
        far = _squares(x, self.centres)
        home = far.argmin(1)
        gaps = np.sqrt(_squares(self.centres, self.centres))[home]
        beyond = far - far[np.arange(len(x)), home][:, None]
        probes = beyond <= 2 * gaps * reach + SLACK
        rest = self._split(x - self.centres[home], len(self.words))
        codes = np.stack([_squares(r, w).argmin(1) for r, w in zip(rest, self.words)], 1)
        error = sum(((r - w[c]) ** 2).sum(1) for r, w, c in zip(rest, self.words, codes.T))
        return home, [np.flatnonzero(p) for p in probes], codes.astype(np.uint8), np.sqrt(error)

    def distances(self, queries: np.ndarray, centre: int, codes: np.ndarray) -> np.ndarray:
        """Distance of each query to each coded vector of a list, from one table of the query per subspace."""
        rest = self._split(queries - self.centres[centre], len(self.words))
        total = np.zeros((len(queries), len(codes)))
        for part, words, column in zip(rest, self.words, codes.T):
            total += _squares(part, words)[:, column]
        return np.sqrt(total)


def embedding_groups(vectors: DataFrame, cosine: float = 0.98, sample_rows: int = 16_384) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label)."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label").dropDuplicates(["vec_id"])
    sound = F.col("embedding").isNotNull() & F.col("label").isNotNull() & F.forall(
        "embedding", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v)) & F.exists(
        "embedding", lambda v: v != 0)
    copies = staged(rows.where(sound).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "vectors")
    members = rows.join(copies, ["label", "embedding"], "left").select("vec_id", "first_id", "copies")
    size = copies.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    width = size["size"]
    sample = np.array([r["embedding"] for r in copies.where(F.size("embedding") == width).orderBy(F.xxhash64("first_id")).limit(sample_rows)
                      .select("embedding").toLocalIterator()])
    sample /= np.abs(sample).max(1, keepdims=True)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    books = Codebooks.train(sample, min(256, max(1, len(sample) // 64)))
    reach = float(np.sqrt(2 - 2 * cosine)) + SLACK

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for size, batch in (part for mixed in batches for part in mixed.groupby(mixed.embedding.map(len))):
            raw = np.stack(batch.embedding)
            x = raw / np.abs(raw).max(1, keepdims=True)
            home, probes, codes, error = books.file(_fitted(x / np.linalg.norm(x, axis=1, keepdims=True), width), reach)
            yield pd.DataFrame({"label": batch.label, "size": size, "first_id": batch.first_id, "copies": batch.copies,
                                "embedding": batch.embedding, "home": home, "probes": probes,
                                "codes": [c.tobytes() for c in codes], "error": error})

    label = dict(rows.dtypes)["label"]
    kind = (f"label {label}, size int, first_id bigint, copies bigint, embedding array<double>, home int, probes array<int>, "
            "codes binary, error double")
    filed = staged(copies.select("label", F.col("first_id").cast("long"), "copies", "embedding").mapInPandas(file, kind), "filed-vectors")
    queries = filed.select("label", "size", F.explode("probes").alias("list"), "first_id", "embedding")

    # Long lists and their queries are cut into blocks, and every block of one meets every block of the other.
    blocks = lambda table, by, name: table.groupBy("label", "size", F.col(by).alias("list")).agg(  # one row per list
        F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    cuts = blocks(filed, "home", "stored").join(blocks(queries, "list", "asked"), ["label", "size", "list"])
    deal = lambda cut: F.pmod(F.xxhash64("first_id"), F.col(cut)).cast("int")
    every = lambda cut: F.explode(F.sequence(F.lit(0), F.col(cut) - 1))
    keys = ["label", "size", "list", "stored_block", "asked_block"]
    stored = filed.withColumnRenamed("home", "list").join(cuts, ["label", "size", "list"]).withColumn(
        "stored_block", deal("stored")).withColumn("asked_block", every("asked"))
    asked = queries.join(cuts, ["label", "size", "list"]).withColumn("asked_block", deal("asked")).withColumn(
        "stored_block", every("stored"))

    stored, asked = stored.toDF(*stored.columns), asked.toDF(*asked.columns)

    def compare(key: tuple, held: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame({"first_id": np.zeros(0, np.int64), "links": np.zeros(0, np.int64), "root": np.zeros(0, np.int64)})
        if held.empty or wanted.empty:
            return out
        codes = np.frombuffer(b"".join(held.codes), np.uint8).reshape(len(held), -1)
        x, q = np.stack(held.embedding), np.stack(wanted.embedding)
        x, q = (v / np.abs(v).max(1, keepdims=True) for v in (x, q))
        norms = np.linalg.norm(x, axis=1)
        unit = _fitted(q / np.linalg.norm(q, axis=1, keepdims=True), width)
        ids, asks = held.first_id.to_numpy(), wanted.first_id.to_numpy()
        left, right = [], []
        for at in range(0, len(q), 256):
            near = books.distances(unit[at:at + 256], int(key[2]), codes) <= reach + held.error.to_numpy() + SLACK
            i, j = np.nonzero(near & (asks[at:at + 256, None] != ids))
            for some in range(0, len(i), 1 << 16):
                a, b = i[some:some + (1 << 16)] + at, j[some:some + (1 << 16)]
                alike = (q[a] * x[b]).sum(1) / (np.linalg.norm(q[a], axis=1) * norms[b]) >= cosine
                left.append(a[alike])
                right.append(b[alike])
        if not left:
            return out
        left, right = np.concatenate(left), np.concatenate(right)
        nodes, of = np.unique(np.concatenate([asks[left], ids[right]]), return_inverse=True)
        root = nodes[local_components(of[:len(left)], of[len(left):], len(nodes))]
        links = np.bincount(of[:len(left)], held.copies.to_numpy()[right], len(nodes)).astype(np.int64)
        return pd.DataFrame({"first_id": nodes, "links": links, "root": root})

    near = staged(stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        compare, "first_id bigint, links bigint, root bigint"), "vector-links")
    links = near.groupBy("first_id").agg(F.sum("links").alias("links"))
    groups = connected_components(near.select(F.col("first_id").alias("a"), F.col("root").alias("b")))
    component = F.coalesce("component", "first_id", "vec_id")
    return (members.join(links, "first_id", "left").join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
            .select("vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
                    component.alias("component_id"), (component == F.col("vec_id")).alias("kept")))
