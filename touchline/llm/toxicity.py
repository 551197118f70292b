"""Toxicity scores from a linear classifier on character n-grams.

Features are runs of 4 to 6 bytes that occur in a text, scaled by the log ratio of their shares in
toxic and clean texts, and weighted by logistic regression. Shares, selection and weights come from at most
``per_class`` labelled texts of each class, those with the smallest hashed ids; every text is scored whole.

Defined cases: A-Z count as a-z and any white space as a space. Null and empty texts get the score of a
text without features. Without labels of both classes every score is the smoothed share of toxic labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.storage import staged
from touchline.llm.textarrays import mix, row_chunks, text_buffers
from touchline.session import size_batches

SIZES = (4, 5, 6)
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[9:14] = 32
_FILTER_BITS = 22


def _grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the hashes of all n-grams that lie within a row, and their positions."""
    values = _PLAIN[data].astype(np.uint64) + np.uint64(1)
    end_of_row = np.repeat(offsets[1:], np.diff(offsets))
    rolled = values.copy()
    for size in range(2, max(SIZES) + 1):
        if len(data) < size:
            return
        rolled = rolled[:-1] * np.uint64(0x100000001B3) + values[size - 1:]
        if size in SIZES:
            at = np.flatnonzero(np.arange(len(rolled)) + size <= end_of_row[:len(rolled)])
            yield mix(rolled[at]), at


@dataclass
class ToxicityModel:
    keys: np.ndarray
    weights: np.ndarray
    intercept: float

    def __post_init__(self):
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.keys >> np.uint64(64 - _FILTER_BITS)] = True

    def features(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Row and feature number of every feature that occurs in a row, once each, by chunks of rows."""
        data, offsets = text_buffers(column)
        for low, high in row_chunks(offsets):
            part, at = data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
            found = [np.zeros(0, np.int64)]
            for grams, places in _grams(part, at):
                some = np.flatnonzero(self.maybe[grams >> np.uint64(64 - _FILTER_BITS)])
                number = np.minimum(np.searchsorted(self.keys, grams[some]), len(self.keys) - 1)
                hit = self.keys[number] == grams[some]
                row = np.searchsorted(at, places[some[hit]], "right") - 1
                found.append(row * len(self.keys) + number[hit])
            cells = np.unique(np.concatenate(found))
            yield cells // len(self.keys), cells % len(self.keys), high - low

    def scores(self, column: pa.Array) -> np.ndarray:
        parts = [np.zeros(0)]
        if not len(self.keys):
            parts.append(np.zeros(len(column)))
        else:
            parts += [np.bincount(row, self.weights[number], rows) for row, number, rows in self.features(column)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate(parts) + self.intercept, -500, 500)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression, by accelerated gradient steps.

    Every vector has the matrix's own type: numpy would copy the whole matrix in each product otherwise.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    y = y.astype(x.dtype)
    ridge = np.full(x.shape[1], penalty, x.dtype)
    ridge[-1] = 0
    direction = np.ones(x.shape[1], x.dtype)
    for _ in range(15):  # the largest eigenvalue bounds the step
        direction = x.T @ (x @ direction)
        direction /= np.linalg.norm(direction)
    rate = float(1 / (0.25 * np.linalg.norm(x @ direction) ** 2 / len(x) * 1.05 + penalty))
    weights = ahead = np.zeros(x.shape[1], x.dtype)
    for step in range(steps):
        error = 1 / (1 + np.exp(-np.clip(x @ ahead, -80, 80))) - y
        after = ahead - rate * (x.T @ error / len(x) + ridge * ahead)
        ahead = after + step / (step + 3) * (after - weights)
        weights = after
    return weights[:-1], float(weights[-1])


def train_toxicity(texts: DataFrame, labels: DataFrame, per_class: int = 4000, features: int = 2048) -> ToxicityModel:
    """Fit on ``texts`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) marks."""
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    prior = float(np.log((totals.get(1, 0) + 0.5) / (totals.get(0, 0) + 0.5)))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    sample = known.where("toxic = 1").orderBy(*order).limit(per_class).union(
        known.where("toxic = 0").orderBy(*order).limit(per_class))
    rows = staged(texts.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text"),
                  "labelled-texts")
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    none = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), prior)
    if len(sizes) < 2:
        return none

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = np.asarray(batch.column(0)).astype(bool)
            data, offsets = text_buffers(batch.column(1))
            for low, high in row_chunks(offsets):
                each = [[], []]
                for row in range(low, high):
                    part = data[offsets[row]:offsets[row + 1]]
                    each[int(toxic[row])] += [np.unique(g) for g, _ in _grams(part, np.array([0, len(part)]))]
                for kind, grams in enumerate(each):
                    if grams:
                        keys, n = np.unique(np.concatenate(grams), return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(keys.view(np.int64)), pa.array(n * kind), pa.array(n * (1 - kind))],
                            ["gram", "toxic", "clean"])

    counts = rows.mapInArrow(count, "gram bigint, toxic bigint, clean bigint").groupBy("gram").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic + clean >= 3")
    toxic, clean = F.col("toxic") / sizes[1], F.col("clean") / sizes[0]
    best = counts.orderBy(((toxic - clean) * (toxic - clean) / (toxic + clean)).desc(), "gram").limit(features).toPandas()
    if best.empty:
        return none
    best = best.assign(key=best.gram.to_numpy().view(np.uint64)).sort_values("key")
    ratio = np.log(((best.toxic + 1) / (sizes[1] + 2)) / ((best.clean + 1) / (sizes[0] + 2))).to_numpy()
    model = ToxicityModel(best.key.to_numpy(), ratio, 0.0)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for row, number, size in model.features(batch.column(1)):
                bits = np.zeros((size, len(model.keys)), bool)
                bits[row, number] = True
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, size), pa.array([b.tobytes() for b in np.packbits(bits, 1)], pa.binary())],
                    ["toxic", "features"])
                first += size

    table = rows.mapInArrow(extract, "toxic int, features binary").toPandas()
    bits = np.frombuffer(b"".join(table.features), np.uint8).reshape(len(table), -1)
    x = np.unpackbits(bits, 1, len(ratio)).astype(np.float32) * ratio.astype(np.float32)
    weights, intercept = fit_logistic(x, table.toxic.to_numpy())
    return ToxicityModel(model.keys, weights * ratio, intercept + prior - float(np.log(sizes[1] / sizes[0])))


def score_toxicity(texts: DataFrame, model: ToxicityModel, column: str = "text", name: str = "toxicity") -> DataFrame:
    """Add ``name`` (0 to 1) to every row."""
    kept = [c for c in texts.columns if c.lower() != name]
    rows = texts.select(*(F.col(f"`{c}`") for c in kept), F.col(column).cast("string").alias("_scored"))
    size_batches(texts.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(batch.column(batch.num_columns - 1))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], [*kept, name])

    return rows.mapInArrow(score, rows.drop("_scored").schema.add(name, "double"))
