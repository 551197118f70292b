"""Token ids of all documents in Huffman-coded files.

Texts are encoded with a ``tokenizers`` file, ids are counted over all documents, and each id gets a
canonical Huffman code of at most 16 bits, or as many more as a large vocabulary takes. A file holds documents in ascending doc_id order. Each
document is a block that can be read alone: its bits, and the bit offset of every 512th id, from where
decoding looks up the longest code's bits at a time. A block also holds the position of its first id in its file. The codes'
lengths and the position of each file in the whole sequence stand in the same folder, so a reader needs nothing else.

Defined cases: null and empty texts hold the end id only. Repeated and null doc_ids are blocks of their own, null
ones first. An empty table makes files without blocks.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.storage import staged
from touchline.llm.textarrays import Memo, ragged_index, range_hashes, row_chunks, text_buffers

LONGEST = 16
EVERY = 512
JOINED = 200


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    vocabulary = tokenizer.get_vocab()
    widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    widths[list(vocabulary.values())] = [len(token) for token in vocabulary]  # one character stands for one byte
    return tokenizer, widths, Memo()


def _visible(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a visible character begins, and where one ends; two-byte characters above U+00BF are visible."""
    plain = (data > 32) & (data < 127)
    lead = (data >= 0xC3) & (data < 0xE0)
    ends = plain.copy()
    ends[1:] |= lead[:-1]
    return plain | lead, ends


def _encode(path: str, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all rows, each followed by ``end_id``, and their number per row.

    Byte-level BPE splits texts before a single space between visible characters, so the pieces between
    such spaces are encoded once each. New pieces are joined for the tokenizer, which has much to do for each
    text besides its words; the ids' widths in bytes then tell the pieces apart.
    """
    begins, finishes = _visible(data)
    cut = data == 32
    cut[:1] = False
    cut[1:] &= finishes[:-1]
    cut[:-1] &= begins[1:]
    cut[-1:] = False
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    keys = range_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends)
    keys, one, of = np.unique(keys, return_index=True, return_inverse=True)
    tokenizer, widths, memo = _tokenizer(path)

    def encode_new(new: np.ndarray) -> tuple:
        low, sizes = starts[one[new]], (ends - starts)[one[new]]
        joins = (sizes > 1) & (data[low] == 32) & begins[np.minimum(low + 1, len(data) - 1)] & finishes[low + sizes - 1]
        order = np.argsort(~joins, kind="stable")
        bounds = np.concatenate([[0], np.cumsum(sizes[order])])
        raw = data[ragged_index(low[order], sizes[order])].tobytes()
        texts = bounds[np.concatenate([np.arange(0, joins.sum(), JOINED), np.arange(joins.sum(), len(new) + 1)])].tolist()
        parts = []
        for k in range(0, len(texts) - 1, 500):
            some = [raw[x:y].decode("utf-8") for x, y in pairwise(texts[k:k + 501])]
            found = tokenizer.encode_batch_fast(some, add_special_tokens=False)
            parts.append(np.fromiter(chain.from_iterable(e.ids for e in found), np.int32))
        ids = np.concatenate(parts)
        return new[order], np.diff(np.searchsorted(np.cumsum(widths[ids]), bounds, "right")), ids

    first, counts = memo.runs(keys, encode_new)
    rows = np.searchsorted(starts, offsets)
    sizes = np.diff(np.concatenate([[0], np.cumsum(counts[of])])[rows]) + 1
    ids = np.full(int(sizes.sum()), end_id, np.int32)
    ids[ragged_index(np.cumsum(sizes) - sizes, sizes - 1)] = memo.ids[ragged_index(first[of], counts[of])]
    return ids, sizes


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Lengths of a Huffman code for the ids that occur; if it is too long, small counts are raised until it fits.

    The longest code has room for a quarter more ids than occur, so that frequent ones keep short codes.
    """
    used = np.flatnonzero(counts)
    longest = max(longest, (len(used) + len(used) // 4).bit_length())
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    weight = counts[used].astype(np.float64)
    least = weight.sum() / (1 << longest)
    while True:
        heap = [(w, k) for k, w in enumerate(weight.tolist())]
        heapq.heapify(heap)
        parent, new = [0] * (2 * len(used) - 1), len(used)
        while len(heap) > 1:
            (a, i), (b, j) = heapq.heappop(heap), heapq.heappop(heap)
            parent[i] = parent[j] = new
            heapq.heappush(heap, (a + b, new))
            new += 1
        depth = [0] * new
        for k in range(new - 2, -1, -1):
            depth[k] = depth[parent[k]] + 1
        if max(depth[:len(used)]) <= longest:
            lengths[used] = depth[:len(used)]
            return lengths
        weight = np.maximum(weight, least)
        least *= 1.5


class HuffmanCode:
    """Canonical code: shorter codes first, then smaller ids."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.longest = max(LONGEST, int(self.lengths.max(initial=0)))
        order = np.flatnonzero(lengths)
        order = order[np.argsort(lengths[order], kind="stable")]
        spans = 1 << (self.longest - self.lengths[order])
        self.codes = np.zeros(len(lengths), np.int64)
        self.codes[order] = (np.cumsum(spans) - spans) >> (self.longest - self.lengths[order])
        self.table = np.zeros(1 << self.longest, np.int32)
        self.table[:spans.sum()] = np.repeat(order, spans)

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> list[tuple[bytes, np.ndarray]]:
        """Each row's bits, and the bit offset of every 512th of its ids."""
        width = self.lengths[ids]
        upto = np.concatenate([[0], np.cumsum(width)])
        rows = np.concatenate([[0], np.cumsum(sizes)])
        room = (np.diff(upto[rows]) + 31) // 32 * 32
        shift = np.cumsum(room) - room - upto[rows[:-1]]
        at = upto[:-1] + np.repeat(shift, sizes)
        value = self.codes[ids] << (64 - width - (at & 31))
        words = np.bincount(at >> 5, (value >> 32) & 0xFFFFFFFF, int(room.sum()) // 32 + 1)
        words += np.bincount((at >> 5) + 1, value & 0xFFFFFFFF, len(words) + 1)[:len(words)]
        bits = words.astype(np.uint32).astype(">u4").tobytes()
        ends = (np.cumsum(room) // 8).tolist()
        return [(bits[a:b], (upto[x:y:EVERY] - upto[x]).astype(np.int32))
                for a, b, x, y in zip([0, *ends], ends, rows[:-1].tolist(), rows[1:].tolist())]

    def decode(self, blocks: list[bytes], marks: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
        """Ids of all blocks; the runs between bit offsets advance together."""
        data = np.frombuffer(b"".join(blocks) + bytes(8), np.uint8).astype(np.int64)
        begin = np.concatenate([[0], np.cumsum([len(b) for b in blocks])])[:-1] * 8
        runs = np.array([len(m) for m in marks], np.int64)
        at = np.repeat(begin, runs) + np.concatenate([np.zeros(0, np.int64), *marks])
        place = np.arange(int(runs.sum())) - np.repeat(np.cumsum(runs) - runs, runs)
        left = np.minimum(np.repeat(sizes, runs) - place * EVERY, EVERY)
        out = np.repeat(np.cumsum(sizes) - sizes, runs) + place * EVERY
        order = np.argsort(-left, kind="stable")
        at, out, left = at[order], out[order], left[order]
        ids = np.zeros(int(sizes.sum()), np.int32)
        for step in range(int(left[0]) if len(left) else 0):
            n = int(np.searchsorted(-left, -step, "left"))
            byte = at[:n] >> 3
            window = data[byte] << 24 | data[byte + 1] << 16 | data[byte + 2] << 8 | data[byte + 3]
            window = window >> (32 - self.longest - (at[:n] & 7)) & ((1 << self.longest) - 1)
            found = self.table[window]
            ids[out[:n] + step] = found
            at[:n] += self.lengths[found]
        return ids


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return np.asarray(column.flatten()), np.asarray(column.value_lengths()).astype(np.int64)


def write_token_files(texts: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0) -> None:
    """Write the ids of every row of ``texts`` (doc_id, text) to ``folder``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            for low, high in row_chunks(offsets, 1 << 22):
                ids, sizes = _encode(tokenizer_path, data[offsets[low]:offsets[high]],
                                     offsets[low:high + 1] - offsets[low], end_id)
                small = ids.astype(np.uint32).view(np.uint16)[::2] if ids.max(initial=0) < 1 << 16 else ids
                ends = (np.cumsum(sizes) * small.itemsize).tolist()
                raw = small.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(sizes),
                     pa.array([raw[a:b] for a, b in zip([0, *ends], ends)], pa.binary())], ["doc_id", "n_tokens", "ids"])

    def unpack(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.asarray(batch.column("n_tokens"))
        rows = batch.column("ids").to_pylist()
        return np.concatenate([np.zeros(0, np.int64)] + [np.frombuffer(r, np.uint16 if len(r) == 2 * n else np.int32)
                                                         for r, n in zip(rows, sizes)]).astype(np.int64), sizes

    rows = texts.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    tokens = staged(rows.mapInArrow(encode, "doc_id bigint, n_tokens bigint, ids binary"), "token-ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            more = np.bincount(unpack(batch)[0], minlength=len(total))
            more[:len(total)] += total
            total = more
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    found = tokens.select("n_tokens", "ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(found.id.max()) + 1 if len(found) else 1, np.int64)
    counts[found.id] = found.n
    lengths = code_lengths(counts)
    code = HuffmanCode(lengths)
    spark = texts.sparkSession
    spark.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").write.parquet(f"{folder}/code")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                ids, sizes = unpack(part)
                blocks = code.encode(ids, sizes)
                yield pa.RecordBatch.from_arrays(
                    [part.column("run"), part.column("doc_id"), pa.array(before + np.cumsum(sizes) - sizes), part.column("n_tokens"),
                     pa.array([b for b, _ in blocks], pa.binary()), pa.array([m for _, m in blocks], pa.list_(pa.int32()))],
                    ["run", "doc_id", "offset", "n_tokens", "bits", "marks"])
                before += len(ids)

    # The number of ids lets a range end between repeats of a doc_id; the ids themselves put repeats in a fixed order.
    ordered = tokens.repartitionByRange("doc_id", "n_tokens").sortWithinPartitions("doc_id", "n_tokens", "ids")
    ordered.withColumn("run", F.spark_partition_id()).mapInArrow(
        pack, "run int, doc_id bigint, offset bigint, n_tokens bigint, bits binary, marks array<int>").write.parquet(f"{folder}/blocks")
    runs = spark.read.parquet(f"{folder}/blocks").groupBy("run").agg(F.sum("n_tokens").alias("n")).orderBy("run").collect()
    firsts = accumulate((r["n"] for r in runs), initial=0)
    spark.createDataFrame([(r["run"], n) for r, n in zip(runs, firsts)], "run int, first bigint").write.parquet(f"{folder}/runs")


def _blocks(spark: SparkSession, folder: str) -> DataFrame:
    runs = spark.read.parquet(f"{folder}/runs")  # one row per file
    return spark.read.parquet(f"{folder}/blocks").join(F.broadcast(runs), "run").withColumn("start", F.col("first") + F.col("offset"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) of every document in ``folder``; start counts the ids before it."""
    lengths = spark.read.parquet(f"{folder}/code").first()["lengths"]
    code = HuffmanCode(np.frombuffer(bytes(lengths), np.uint8))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                marks, runs = _lists(part.column("marks"))
                sizes = np.asarray(part.column("n_tokens"))
                ids = code.decode(part.column("bits").to_pylist(), np.split(marks, np.cumsum(runs)[:-1]), sizes)
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64()), lists],
                    ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    return _blocks(spark, folder).select("doc_id", "start", "n_tokens", "bits", "marks").mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, ids array<int>")


def token_starts(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start): ids of all documents before each document."""
    return _blocks(spark, folder).select("doc_id", "start")
