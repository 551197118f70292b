"""A word bigram model in memory-mapped trie files, and text scores from it.

The trie has two levels, cut into parts by word hash. The first level holds each word's 64-bit key and
count. Elias-Fano coded pointers lead from a word to its successors, which are kept as 32-bit keys in
order, with an 8-bit code for the pair's discounted probability. A pair is found by a search among the
successors of its first word only. Files lie in the shared folder and are mapped, so a worker
holds only the pages it touches, and a lost executor leaves nothing behind.

A text's probability is the even mixture of two models of the whole text: add-one unigrams, and bigrams with
absolute discounting that fall back on them.

Defined cases: A-Z count as a-z. A null or empty text is one end token. Unseen words share one type.
Without training texts every token has probability 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.storage import shared_path
from touchline.llm.textarrays import ragged_index, row_chunks, text_buffers, word_bounds, word_hashes

START, END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
DISCOUNT = 0.75
PART_BYTES = 32 << 20
_LOW = np.uint64(0xFFFFFFFF)
_CODES = 10.0 ** (np.arange(256) / 255 * -8)


def _sequences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """START, the word hashes and END of every row, and the place of each row's START."""
    starts, ends, rows = word_bounds(data, offsets)
    counts = np.diff(rows)
    begin = np.concatenate([[0], np.cumsum(counts + 2)])
    tokens = np.full(begin[-1], END)
    tokens[begin[:-1]] = START
    tokens[ragged_index(begin[:-1] + 1, counts)] = word_hashes(data, starts, ends)
    return tokens, begin


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


def _pack(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted keys and their counts: bytes of equal weight stand together, so that they compress."""
    steps = np.diff(keys, prepend=np.uint64(0))
    planes = steps.view(np.uint8).reshape(-1, 8).T.tobytes() + counts.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(blob: bytes) -> tuple[np.ndarray, np.ndarray]:
    planes = pa.decompress(blob[8:], int.from_bytes(blob[:8], "little"), "zstd", asbytes=True)
    both = np.frombuffer(planes, np.uint8).reshape(2, 8, -1)
    keys, counts = (np.ascontiguousarray(b.T).view(np.uint64).ravel() for b in both)
    return np.cumsum(keys, dtype=np.uint64), counts.astype(np.int64)


def _add_up(blobs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = zip(*map(_unpack, blobs))
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


class EliasFano:
    """A monotone sequence: low bits as they are, high bits as gaps in a bit vector with a rank per 64 bits."""

    def __init__(self, low_bits: int, low: np.ndarray, high: np.ndarray, ranks: np.ndarray):
        self.low_bits, self.low, self.high, self.ranks = low_bits, low, high, ranks

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        top = int(values[-1]) if len(values) else 0
        low_bits = min(8, max(0, (top // max(1, len(values))).bit_length() - 1))
        bits = np.zeros(((top >> low_bits) + len(values)) // 64 * 64 + 64, bool)
        bits[(values >> low_bits) + np.arange(len(values))] = True
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        ranks = np.cumsum(np.bitwise_count(high), dtype=np.int64) - np.bitwise_count(high)
        return cls(low_bits, (values & ((1 << low_bits) - 1)).astype(np.uint8), high, ranks)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ranks, index, "right") - 1
        rest, left = self.high[word], (index - self.ranks[word]).astype(np.int64)
        place = word * 64
        for width in (32, 16, 8, 4, 2, 1):
            ones = np.bitwise_count(rest & np.uint64((1 << width) - 1)).astype(np.int64)
            beyond = left >= ones
            left = np.where(beyond, left - ones, left)
            rest = np.where(beyond, rest >> np.uint64(width), rest)
            place = place + np.where(beyond, width, 0)
        return ((place - index) << self.low_bits) | self.low[index]


def _write_part(folder: str, part: int, words: tuple, pairs: tuple) -> None:
    """One file: a header of array sizes, then the arrays, each from a multiple of eight bytes."""
    keys, counts = words
    firsts = keys & _LOW
    order = np.argsort(firsts, kind="stable")
    owner = order[np.minimum(np.searchsorted(firsts[order], pairs[0] >> np.uint64(32)), len(order) - 1)]
    by_owner = np.argsort(owner, kind="stable")
    owner, successors, n = owner[by_owner], (pairs[0] & _LOW).astype(np.uint32)[by_owner], pairs[1][by_owner]
    pointers = EliasFano.of(np.searchsorted(owner, np.arange(len(keys) + 1)))
    share = np.maximum(n - DISCOUNT, 1e-3) / np.bincount(owner, n, len(keys))[owner]
    codes = np.clip(np.rint(np.log10(share) * -255 / 8), 0, 255).astype(np.uint8)
    arrays = [keys, counts, pointers.low, pointers.high, pointers.ranks, successors, codes]
    header = np.array([pointers.low_bits, *(len(a) for a in arrays)], np.int64)
    body = b"".join(a.tobytes() + bytes(-a.nbytes % 8) for a in (header, *arrays))
    system, path = pafs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (
        pafs.LocalFileSystem(), folder)
    system.create_dir(path, recursive=True)
    with system.open_output_stream(f"{path}/{part}") as file:
        file.write(body)


class TriePart:
    def __init__(self, folder: str, part: int):
        local = "://" not in folder and not folder.startswith("file:")
        system, path = (pafs.LocalFileSystem(), folder) if local else pafs.FileSystem.from_uri(folder)
        if isinstance(system, pafs.LocalFileSystem):
            body = np.memmap(f"{path}/{part}", np.uint8, "r")
        else:
            with system.open_input_file(f"{path}/{part}") as file:
                body = np.frombuffer(file.read(), np.uint8)
        header, at, arrays = body[:64].view(np.int64), 64, []
        for size, kind in zip(header[1:].tolist(), (np.uint64, np.int64, np.uint8, np.uint64, np.int64, np.uint32, np.uint8)):
            width = size * np.dtype(kind).itemsize
            arrays.append(body[at:at + width].view(kind))
            at += width + -width % 8
        self.keys, self.counts, low, high, ranks, self.successors, self.codes = arrays
        self.pointers = EliasFano(int(header[0]), low, high, ranks)

    def words(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count of each word (0: unseen), and where its successors begin and end."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        seen = self.keys[at] == keys
        begin, end = self.pointers[at], self.pointers[at + 1]
        return np.where(seen, self.counts[at], 0), begin, np.where(seen, end, begin)

    def pairs(self, begin: np.ndarray, end: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """Discounted probability of each successor within its word's range, 0 if the pair is unseen."""
        low, high, last = begin.copy(), end.copy(), max(len(self.successors) - 1, 0)
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) // 2
            before = self.successors[middle] < successors[open_]
            low[open_[before]] = middle[before] + 1
            high[open_[~before]] = middle[~before]
            open_ = open_[low[open_] < high[open_]]
        hit = (low < end) & (self.successors[np.minimum(low, last)] == successors) if len(self.successors) else low < begin
        return np.where(hit, _CODES[self.codes[np.minimum(low, last)]] if len(self.codes) else 0.0, 0.0)


@lru_cache(maxsize=4096)
def _open_part(folder: str, part: int) -> TriePart:
    return TriePart(folder, part)


class NgramModel:
    """Where the trie lies, and its totals: ``tokens`` with ends, ``types``, and texts (``starts``)."""

    def __init__(self, folder: str, parts: int, filled: set[int], tokens: int, types: int, starts: int):
        self.folder, self.parts, self.filled = folder, parts, filled
        self.tokens, self.types, self.starts = tokens, types, starts

    def score(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Per row: tokens, known tokens, log10 probability by add-one unigrams, and by the mixture."""
        tokens, begin = _sequences(data, offsets)
        n = np.diff(begin) - 1
        if not self.tokens:
            return [n, np.zeros(len(n), np.int64), np.zeros(len(n)), np.zeros(len(n))]
        words, of = np.unique(tokens, return_inverse=True)
        part = _part(words, self.parts)
        order = np.argsort(part, kind="stable")
        edges = np.searchsorted(part[order], np.arange(self.parts + 1))
        counts, first, last = (np.zeros(len(words), np.int64) for _ in range(3))
        for k in self.filled.intersection(np.flatnonzero(np.diff(edges)).tolist()):
            some = order[edges[k]:edges[k + 1]]
            counts[some], first[some], last[some] = _open_part(self.folder, k).words(words[some])
        counts[words == START] = 0
        single = (counts + 1) / (self.tokens + self.types + 1)

        follows = np.ones(len(tokens), bool)
        follows[begin[:-1]] = False
        follows = np.flatnonzero(follows)
        left, right = of[follows - 1], of[follows]
        pair = np.zeros(len(follows))
        at = part[left].astype(np.int32)
        order = np.argsort(at, kind="stable")
        edges = np.searchsorted(at[order], np.arange(self.parts + 1))
        successors = (words & _LOW).astype(np.uint32)
        for k in self.filled.intersection(np.flatnonzero(np.diff(edges)).tolist()):
            some = order[edges[k]:edges[k + 1]]
            pair[some] = _open_part(self.folder, k).pairs(first[left[some]], last[left[some]], successors[right[some]])
        # What discounting takes from a word's successors goes to the unigrams.
        heard = np.where(words == START, self.starts, counts)[left]
        back = np.where(heard > 0, DISCOUNT * (last - first)[left] / np.maximum(heard, 1), 1.0)
        rows = np.repeat(np.arange(len(n)), n)
        add = lambda x: np.bincount(rows, x, len(n))
        one = add(np.log10(single)[right])
        two = add(np.log10(pair + np.clip(back, 1e-9, 1.0) * single[right]))
        high = np.maximum(one, two)
        mixture = high + np.log10((10 ** (one - high) + 10 ** (two - high)) / 2)
        return [n, add((counts > 0)[right]).astype(np.int64), one, np.minimum(mixture, 0.0)]


def train_ngrams(texts: DataFrame) -> NgramModel:
    """Count all words and word pairs of ``texts`` (text) and write the trie to the shared folder."""
    size = texts.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    parts = 32 + int(size[0] or 0) // PART_BYTES
    folder = shared_path(texts.sparkSession, "ngram-trie")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_size = [], 0

        def flush() -> pa.RecordBatch:
            tokens = np.concatenate([t for t, _ in held])
            after = np.concatenate([f for _, f in held])
            words, n = np.unique(tokens, return_counts=True)
            left, right = tokens[np.flatnonzero(after) - 1], tokens[after]
            pairs = ((left & _LOW) << np.uint64(32)) | (right & _LOW)
            at = _part(left, parts).astype(np.int32)
            order = np.argsort(at, kind="stable")
            edges = np.searchsorted(at[order], np.arange(parts + 1))
            home = _part(words, parts)
            rows = []
            for k in range(parts):
                mine = home == k
                keys, times = np.unique(pairs[order[edges[k]:edges[k + 1]]], return_counts=True)
                if mine.any():
                    rows.append((k, _pack(words[mine], n[mine]), _pack(keys, times)))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))],
                                              ["part", "words", "pairs"])

        for batch in batches:
            data, offsets = text_buffers(batch.column(0))
            for low, high in row_chunks(offsets):
                tokens, begin = _sequences(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
                after = np.ones(len(tokens), bool)
                after[begin[:-1]] = False
                held.append((tokens, after))
                held_size += len(tokens)
                if held_size > 4_000_000:
                    yield flush()
                    held, held_size = [], 0
        if held:
            yield flush()

    def build(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        words = _add_up(table["words"].to_pylist())
        _write_part(folder, part, words, _add_up(table["pairs"].to_pylist()))
        starts = int(words[1][words[0] == START].sum())
        return pa.table({"part": pa.array([part], pa.int32()), "starts": [starts], "tokens": [int(words[1].sum()) - starts],
                         "types": [len(words[0]) - (starts > 0)]})

    counted = texts.select(F.col("text").cast("string")).mapInArrow(count, "part int, words binary, pairs binary")
    totals = counted.groupBy("part").applyInArrow(build, "part int, starts bigint, tokens bigint, types bigint").agg(
        F.sum("tokens").alias("tokens"), F.sum("types").alias("types"), F.sum("starts").alias("starts"),
        F.collect_set("part").alias("parts")).first()
    return NgramModel(folder, parts, set(totals["parts"]), totals["tokens"] or 0, totals["types"] or 0, totals["starts"] or 0)


def score_texts(texts: DataFrame, model: NgramModel, column: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score`` to every row."""
    names = ["n_tokens", "n_known", "base_score", "score"]
    kept = [c for c in texts.columns if c.lower() not in names]
    rows = texts.select(*(F.col(f"`{c}`") for c in kept), F.col(column).cast("string").alias("_scored"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(batch.num_columns - 1))
            for low, high in row_chunks(offsets, 1 << 22):
                values = model.score(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
                part = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *map(pa.array, values)], [*kept, *names])

    schema = rows.drop("_scored").schema.add("n_tokens", "long").add("n_known", "long")
    return rows.mapInArrow(score, schema.add("base_score", "double").add("score", "double"))
