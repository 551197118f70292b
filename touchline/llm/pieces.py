"""SentencePiece encoding and decoding in numpy batches.

Texts are cut into words, and each distinct word of a batch is encoded once. Words of equal length
advance together through a Viterbi search: at every position the hashes of all substrings that end
there probe the sorted piece keys, and the best predecessor is stored as a backpointer.

A unigram model scores a path by its pieces' log probabilities. For a BPE model, a piece may follow
another only where the model's merges would leave that boundary in place; one path satisfies this, and
it is the sequence the merges themselves produce. Ids equal those of the sentencepiece library.

Words without end, such as encoded files, are cut into overlapping windows that advance together. Two windows are joined
where both have a boundary that the merges keep, so the joined pieces satisfy the same condition.

Defined cases: null and empty texts have no ids and decode to an empty text. Characters without a
piece become byte pieces, or the unknown id if the model has none. U+2581 decodes to a space, as the
model writes spaces with it. Other columns pass through, except those named like a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from touchline.llm.textarrays import Memo, ragged_index, range_hashes, row_chunks, text_buffers
from touchline.session import size_batches

SPACE = 0x2581
_UNKNOWN = 1 << 24
_NEVER = 1 << 40
_WINDOW, _STRIDE = 96, 48
_CHUNK_BYTES = 1 << 19


def _points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(t) for t in texts], np.int64)
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32), np.cumsum(lengths) - lengths


class SortedKeys:
    """Sorted 64-bit keys; a table of their leading hash bits answers most probes that miss."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self._slot(keys)] = True

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Index of each wanted key, or -1."""
        found = np.full(len(wanted), -1, np.int64)
        some = np.flatnonzero(self.maybe[self._slot(wanted)])
        probe = wanted[some]
        at = np.minimum(np.searchsorted(self.keys, probe), len(self.keys) - 1)
        hit = self.keys[at] == probe
        found[some[hit]] = at[hit]
        return found


@dataclass
class PieceModel:
    """The lookup tables of one model file; their size depends on the vocabulary alone."""

    unigram: bool
    dummy_prefix: bool
    unknown_id: int
    byte_ids: np.ndarray
    keys: SortedKeys
    key_ids: np.ndarray
    scores: np.ndarray
    longest: int
    joins: np.ndarray
    born: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pair_keys: SortedKeys
    pair_born: np.ndarray
    text: np.ndarray
    text_starts: np.ndarray
    text_lengths: np.ndarray
    piece_chars: np.ndarray
    memo: Memo = field(default_factory=Memo)

    @classmethod
    def load(cls, path: str) -> PieceModel:
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        with open(path, "rb") as file:
            proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        model = SentencePieceProcessor(model_proto=proto.SerializeToString())
        size = len(proto.pieces)
        kinds = proto.SentencePiece
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that keep texts as they are can be loaded")
        usable = {p.piece: i for i, p in enumerate(proto.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        unigram = proto.trainer_spec.model_type == proto.trainer_spec.UNIGRAM

        born, left, right = np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros(size, np.int64)
        pairs: dict[tuple[int, int], int] = {}
        if not unigram:
            merged = sorted((p for p in usable if len(p) > 1), key=lambda p: -proto.pieces[usable[p]].score)
            order = {p: k for k, p in enumerate(merged, 1)}
            for piece in merged:
                born[usable[piece]] = order[piece]
                for cut in range(1, len(piece)):
                    if piece[:cut] in usable and piece[cut:] in usable:
                        pairs[usable[piece[:cut]], usable[piece[cut:]]] = order[piece]
            for piece in merged:
                parts = list(piece)
                while len(parts) > 2:
                    joined = [order.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
                    k = joined.index(min(joined))
                    if joined[k] == _NEVER:
                        break
                    parts[k:k + 2] = [parts[k] + parts[k + 1]]
                if len(parts) == 2 and all(p in usable for p in parts):
                    left[usable[piece]], right[usable[piece]] = usable[parts[0]], usable[parts[1]]
                else:  # no sequence of merges makes this piece
                    del usable[piece]
        points, starts = _points(list(usable))
        lengths = np.array([len(p) for p in usable], np.int64)
        keys = range_hashes(points.astype(np.uint64) + np.uint64(1), starts, starts + lengths)
        by_key = np.argsort(keys)
        joins = np.zeros(0x110000, bool)
        joins[np.unique(points[np.repeat(lengths, lengths) > 1])] = True
        pair_keys = np.array([a * size + b for a, b in pairs] or [-1], np.int64)
        by_pair = np.argsort(pair_keys)
        byte_ids = np.full(256, -1, np.int64)
        texts = []
        for i, p in enumerate(proto.pieces):
            if p.type == kinds.BYTE:
                byte_ids[int(p.piece[1:-1], 16)] = i
                texts.append(bytes([int(p.piece[1:-1], 16)]))
            elif p.type == kinds.UNKNOWN:
                texts.append(proto.trainer_spec.unk_surface.encode())
            else:
                texts.append(b"" if p.type == kinds.CONTROL else p.piece.replace("▁", " ").encode())
        text_lengths = np.array([len(t) for t in texts], np.int64)
        return cls(
            unigram, proto.normalizer_spec.add_dummy_prefix, model.unk_id(), byte_ids, SortedKeys(keys[by_key]),
            np.array(list(usable.values()), np.int64)[by_key], np.array([p.score for p in proto.pieces]),
            int(lengths.max()), joins, born, left, right, SortedKeys(pair_keys[by_pair]),
            np.array(list(pairs.values()) or [_NEVER], np.int64)[by_pair],
            np.frombuffer(b"".join(texts), np.uint8), np.cumsum(text_lengths) - text_lengths, text_lengths,
            np.array([len(p.piece) for p in proto.pieces], np.int64))

    def stays_apart(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether the merges keep the boundary between adjacent pieces.

        The merges on both sides are undone from the last to the first. The boundary would have gone if
        the two symbols beside it could merge before one of them was merged into its own piece.
        """
        apart = np.ones(len(first), bool)
        a, b = first.copy(), second.copy()
        limit = np.full(len(a), _NEVER, np.int64)
        open_ = np.flatnonzero(first < _UNKNOWN)
        while len(open_):
            x, y = a[open_], b[open_]
            at = self.pair_keys.find(x * len(self.born) + y)
            lost = (at >= 0) & (self.pair_born[at] < limit[open_])
            apart[open_[lost]] = False
            later = self.born[x] > self.born[y]
            limit[open_] = np.where(later, self.born[x], self.born[y] + 1)
            a[open_] = np.where(later, self.right[x], x)
            b[open_] = np.where(later, y, self.left[y])
            open_ = open_[~lost & ((self.born[x] > 0) | (self.born[y] > 0))]
        return apart

    def encode_words(self, points: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of equally long words, one word after the other, and each word's number of pieces."""
        n = len(starts)
        values = points[starts[:, None] + np.arange(length)]
        flat = values.ravel().astype(np.uint64) + np.uint64(1)
        rows = np.arange(n, dtype=np.int64) * length
        best = np.full((length + 1, n), -np.inf)
        best[0] = 0
        back = np.zeros((length + 1, n), np.int16)
        last = np.full((length + 1, n), _UNKNOWN, np.int64)
        floor = self.scores.min() - 10 if self.unigram else -1.0
        block = max(1, (1 << 17) // max(1, n))
        found = {}
        for i in range(1, length + 1):
            if i not in found:  # hash the substrings of several positions at once
                some, stop = [], i
                while stop <= length and len(some) < block:
                    some += [(stop, k) for k in range(1, min(stop, self.longest) + 1)]
                    stop += 1
                ends = np.array([s[0] for s in some])[:, None] + rows
                sizes = np.array([s[1] for s in some])[:, None]
                hit = self.keys.find(range_hashes(flat, (ends - sizes).ravel(), ends.ravel()))
                ids = np.where(hit >= 0, self.key_ids[hit], -1).reshape(len(some), n)
                found = {}
                for (end, _), row in zip(some, ids):
                    found.setdefault(end, []).append(row)
            best[i], back[i], last[i] = best[i - 1] + floor, 1, _UNKNOWN + values[:, i - 1]
            open_ = np.ones(n, bool)  # of a BPE model, one piece fits at most
            for k in range(len(found[i]), 0, -1):
                ids = found[i][k - 1]
                here = np.flatnonzero((ids >= 0) & open_)
                if not len(here):
                    continue
                if self.unigram:
                    score = best[i - k, here] + self.scores[ids[here]]
                else:
                    if i > k:
                        here = here[self.stays_apart(last[i - k, here], ids[here])]
                    score = best[i - k, here]
                    open_[here] = False
                better = score > best[i, here]
                here = here[better]
                best[i, here], back[i, here], last[i, here] = score[better], k, ids[here]
        pieces = np.full((n, length), -1, np.int64)
        at, word = np.full(n, length), np.arange(n)
        while len(word):
            begin = at - back[at, word]
            pieces[word, begin] = last[at, word]
            word, at = word[begin > 0], begin[begin > 0]
        used = pieces >= 0
        return pieces[used], used.sum(1)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text."""
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        points = np.where(points == 32, np.uint32(SPACE), points)
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        filled = np.diff(chars) > 0
        if self.dummy_prefix:
            points = np.insert(points, chars[:-1][filled], SPACE)
            chars = chars + np.concatenate([[0], np.cumsum(filled)])
        if not len(points):
            return np.zeros(0, np.int64), np.zeros(len(filled), np.int64)
        alone = ~self.joins[points]
        cut = (points == SPACE) | alone
        cut[1:] &= (points[:-1] != SPACE) | alone[1:]
        cut[1:] |= alone[:-1]
        cut[chars[:-1][filled]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(points))
        keys = range_hashes(points.astype(np.uint64) + np.uint64(1), starts, ends)
        keys, one, of = np.unique(keys, return_index=True, return_inverse=True)
        words, lengths = starts[one], (ends - starts)[one]

        def encode_new(new: np.ndarray) -> tuple:
            order, sizes, ids = self._encode_new(points, words[new], lengths[new])
            return new[order], sizes, ids

        first, counts = self.memo.runs(keys, encode_new)
        ids = self.memo.ids[ragged_index(first[of], counts[of])].astype(np.int64)
        per_word = np.concatenate([[0], np.cumsum(counts[of])])
        totals = per_word[np.searchsorted(starts, chars)]
        return self._with_bytes(ids, totals)

    def _encode_new(self, points: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple:
        """The words in order of their length, with their numbers of pieces and all pieces."""
        by_length = np.argsort(lengths, kind="stable")
        counts, parts = [], []
        if not self.unigram and lengths[by_length[-1]] > _WINDOW:
            cut = np.searchsorted(lengths[by_length], _WINDOW, "right")
            long, rest = by_length[cut:], by_length[:cut]
            ids, n = self._encode_windows(points, starts[long], lengths[long])
            if not cut:
                return long, n, ids
            order, sizes, others = self._encode_new(points, starts[rest], lengths[rest])
            return np.concatenate([rest[order], long]), np.concatenate([sizes, n]), np.concatenate([others, ids])
        edges = np.flatnonzero(np.diff(lengths[by_length], prepend=-1, append=-1))
        for low, high in zip(edges[:-1], edges[1:]):
            for some in range(low, high, 1 << 16):
                words = by_length[some:min(high, some + (1 << 16))]
                ids, n = self.encode_words(points, starts[words], int(lengths[words[0]]))
                parts.append(ids)
                counts.append(n)
        return by_length, np.concatenate(counts), np.concatenate(parts)

    def _encode_windows(self, points: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode_words``, for long words of a BPE model."""
        windows = -(-(lengths - _WINDOW + _STRIDE) // _STRIDE)
        word = np.repeat(np.arange(len(starts)), windows)
        begin = starts[word] + _STRIDE * ragged_index(np.zeros(len(starts), np.int64), windows)
        order, sizes, ids = self._encode_new(points, begin, np.minimum(_WINDOW, (starts + lengths)[word] - begin))
        first, counts = np.empty(len(begin), np.int64), np.empty(len(begin), np.int64)
        first[order], counts[order] = np.cumsum(sizes) - sizes, sizes
        ids = ids[ragged_index(first, counts)]
        chars = np.where(ids < _UNKNOWN, self.piece_chars[np.minimum(ids, len(self.piece_chars) - 1)], 1)
        window = np.repeat(np.arange(len(begin)), counts)
        before = np.cumsum(chars) - chars
        at = before - before[(np.cumsum(counts) - counts)[window]] + begin[window]

        # The first place where a window and the next one both have a boundary that stays.
        span = len(points) + 1
        left = np.flatnonzero(np.diff(window, prepend=-1) == 0)
        _, a, b = np.intersect1d(window[left] * span + at[left], (window - 1) * span + at, return_indices=True)
        stays = self.stays_apart(ids[left[a] - 1], ids[b])
        cuts = np.full(len(begin) + 1, -1, np.int64)
        joined, one = np.unique(window[b[stays]], return_index=True)
        cuts[joined] = at[b[stays]][one]
        inner = np.diff(word, prepend=-1, append=-1) == 0
        unjoined = np.unique(word[np.flatnonzero(inner & (cuts < 0))])
        stop = np.where(inner[1:], cuts[1:], (starts + lengths)[word])
        kept = (at >= cuts[window]) & (at < stop[window])
        ids, counts = ids[kept], np.bincount(word[window[kept]], minlength=len(starts))
        if len(unjoined):
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for k in unjoined:
                parts[k] = self.encode_words(points, starts[k:k + 1], int(lengths[k]))[0]
            ids, counts = np.concatenate(parts), np.array([len(p) for p in parts])
        return ids, counts

    def _with_bytes(self, ids: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        odd = ids >= _UNKNOWN
        if self.byte_ids[0] < 0:
            return np.where(odd, self.unknown_id, ids), np.diff(totals)
        point = ids[odd] - _UNKNOWN
        width = np.ones(len(ids), np.int64)
        width[odd] = 1 + (point > 0x7F) + (point > 0x7FF) + (point > 0xFFFF)
        out = np.repeat(ids, width)
        encoded = "".join(map(chr, point)).encode("utf-8")
        out[np.repeat(odd, width)] = self.byte_ids[np.frombuffer(encoded, np.uint8)]
        return out, np.diff(np.concatenate([[0], np.cumsum(width)])[totals])

    def decode_texts(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The texts that the ids stand for; invalid UTF-8 becomes U+FFFD."""
        data, sizes = self.decode(ids, counts)
        data, ends = data.tobytes(), np.cumsum(sizes).tolist()
        return pa.array([data[a:b].decode("utf-8", "replace") for a, b in zip([0, *ends], ends)], pa.string())

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of all texts in one array, and the number of bytes of each text."""
        starts, lengths = self.text_starts[ids], self.text_lengths[ids]
        if self.dummy_prefix and len(ids):
            first = (np.cumsum(counts) - counts)[counts > 0]
            padded = first[(lengths[first] > 0) & (self.text[starts[first]] == 32)]
            starts[padded] += 1
            lengths[padded] -= 1
        sizes = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        return self.text[ragged_index(starts, lengths)], np.diff(sizes)


def _replace(columns: list[str], names: list[str]) -> list[str]:
    return [c for c in columns if c.lower() not in names]


def encode_texts(texts: DataFrame, model_path: str, column: str = "text", decode: bool = False) -> DataFrame:
    """Add ``piece_ids`` (array<int>) to every row, and with ``decode`` the text they stand for as ``decoded_text``."""
    size_batches(texts.sparkSession)
    model = texts.sparkSession.sparkContext.broadcast(PieceModel.load(model_path))
    added = ["piece_ids", "decoded_text"] if decode else ["piece_ids"]
    kept = _replace(texts.columns, added)
    rows = texts.select(F.col(column).cast("string").alias("_piece_text"), *(F.col(f"`{c}`") for c in kept))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(0))
            for low, high in row_chunks(offsets, _CHUNK_BYTES):
                ids, counts = model.value.encode(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
                at = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(at), pa.array(ids.astype(np.int32)))
                part = batch.slice(low, high - low)
                results = [lists, model.value.decode_texts(ids, counts)] if decode else [lists]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *results], [*kept, *added])

    schema = rows.drop("_piece_text").schema.add("piece_ids", ArrayType(IntegerType()))
    return rows.mapInArrow(encode, schema.add("decoded_text", "string") if decode else schema)


def decode_pieces(encoded: DataFrame, model_path: str, column: str = "piece_ids") -> DataFrame:
    """Add ``decoded_text`` to every row; invalid UTF-8 becomes U+FFFD."""
    size_batches(encoded.sparkSession)
    model = encoded.sparkSession.sparkContext.broadcast(PieceModel.load(model_path))
    kept = _replace(encoded.columns, ["decoded_text"])
    rows = encoded.select(*(F.col(f"`{c}`") for c in kept), F.col(column).alias("_pieces"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            counts = np.asarray(lists.value_lengths().fill_null(0)).astype(np.int64)
            texts = model.value.decode_texts(np.asarray(lists.flatten()).astype(np.int64), counts)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*kept, "decoded_text"])

    return rows.mapInArrow(decode, rows.drop("_pieces").schema.add("decoded_text", "string"))
