"""Group documents whose word n-gram sets have a high Jaccard similarity, exactly.

The join is a sparse product of the document by n-gram incidence matrix with itself, worked out only where
two documents may link. Columns are ordered from rare to common, so two sets over the threshold must meet in
the first few columns of each row (their prefix). Each pair is taken up in the first column that it shares, unless
the columns left there, or the parity bits of both sets, rule the threshold out. The product of the pairs that
remain is summed block by block of columns. After each block, pairs are dropped whose overlap so far and whose
columns to come can't reach the bound that their sizes set; after the last block, the sums are exact.

Copies and near copies may make up much of the input, so no column yields all its pairs. Each member
of a column is first compared with one member of similar size, then with the 16 members before it in
order of size. Members that are linked by then need no further comparison; only members of different
components are paired.

Defined cases: null and empty texts, and texts without words, have no n-grams and stay alone. A text
with fewer words than the n-gram is one n-gram. Equal sets are one row of the matrix, whatever their ids, so rows that
repeat or have a null id are grouped like all others; a group of null ids alone has a null component_id. Other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.storage import id_list, scratch, staged
from touchline.llm.textarrays import mix, shingle_sets
from touchline.session import size_batches

SKETCH_BITS = 20
PARITY_BITS = 256
SET_PARITY_BITS = 4096
BLOCK_ENDS = (0.5, 1.0)  # shares of the hash range
LEADING = 4
NEIGHBOURS = 16
_MEMBER = ("node", "size", "position", "component", "parity")
_SLICES = 64


def _keyed(texts: DataFrame) -> DataFrame:
    """(doc_id, row_key, text); rows share a key only if both their id and their text are equal."""
    rows = texts.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")


def common_ngram_levels(texts: DataFrame, width: int) -> np.ndarray:
    """How common the n-grams of each of 2**20 hash ranges are: 0 up to twice the mean, 1 for twice that, and so on.

    The table has a fixed size. It only orders columns; any order gives the same links.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, np.int64)
        held, size = [], 0
        for batch in batches:
            for grams in shingle_sets(batch.column(0), width):
                held.append(grams)
                size += len(grams)
                if size > 1 << 21:
                    total += np.bincount(np.concatenate(held) >> np.uint64(64 - SKETCH_BITS), minlength=len(total))
                    held, size = [], 0
        if held:
            total += np.bincount(np.concatenate(held) >> np.uint64(64 - SKETCH_BITS), minlength=len(total))
        parts = np.minimum(total, 0xFFFFFFFF).astype(np.uint32).reshape(_SLICES, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(_SLICES), pa.int32()),
                                          pa.array([p.tobytes() for p in parts], pa.binary())], ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                one = np.frombuffer(counts, np.uint32).astype(np.int64)
                sums[k] = sums[k] + one if k in sums else one
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()),
                                          pa.array([v.tobytes() for v in sums.values()], pa.binary())],
                                         ["slice", "counts"])

    kind = "slice int, counts binary"
    rows = texts.select(F.col("text").cast("string")).mapInArrow(count, kind).repartition("slice").mapInArrow(add, kind).collect()
    counts = np.zeros((_SLICES, (1 << SKETCH_BITS) // _SLICES), np.int64)
    for row in rows:
        counts[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    ratio = counts.ravel() // (2 * int(counts.mean()) + 1)
    return np.ceil(np.log2(ratio + 1)).astype(np.uint8)


def _parity(grams: np.ndarray, bits: int) -> np.ndarray:
    """For each of ``bits`` hash classes, one bit that tells whether it holds an odd number of the n-grams."""
    odd = np.bincount((grams % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _node(grams: np.ndarray) -> int:
    """A hash of a whole set."""
    both = mix(grams).sum(dtype=np.uint64, keepdims=True) + np.bitwise_xor.reduce(grams, keepdims=True)
    return int(mix(both)[0].astype(np.int64))


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    lengths = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    values = np.concatenate(parts).astype(np.int64) if parts else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(lengths), pa.array(values))


def ngram_prefixes(texts: DataFrame, width: int, percent: int, levels: np.ndarray) -> DataFrame:
    """(doc_id, row_key, size, node, parity, prefix) of each text.

    The last four are the set's size, a hash of it, whether the n-grams of each of 256 hash classes are odd in
    number, and its rarest n-grams in global order.
    """

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, parities, firsts = [], [], [], []
            for grams in shingle_sets(batch.column(2), width):
                n = len(grams)
                keep = n - (percent * n + 99) // 100 + 1 if n else 0
                level = levels[grams >> np.uint64(64 - SKETCH_BITS)].astype(np.uint64)
                order = np.argsort((level << np.uint64(57)) | (grams >> np.uint64(7)), kind="stable")[:keep]
                sizes.append(n)
                nodes.append(_node(grams))
                parities.append(_parity(grams, PARITY_BITS).tolist())
                firsts.append(grams[order])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(parities, pa.list_(pa.int64())), _lists(firsts)],
                ["doc_id", "row_key", "size", "node", "parity", "prefix"])

    return _keyed(texts).mapInArrow(
        prefixes, "doc_id bigint, row_key bigint, size bigint, node bigint, parity array<bigint>, prefix array<bigint>")


def ngram_blocks(rows: DataFrame, width: int) -> DataFrame:
    """(node, size, parity, block_0, block_1, ...): 4096 parity bits and every distinct n-gram hash of each text, cut by hash range."""
    cuts = [np.uint64(end * 2.0**64) for end in BLOCK_ENDS[:-1]]
    names = [f"block_{k}" for k in range(len(BLOCK_ENDS))]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(2), width))
            parts = [np.split(grams, np.searchsorted(grams, cuts)) for grams in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(map(_node, sets)), pa.int64()), pa.array(list(map(len, sets)), pa.int64()),
                 pa.array([_parity(grams, SET_PARITY_BITS).tolist() for grams in sets], pa.list_(pa.int64())),
                 *(_lists([part[k] for part in parts]) for k in range(len(names)))], ["node", "size", "parity", *names])

    return rows.mapInArrow(blocks, "node bigint, size bigint, parity array<bigint>, " + ", ".join(f"{n} array<bigint>" for n in names))


def _once(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """One row for each ``row_key``; only keys in ``repeated`` have several, so only those rows are shuffled."""
    return rows.join(repeated, "row_key", "left_anti").unionByName(
        rows.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"]))


class _Incidence:
    """The texts behind the matrix rows, and the products of pairs of them."""

    def __init__(self, texts: DataFrame, firsts: DataFrame, repeated: DataFrame, width: int, percent: int):
        self.texts, self.firsts, self.repeated = _keyed(texts), firsts, repeated
        self.width, self.percent = width, percent

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) of nodes that reach the threshold. Only texts that occur in a pair are read again."""
        pairs = id_list(pairs.select("a", "b"), "compared-pairs")
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        wanted = id_list(self.firsts.join(nodes, "node", "left_semi").select("row_key"), "compared-rows")
        rows = _once(self.texts.join(wanted, "row_key", "left_semi"), self.repeated)
        with scratch(ngram_blocks(rows, self.width), "ngram-blocks") as sets:
            pairs = id_list(self._close_pairs(pairs, sets), "close-pairs")
            for k in range(len(BLOCK_ENDS)):
                pairs = id_list(self._add_block(pairs, sets, k), "summed-pairs")
        return pairs.select("a", "b")

    def _close_pairs(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """The pairs whose parity bits allow the threshold, with their sizes; n-grams need to move for these alone."""
        for side in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"),
                                           F.col("parity").alias(f"parity_{side}")), side)
        differing = F.aggregate(F.zip_with("parity_a", "parity_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                                F.lit(0), lambda total, bits: total + bits)
        both = F.col("size_a") + F.col("size_b")
        return pairs.where(differing * (100 + self.percent) <= both * (100 - self.percent)).select(
            "a", "b", both.alias("sizes"), F.col("size_a").alias("left_a"), F.col("size_b").alias("left_b"), F.lit(0).alias("overlap"))

    def _add_block(self, pairs: DataFrame, sets: DataFrame, k: int) -> DataFrame:
        """Add the overlaps in block ``k`` to those before; drop pairs that can't reach the threshold any more."""
        block = sets.select("node", F.col(f"block_{k}").alias("block"))
        others = id_list(pairs.select(F.col("b").alias("node")), "summed-nodes")
        rows = pairs.join(block.toDF("a", "block_a"), "a").join(
            block.join(others, "node", "left_semi").toDF("b", "block_b"), "b")
        summed = rows.select("a", "b", "sizes", *((F.col(f"left_{s}") - F.size(f"block_{s}")).alias(f"left_{s}") for s in "ab"),
                             (F.col("overlap") + F.size(F.array_intersect("block_a", "block_b"))).alias("overlap"))
        most = F.col("overlap") + F.least("left_a", "left_b")
        return summed.where(most * (100 + self.percent) >= self.percent * F.col("sizes"))


def _within_bounds(percent: int):
    """Whether two members of a column can still reach the threshold if it is the first they share."""
    rest = F.least(F.col("size") - F.col("position"), F.col("other_size") - F.col("other_position"))
    return rest * (100 + percent) >= percent * (F.col("size") + F.col("other_size"))


def _few_differences(percent: int):
    """Whether the parity bits allow the threshold: each differing bit stands for an n-gram of one set only."""
    bits = sum(F.bit_count(F.get("parity", F.lit(k)).bitwiseXOR(F.get("other_parity", F.lit(k))))
               for k in range(PARITY_BITS // 64))
    return bits * (100 + percent) <= (F.col("size") + F.col("other_size")) * (100 - percent)


def _open_columns(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """The columns whose members still lie in different components, with each column's largest component."""
    placed = shared.select("gram", "node", "size", "position").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    main = (placed.groupBy("gram", "component").agg(F.count("*").alias("members"))
            .groupBy("gram").agg(F.max_by("component", F.struct("members", "component")).alias("main"),
                                 F.count("*").alias("components")).where("components > 1").drop("components"))
    return placed.join(main, "gram")


def _neighbour_pairs(columns: DataFrame, parities: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of each member with the members next to it in size, if they may reach the threshold."""
    before = Window.partitionBy("gram").orderBy("size", "node").rowsBetween(-NEIGHBOURS, -1)
    others = F.collect_list(F.struct(*(F.col(c).alias(f"other_{c}") for c in _MEMBER))).over(before)
    return (columns.join(parities, "node").withColumn("others", others).select(*_MEMBER, F.inline("others"))
            .where("component <> other_component").where(_within_bounds(percent)).where(_few_differences(percent))
            .select(F.greatest("node", "other_node").alias("a"), F.least("node", "other_node").alias("b")))


def _remaining_pairs(columns: DataFrame, parities: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of one column that may reach the threshold and lie in different components."""
    columns = staged(columns, "open-columns")
    leading = columns.groupBy("node").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("position", "gram"))), 1, LEADING)["gram"].alias("leading"))
    columns = columns.join(parities.join(leading, "node"), "node")
    others = columns.where("component <> main").select("gram", *(F.col(c).alias(f"other_{c}") for c in (*_MEMBER, "leading")))
    # A pair over the threshold is within the bounds in the first column that it shares. Rows that share a leading
    # column meet there alone; the few pairs that share later columns only may come up more than once.
    first = F.coalesce(F.get(F.array_intersect("leading", "other_leading"), F.lit(0)), F.col("gram"))
    return (columns.join(others, "gram")
            .where("component <> other_component and (component = main or node < other_node)")
            .where(_within_bounds(percent)).where(_few_differences(percent)).where(first == F.col("gram"))
            .select(F.greatest("node", "other_node").alias("a"), F.least("node", "other_node").alias("b")))


def _linked_nodes(firsts: DataFrame, incidence: _Incidence) -> DataFrame:
    """(node, component) of every set that links with another one."""
    percent = incidence.percent
    # One row per set and column; columns with a single member make no pair.
    columns = firsts.select("node", "size", F.posexplode("prefix").alias("position", "gram"))
    band = F.floor(F.log("size") / float(np.log(100 / percent)))
    ordered = Window.partitionBy("gram").orderBy("size", "node")
    by_band = Window.partitionBy("gram", "band").orderBy("size", "node")
    member = F.struct("node", "size", "position")
    shared = staged(
        columns.withColumn("band", band)
        .withColumn("before", F.lag(member).over(ordered))
        .withColumn("after", F.lead("node").over(ordered))
        .where("before is not null or after is not null")
        .withColumn("leader", F.first(member).over(by_band))
        .withColumn("other", F.when(F.col("leader.node") == F.col("node"), F.col("before")).otherwise(F.col("leader")))
        .select("gram", "node", "size", "position", F.col("other.node").alias("other_node"),
                F.col("other.size").alias("other_size"), F.col("other.position").alias("other_position")),
        "shared-ngrams")
    # The member that a document meets in most columns; pairs that this misses are found below.
    near = (shared.where(_within_bounds(percent)).groupBy("node", "other_node").agg(F.count("*").alias("columns"))
            .groupBy("node").agg(F.max_by("other_node", F.struct("columns", "other_node")).alias("other_node"))
            .select(F.col("node").alias("a"), F.col("other_node").alias("b")))
    groups = staged(connected_components(incidence.links(near)), "near-groups")

    # Neighbours join most copies that are left, so that few members meet all others of their columns.
    parities = firsts.select("node", "parity")
    for find_pairs in (_neighbour_pairs, _remaining_pairs):
        pairs = find_pairs(_open_columns(shared, groups), parities, percent)
        links = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(incidence.links(pairs))
        groups = staged(connected_components(links), "groups")
    return groups


def _grouped_rows(texts: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Three tables.

    (doc_id, row_key, size, node) of every row; (node, first) of every set that has copies or links, where ``first`` is the
    (without_id, doc_id, row_key) of its group's first row; and the ``row_key`` values that several rows have.
    """
    size_batches(texts.sparkSession)
    signed = staged(ngram_prefixes(texts, width, percent, common_ngram_levels(texts, width)), "ngram-prefixes")
    row = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "row_key")
    rows = signed.where("size > 0").groupBy("node", "row_key").agg(F.min(row).alias("first"), F.count("*").alias("members"))
    rows = staged(rows, "ngram-rows")
    repeated = id_list(rows.where("members > 1").select("row_key"), "repeated-rows")
    nodes = staged(rows.groupBy("node").agg(F.min("first").alias("first"), F.sum("members").alias("members")), "ngram-nodes")
    copies = id_list(rows.join(nodes.where("members > 1").select("node", F.col("first.row_key").alias("kept")), "node")
                     .where("row_key <> kept").select("row_key"), "copied-rows")
    firsts = _once(signed.where("size > 0").join(copies, "row_key", "left_anti"), repeated)

    groups = _linked_nodes(firsts, _Incidence(texts, firsts, repeated, width, percent))
    named = nodes.join(groups, "node", "left").where("members > 1 or component is not null").withColumn(
        "component", F.coalesce("component", "node"))
    named = staged(named, "named-nodes")
    leaders = named.groupBy("component").agg(F.min("first").alias("first"))
    return (signed.select("doc_id", "row_key", "size", "node"),
            staged(named.select("node", "component").join(leaders, "component").select("node", "first"), "group-leaders"), repeated)


def jaccard_groups(texts: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``texts`` (doc_id, text).

    Two documents link when 100 * shared n-grams >= ``percent`` * all n-grams of both; component_id is
    the smallest doc_id reachable by links.
    """
    rows, leaders, _ = _grouped_rows(texts, width, percent)
    return rows.join(leaders, "node", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("first.doc_id", "doc_id").alias("component_id"))


def one_of_each_group(texts: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``texts``, but only one of each group of linked ones: that with the smallest doc_id, nulls last.

    Rows that repeat another one are copies like any other. Texts without words all stay.
    """
    rows, leaders, repeated = _grouped_rows(texts, width, percent)
    dropped = id_list(rows.where("size > 0").join(leaders, "node").where("row_key <> first.row_key").select("row_key"), "dropped-rows")
    keyed = texts.select(F.struct(*(F.col(f"`{c}`") for c in texts.columns)).alias("row"),
                         F.xxhash64(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).alias("row_key"))
    return _once(keyed.join(dropped, "row_key", "left_anti"), repeated).select("row.*")
