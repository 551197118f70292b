"""Merkle manifest of a document table: one root hash, and a proof for every row.

Each source has a tree over its rows in order of doc_id, and a tree over the sources' roots gives the table's
root. Three neighbours have one parent. Only every fourth level is stored; the levels between belong to
aligned subtrees of 81 nodes, which a task rebuilds from the stored nodes when it extracts proofs.

Defined cases: a null field enters the hash as ``-``, an empty text as ``0:``. Rows with a null doc_id come first in
their source, rows with equal doc_ids stand in order of their hashes, and a null source comes before all
others. Columns that are not hashed are ignored. The manifest of an empty table has no root and no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.ordering import running_totals
from touchline.llm.storage import staged

FANOUT = 3
STEP = 4
SUBTREE = FANOUT ** STEP
HASHED = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def row_digest(columns: list[Column]) -> Column:
    """Hash of a row's fields, each with its length in bytes, so that no two rows are written alike."""
    texts = [c.cast("string") for c in columns]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


@dataclass
class Trees:
    """Stored nodes (tree, position, nodes, digest, ...) of every fourth level, and the roots (tree, digest, level)."""

    levels: list[DataFrame]
    roots: DataFrame


def _subtrees(stored: DataFrame) -> DataFrame:
    """One row per aligned subtree, with its stored members and the hashes of each level above them."""
    others = [c for c in stored.columns if c not in ("tree", "position", "nodes")]
    trees = stored.groupBy("tree", F.expr(f"position div {SUBTREE}").alias("subtree")).agg(
        F.max("nodes").alias("nodes"), F.sort_array(F.collect_list(F.struct("position", *others))).alias("members"))
    trees = trees.withColumn("level0", F.transform("members", lambda m: m["digest"]))
    for k in range(STEP):
        trees = trees.withColumn(f"level{k + 1}", F.when(_is_root(k), F.col(f"level{k}")).otherwise(_parents(f"level{k}")))
    return trees


def _parents(level: str) -> Column:
    last = F.expr(f"(size({level}) - 1) div {FANOUT}").cast("int")
    return F.transform(F.sequence(F.lit(0), last),
                       lambda i: F.sha2(F.array_join(F.slice(level, i * FANOUT + 1, FANOUT), ""), 256))


def _is_root(level: int) -> Column:
    return (F.col("nodes") <= SUBTREE) & (F.size(f"level{level}") == 1)


def build_trees(leaves: DataFrame, largest: int) -> Trees:
    """Hash the trees of ``leaves`` (tree, position, nodes, digest, ...); ``nodes`` is the size of the row's tree."""
    levels, roots = [leaves], None
    while True:
        above = staged(_subtrees(levels[-1].select("tree", "position", "nodes", "digest")).select(
            "tree", F.col("subtree").alias("position"), F.expr(f"(nodes + {SUBTREE - 1}) div {SUBTREE}").alias("nodes"),
            F.get(f"level{STEP}", F.lit(0)).alias("digest"), (F.col("nodes") <= SUBTREE).alias("_root")), "tree-level")
        found = above.where("_root").select("tree", "digest", F.lit(len(levels) - 1).alias("level"))
        roots = found if roots is None else roots.union(found)
        if largest <= SUBTREE:
            return Trees(levels, roots)
        levels.append(above.where("not _root").drop("_root"))
        largest = -(-largest // SUBTREE)


def _siblings(place: Column) -> Column:
    """What stands left and right of a node in its run, on each level up to the top of the subtree."""
    steps = []
    for k in range(STEP):
        index = F.floor(place / F.lit(FANOUT ** k)).cast("int")
        first = F.floor(index / F.lit(FANOUT)).cast("int") * FANOUT
        level = F.col(f"level{k}")
        steps.append(F.when(~_is_root(k), F.struct(
            F.array_join(F.slice(level, first + 1, index - first), "").alias("left"),
            F.array_join(F.slice(level, index + 2, first + FANOUT - 1 - index), "").alias("right"))))
    return F.filter(F.array(*steps), lambda s: s.isNotNull())


def extract_proofs(trees: Trees, tops: DataFrame) -> DataFrame:
    """The leaves with ``path``, their siblings (left, right) from bottom to top, and the columns of ``tops``.

    ``tops`` (tree, path, ...) holds what lies above each tree's root. Upper levels come first, so a task that rebuilds
    a subtree needs only the path of that subtree's own top.
    """
    extra = [c for c in tops.columns if c not in ("tree", "path")]
    tops = tops.join(trees.roots.select("tree", "level"), "tree")
    above = None
    for level in range(len(trees.levels) - 1, -1, -1):
        ends = tops.where(F.col("level") == level).select("tree", F.lit(0).cast("bigint").alias("subtree"), F.col("path").alias("above"), *extra)
        above = ends if above is None else ends.union(above.select("tree", F.col("position").alias("subtree"), F.col("path").alias("above"), *extra))
        stored = trees.levels[level]
        others = [c for c in stored.columns if c not in ("tree", "nodes")]
        members = F.transform("members", lambda m, i: F.struct(*(m[c].alias(c) for c in others), _siblings(i).alias("_path")))
        above = (_subtrees(stored).join(above, ["tree", "subtree"]).select("tree", "above", *extra, F.inline(members))
                 .withColumn("path", F.concat("_path", "above")).drop("_path", "above"))
    return above


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings give."""
    return F.aggregate(path, leaf, lambda node, s: digest(s["left"], node, s["right"]))


def document_proofs(documents: DataFrame, received: dict[str, Column] | None = None) -> DataFrame:
    """(doc_id, leaf, subroot, root, path, received_leaf) of every row of ``documents``.

    ``received_leaf`` is the hash of the row with the columns in ``received`` put in place, as a reader finds them.
    """
    fields = {c: F.col(c) for c in HASHED}
    rows = documents.select("doc_id", "source", row_digest(list(fields.values())).alias("digest"),
                            row_digest(list({**fields, **(received or {})}.values())).alias("received_leaf"))
    rows = staged(running_totals(rows, ["source", "doc_id", "digest"], {"row": F.lit(1)}), "manifest-rows")
    sources = staged(rows.groupBy("source").agg(F.min("row").alias("tree"), F.count("*").alias("nodes")), "manifest-sources")
    largest, count = sources.agg(F.max("nodes"), F.count("*")).first()
    leaves = staged(rows.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
                    .select("tree", (F.col("row") - F.col("tree")).alias("position"), "nodes", "digest", "doc_id", "received_leaf"),
                    "manifest-leaves")
    per_source = build_trees(leaves, largest or 0)
    # A source's tree is named by its first row, so these names stand in the order of the sources.
    subroots = staged(running_totals(per_source.roots.select("digest", F.col("tree").alias("source_tree")), ["source_tree"],
                                     {"position": F.lit(1)}).withColumns({"tree": F.lit(0), "nodes": F.lit(count)}), "manifest-subroots")
    whole = build_trees(subroots, count)
    root = whole.roots.select("digest").first()
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    top = whole.roots.select("tree", nothing.alias("path"))
    tops = staged(extract_proofs(whole, top).select(F.col("source_tree").alias("tree"), "path", F.col("digest").alias("subroot")), "manifest-tops")
    return extract_proofs(per_source, tops).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(root and root[0]).alias("root"), "path", "received_leaf")
