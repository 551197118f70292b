"""Shard documents along a Hilbert curve over their metadata.

Neighbours on the curve are alike in every dimension, so each shard covers small ranges of language,
source and length, and readers that filter on any of them skip most shards. Texts count by their rank among
all rows, so values that begin alike stay apart. Dimensions are quantised at their quantiles, rows are put in order of the curve, and the order is cut into runs of equally many
rows.

Defined cases: null metadata comes first in its dimension. A null text has no bytes. Equal texts with
equal metadata are neighbours. Repeated rows are kept, each with a slot of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.ordering import running_totals
from touchline.llm.storage import staged

BITS = 4


def hilbert_index(cell: tuple[int, ...], bits: int) -> int:
    """Position of a grid cell on the Hilbert curve through 2**bits cells in each dimension."""
    x = list(cell)
    for level in range(bits - 1, 0, -1):
        side = 1 << level
        for i in range(len(x)):
            if x[i] & side:
                x[0] ^= side - 1
            else:
                swap = (x[0] ^ x[i]) & (side - 1)
                x[0] ^= swap
                x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = 0
    for level in range(bits - 1, 0, -1):
        if x[-1] >> level & 1:
            flip ^= (1 << level) - 1
    index = 0
    for level in range(bits - 1, -1, -1):
        for value in x:
            index = index << 1 | (value ^ flip) >> level & 1
    return index


def _ranked(rows: DataFrame, name: str) -> DataFrame:
    """Replace a text column by the number of rows with smaller values; null has none before it."""
    values = rows.groupBy(name).agg(F.count("*").alias("_rows"))
    ranks = running_totals(values, [name], {"_rank": F.col("_rows")}).select(F.col(name).alias("_value"), "_rank")
    return rows.join(ranks, F.col(name).eqNullSafe(F.col("_value"))).withColumn(name, F.col("_rank").cast("double")).drop("_value", "_rank")


def shard_documents(texts: DataFrame, shards: int = 16) -> DataFrame:
    """(doc_id, size, text_crc32, curve, shard, slot) for every row of ``texts`` (doc_id, text, lang, source).

    Row counts of any two shards differ by one at most; slots count from 0 within a shard.
    """
    rows = staged(texts.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("bytes"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source")), "shard-metadata")
    for name in ("lang", "source"):
        rows = _ranked(rows, name)
    rows = staged(rows, "ranked-metadata")
    names, cells = ["lang", "source", "bytes"], 1 << BITS
    steps = [k / cells for k in range(1, cells)]
    cuts = rows.agg(*(F.percentile_approx(n, steps, 10_000).alias(n) for n in names), F.count("*").alias("rows")).first()
    dimensions = [sum((F.coalesce(F.col(n) > F.lit(c), F.lit(False)).cast("int") for c in cuts[n] or []), F.lit(0))
                  for n in names]
    cell = dimensions[0] * cells * cells + dimensions[1] * cells + dimensions[2]
    curve = texts.sparkSession.createDataFrame(
        [((a * cells + b) * cells + c, hilbert_index((a, b, c), BITS))
         for a in range(cells) for b in range(cells) for c in range(cells)], "cell int, curve int")
    placed = rows.withColumn("cell", cell.cast("int")).join(F.broadcast(curve), "cell").select(
        "doc_id", (F.col("bytes") + 1).alias("size"), "text_crc32", "curve")
    ranked = running_totals(placed, ["curve", "text_crc32", "doc_id"], {"rank": F.lit(1)})
    total = max(1, cuts["rows"])
    shard = F.expr(f"rank * {shards} div {total}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return ranked.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("rank") - first).drop("rank")
