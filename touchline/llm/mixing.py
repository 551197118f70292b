"""Mix sources to target weights by whole documents, without sorting them.

Each document has a fixed hash. A source that needs part of its words takes the documents whose hash
lies below a threshold. The threshold comes from histograms: words are summed by source and hash
bucket, the bucket in which the budget ends is found, and only that bucket is split further, until it
holds one document, which is taken if that brings the source nearer to its target.

Defined cases: a null source is a source of its own, the last one. Null and empty texts have no words
and nothing is taken of them. Rows that repeat a doc_id share one fate. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.storage import staged

WORD = r"[^\x20\x09-\x0D]+"
HASH_BITS = 60
LEVEL_BITS = 12


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """(key, source_size, target) per source.

    ``share`` times all words is dealt out by weight. No source gets more than ``most`` times its own
    words; what it can't take goes to the others by weight.
    """
    everything = Window.partitionBy()
    sources = (sized.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
               .withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
               .withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), F.col("place") % len(weights)))
               .withColumn("cap", F.col("source_size") * most)
               .withColumn("budget", F.sum("source_size").over(everything) * share))
    full = Window.orderBy(F.col("cap") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    rate = ((F.col("budget") - F.coalesce(F.sum("cap").over(full), F.lit(0.0)))
            / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(full), F.lit(0.0))))
    first_open = F.min(F.when(F.col("cap") / F.col("weight") >= F.col("rate"),
                              F.struct(F.col("cap") / F.col("weight"), "place", "rate"))).over(everything)
    return (sources.withColumn("rate", rate)
            .withColumn("level", F.coalesce(first_open["rate"], F.lit(float("inf"))))
            .select("key", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def hash_thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """(key, source_size, target, repeats, below): documents with a hash below ``below`` are taken once more."""
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    goals = staged(targets.withColumn("repeats", repeats.cast("bigint")), "mix-targets")
    open_ = goals.select("key", (F.col("target") - F.col("repeats") * F.col("source_size")).alias("budget"),
                         F.lit(0).cast("bigint").alias("start"))
    closed = []
    for shift in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        inside = sized.join(open_, "key").where(
            F.shiftright("hash", shift + LEVEL_BITS) == F.shiftright("start", shift + LEVEL_BITS))
        buckets = inside.groupBy("key", F.shiftright("hash", shift).alias("bucket")).agg(
            F.sum("size").alias("words"), F.count("*").alias("documents"), F.first("budget").alias("budget"))
        upto = Window.partitionBy("key").orderBy("bucket")
        ends = (buckets.withColumn("upto", F.sum("words").over(upto)).where("upto > budget")
                .groupBy("key").agg(F.min(F.struct("bucket", "upto", "words", "documents", "budget")).alias("end"))
                .select("key", "end.*").withColumn("budget", F.col("budget") - F.col("upto") + F.col("words")))
        last = (F.col("documents") == 1) | F.lit(shift == 0)
        ends = staged(ends.withColumn("last", last), "mix-thresholds")
        whole = F.when(F.col("budget") * 2 >= F.col("words"), 1).otherwise(0)
        closed.append(ends.where("last").select(
            "key", F.shiftleft(F.col("bucket") + whole, shift).alias("below")))
        open_ = ends.where("not last").select("key", "budget", F.shiftleft("bucket", shift).alias("start"))
        if open_.isEmpty():
            break
    below = closed[0]
    for more in closed[1:]:
        below = below.union(more)
    return goals.join(below, "key", "left").withColumn("below", F.coalesce("below", F.lit(0)))


def _key_and_hash() -> list[Column]:
    return [F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("key"),
            F.xxhash64("doc_id").bitwiseAND((1 << HASH_BITS) - 1).alias("hash")]


def _sized(texts: DataFrame) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    return staged(texts.select("doc_id", "source", size.alias("size"), *_key_and_hash()), "sized-documents")


def _plan(sized: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """One row per source, written out so that its size decides how it is joined."""
    return staged(hash_thresholds(sized, source_targets(sized, weights, share, most)), "mix-plan")


def _times() -> Column:
    return F.col("repeats") + (F.col("hash") < F.col("below")).cast("bigint")


def mix_sources(texts: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) for every row of ``texts`` (doc_id, text, source).

    Sizes are words; ``taken`` counts a document's words once for each time that the mix repeats it.
    Sources weigh ``weights`` in turn, in code point order.
    """
    sized = _sized(texts)
    return sized.join(_plan(sized, weights, share, most), "key").select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * _times()).alias("taken"))


def mixed_rows(texts: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
               most: float = 2.0) -> DataFrame:
    """The mix itself: rows of ``texts`` as often as it takes them, with their own columns."""
    plan = _plan(_sized(texts), weights, share, most)
    rows = texts.select(F.struct(*(F.col(f"`{c}`") for c in texts.columns)).alias("row"), *_key_and_hash())
    return rows.join(plan, "key").where(_times() > 0).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), _times()))).select("row.*")
