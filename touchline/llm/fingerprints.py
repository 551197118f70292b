"""Document fingerprints by one-permutation MinHash, in DataFrame functions only.

Every run of five words is hashed once. The leading bits of a hash choose its bin, and each bin keeps
its smallest hash. An empty bin borrows from a filled one, which it finds by trying the bins in an
order of its own that is the same for all documents. Fingerprints store the low 8 bits per bin; equal
low bits of different hashes are corrected for when two fingerprints are compared.

Defined cases: null, empty and blank texts have an empty fingerprint, which is like another empty one
(1.0) and unlike all others (0.0). A text of fewer than five words is one run. Case counts.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BIN_BITS = 7
BINS = 1 << BIN_BITS
LOW_BITS = 8
TRIES = 12
BLANKS = " \t\n\x0b\x0c\r"


def _constants(values: list[int]) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<int>")


def _orders() -> list[list[int]]:
    """For each bin, the order in which it tries the others when it is empty."""
    return [random.Random(k).sample(range(BINS), BINS) for k in range(BINS)]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once a row, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def run_hashes(text: Column, width: int = 5) -> Column:
    """Sorted hashes of all runs of ``width`` words of a text; null for blank texts."""
    plain = F.btrim(text, F.lit(BLANKS))
    hashes = _with(F.split(plain, r"[ \t\n\x0B\f\r]+"), lambda words: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1))),
        lambda k: F.xxhash64(F.slice(words, k, width))))
    return F.when(F.length(plain) > 0, F.sort_array(hashes))


def _bin(value: Column) -> Column:
    """Bins ascend with the signed hash, so sorted hashes are in order of their bins."""
    return F.shiftright(value, 64 - BIN_BITS).cast("int") + BINS // 2


def _least_per_bin(hashes: Column) -> Column:
    return F.filter(hashes, lambda h, k: (k == 0) | (_bin(h) != _bin(F.get(hashes, F.greatest(k - 1, F.lit(0))))))


def _densified(least: Column) -> Column:
    """One hash for each bin: its own smallest, or that of the first filled bin in its order of tries."""
    orders = _orders()
    tries = [_constants([order[k] for order in orders]) for k in range(TRIES)]
    place = _constants([order.index(other) for order in orders for other in range(BINS)])
    bins = F.sequence(F.lit(0), F.lit(BINS - 1))

    def fill(held: Column) -> Column:
        def last_resort(b: Column) -> Column:
            # Short texts fill few bins, so all of them can be ranked.
            return F.array_min(F.transform(least, lambda h: F.struct(
                F.get(place, b * BINS + _bin(h)).alias("place"), h.alias("hash"))))["hash"]

        return F.transform(held, lambda h, b: F.coalesce(h, *(F.get(held, F.get(t, b)) for t in tries), last_resort(b)))

    own = _with(F.transform(least, _bin), lambda filled: F.transform(
        bins, lambda b: F.get(least, F.array_position(filled, b).cast("int") - 1)))
    return F.when(F.size(least) == BINS, least).otherwise(_with(own, fill))


def fingerprint(text: Column, width: int = 5) -> Column:
    """The low bits of each bin's smallest hash as an array of ``BINS`` values; null for blank texts."""
    full = _with(_with(run_hashes(text, width), _least_per_bin), _densified)
    return F.transform(full, lambda h: h.bitwiseAND((1 << LOW_BITS) - 1).cast("int"))


def packed(fingerprint: Column) -> Column:
    """A fingerprint as a hexadecimal string, two digits a bin."""
    return F.coalesce(F.lower(F.array_join(F.transform(fingerprint, lambda v: F.lpad(F.hex(v), 2, "0")), "")), F.lit(""))


def likeness(one: Column, other: Column) -> Column:
    """Estimated Jaccard similarity of two texts' runs of words, 0 to 1."""
    equal = F.size(F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda same: same)) / F.lit(float(BINS))
    chance = 2.0 ** -LOW_BITS
    return F.when(one.isNull() | other.isNull(), (one.isNull() & other.isNull()).cast("double")).otherwise(
        F.greatest(F.lit(0.0), (equal - chance) / (1 - chance)))


def with_next(table: DataFrame, key: str, columns: list[str], ranges: int) -> DataFrame:
    """Add ``next``: ``columns`` of the row with the next smaller ``key``; after the smallest comes the largest.

    ``key`` is unique. Rows are dealt into ranges between existing keys, and the row at the top of a range
    is also dealt to the range above, so one exchange is enough and no task sees the whole order.
    """
    ends = table.agg(F.percentile_approx(key, [k / ranges for k in range(1, ranges)], 100 * ranges).alias("cuts"),
                     F.max(key).alias("top")).first()
    cuts = sorted(set(ends["cuts"] or []) - {ends["top"]})
    tops = F.array(*map(F.lit, cuts)) if cuts else F.array().cast("array<bigint>")
    place = F.size(F.filter(tops, lambda top: top < F.col(key)))
    own = F.struct(place.alias("range"), F.lit(False).alias("copy"))
    above = F.struct((place + 1).alias("range"), F.lit(True).alias("copy"))
    bottom = F.struct(F.lit(0).alias("range"), F.lit(True).alias("copy"))
    dealt = table.withColumn("_at", F.explode(
        F.when(F.col(key) == ends["top"], F.array(own, bottom))
        .when(F.array_contains(tops, F.col(key)), F.array(own, above)).otherwise(F.array(own))))
    order = Window.partitionBy("_at.range").orderBy("_at.copy", F.col(key).desc())
    return (dealt.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("not _at.copy").drop("_at"))


def fingerprint_edits(texts: DataFrame, ranges: int | None = None) -> DataFrame:
    """Fingerprints of every text and of the text with its last third replaced by the next document's start.

    Takes (doc_id, text); documents follow one another by falling doc_id. ``near_edited`` and
    ``near_next`` are the likeness to the edited text and to the next document.
    """
    ranges = ranges or 2 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = texts.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("own", fingerprint(F.col("text")))
    both = with_next(own, "doc_id", ["text", "own"], ranges)
    n = F.char_length("text")
    cut = F.floor(n / 3).cast("int")
    edited = both.select("doc_id", n.cast("bigint").alias("n_chars"), "own", F.col("next.own").alias("next_own"), F.concat(
        F.substring("text", F.lit(1), n - cut), F.substring("next.text", F.lit(1), cut)).alias("edited"))
    marked = edited.withColumn("changed", fingerprint(F.col("edited")))
    return marked.select(
        "doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        packed(F.col("own")).alias("fingerprint"), packed(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_own")).alias("near_next"))
