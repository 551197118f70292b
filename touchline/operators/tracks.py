"""Order-dependent computations over long tracks, split into time chunks.

A window partitioned by (match, object) alone puts a whole track in one task;
one very long recording can hold a large share of all samples, so such a
window does not scale. Every helper here partitions by (keys, chunk), where
``chunk`` is a fixed-length slice of event time, and repairs the first rows of
each chunk with an exact carry-in from earlier chunks. The carry-in tables hold
a handful of rows per chunk, so they are small next to the data, and they are
joined back on exactly the window's partitioning keys, so the big side is not
shuffled again.

Helpers:

* :func:`with_previous` - the k-th preceding row (lag) for k = 1..depth.
* :func:`running_count` - number of flagged rows at or before each row.
* :func:`forward_fill`  - last non-null value at or before each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TRACK_KEYS = ["match_id", "object_id"]
TRACK_ORDER = ["ts", "seq"]
CHUNK_SECONDS = 300
CHUNK = "_chunk"
NO_TIME = -(1 << 40)


def time_chunk(ts, seconds: int | None = None) -> Column:
    """Index of the fixed-length slice of event time a timestamp falls in
    (``CHUNK_SECONDS`` long unless given).

    Rows without a time share a chunk before all others. As a chunk is never null, joins on it add no
    filter, and the branches of a track helper can share one shuffle.
    """
    seconds = seconds or CHUNK_SECONDS
    t = F.col(ts) if isinstance(ts, str) else ts
    slice_index = F.floor(F.unix_micros(t) / F.lit(seconds * 1_000_000)).cast("long")
    return F.coalesce(slice_index, F.lit(NO_TIME).cast("long"))


def add_chunk(df: DataFrame, ts: str = "ts", seconds: int | None = None) -> DataFrame:
    return df.withColumn(CHUNK, time_chunk(ts, seconds))


def _ensure_chunk(df: DataFrame, ts: str) -> DataFrame:
    return df if CHUNK in df.columns else add_chunk(df, ts)


def _orders(order: list[str], descending: bool) -> list[Column]:
    return [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first()
            for c in order]


def _chunk_order(descending: bool) -> Column:
    return F.col(CHUNK).desc_nulls_last() if descending else F.col(CHUNK).asc_nulls_first()


def with_previous(df: DataFrame, values: list[str], keys: list[str] | None = None,
                  order: list[str] | None = None, depth: int = 1,
                  descending: bool = False, prefix: str = "prev") -> DataFrame:
    """Add struct columns ``prev1`` .. ``prev<depth>`` holding ``values`` of the
    1st .. depth-th preceding row of the group in ``order`` (null if none).

    With ``descending`` the order is reversed, which yields following rows.
    The first chunk column found on ``df`` (or one derived from ``order[0]``,
    a timestamp) slices the groups.
    """
    keys = keys or TRACK_KEYS
    order = order or TRACK_ORDER
    df = _ensure_chunk(df, order[0])
    part = keys + [CHUNK]
    w = Window.partitionBy(*part).orderBy(*_orders(order, descending))
    row = F.struct(*[F.col(c) for c in values], F.lit(True).alias("_present"))
    d = (df.withColumn("_row", row)
         .withColumn("_rn", F.row_number().over(w))
         .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*part))))
    for k in range(1, depth + 1):
        d = d.withColumn(f"_lag{k}", F.lag("_row", k).over(w))

    # The last `depth` rows of every chunk; ordered along the whole group, the
    # `depth` rows before a chunk's first tail row are the rows preceding the
    # chunk.
    tails = d.filter(F.col("_rn") > F.col("_n") - depth).select(*part, *order, "_row", "_rn", "_n")
    wt = Window.partitionBy(*keys).orderBy(*_orders(order, descending))
    for k in range(1, depth + 1):
        tails = tails.withColumn(f"_carry{k}", F.lag("_row", k).over(wt))
    boundary = (tails.filter(F.col("_rn") == F.greatest(F.col("_n") - depth + 1, F.lit(1)))
                .select(*part, *[f"_carry{k}" for k in range(1, depth + 1)]))

    out = d.join(boundary, on=part, how="left")
    for k in range(1, depth + 1):
        expr = F.when(F.col("_rn") > k, F.col(f"_lag{k}"))
        for j in range(1, k + 1):
            expr = expr.when(F.col("_rn") == j, F.col(f"_carry{k - j + 1}"))
        out = out.withColumn(f"{prefix}{k}", expr)
    drop = ["_row", "_rn", "_n"] + [f"_lag{k}" for k in range(1, depth + 1)] \
        + [f"_carry{k}" for k in range(1, depth + 1)]
    return out.drop(*drop)


def running_count(df: DataFrame, flag: Column | None = None, out: str = "rank",
                  keys: list[str] | None = None, order: list[str] | None = None,
                  descending: bool = False) -> DataFrame:
    """Add ``out``: number of rows with ``flag`` true at or before each row of
    its group in ``order`` (with no flag: the 1-based row rank)."""
    keys = keys or TRACK_KEYS
    order = order or TRACK_ORDER
    df = _ensure_chunk(df, order[0])
    part = keys + [CHUNK]
    one = (F.lit(1) if flag is None else F.when(flag, F.lit(1)).otherwise(F.lit(0))).cast("long")
    w = (Window.partitionBy(*part).orderBy(*_orders(order, descending))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = df.withColumn("_one", one).withColumn("_within", F.sum("_one").over(w))
    # Chunk totals come from the input, not the windowed frame, so the window runs once.
    totals = df.withColumn("_one", one).groupBy(*part).agg(F.sum("_one").alias("_total"))
    wc = (Window.partitionBy(*keys).orderBy(_chunk_order(descending))
          .rowsBetween(Window.unboundedPreceding, -1))
    totals = totals.select(*part, F.coalesce(F.sum("_total").over(wc), F.lit(0)).alias("_before"))
    return (d.join(totals, on=part, how="left")
            .withColumn(out, F.col("_before") + F.col("_within"))
            .drop("_one", "_within", "_before"))


def forward_fill(df: DataFrame, value: str, out: str, keys: list[str] | None = None,
                 order: list[str] | None = None, tiebreak: list[str] | None = None,
                 descending: bool = False) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row of its
    group in ``order`` + ``tiebreak`` (reversed with ``descending``)."""
    keys = keys or TRACK_KEYS
    order = order or TRACK_ORDER
    full = order + (tiebreak or [])
    df = _ensure_chunk(df, order[0])
    part = keys + [CHUNK]
    w = (Window.partitionBy(*part).orderBy(*_orders(full, descending))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = df.withColumn("_within", F.last(value, ignorenulls=True).over(w))
    present = F.col(value).isNotNull()
    pick = F.min_by if descending else F.max_by
    last_in_chunk = pick(F.when(present, F.col(value)),
                         F.when(present, F.struct(*[F.col(c) for c in full])))
    # The chunk's last value comes from the input, not the windowed frame, so the window runs once.
    chunks = df.groupBy(*part).agg(last_in_chunk.alias("_last"))
    wc = (Window.partitionBy(*keys).orderBy(_chunk_order(descending))
          .rowsBetween(Window.unboundedPreceding, -1))
    chunks = chunks.select(*part, F.last("_last", ignorenulls=True).over(wc).alias("_carry"))
    return (d.join(chunks, on=part, how="left")
            .withColumn(out, F.coalesce(F.col("_within"), F.col("_carry")))
            .drop("_within", "_carry"))
