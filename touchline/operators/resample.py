"""Resampling of tracks onto an exact 40 ms grid with short-gap interpolation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.quality import GRID_MS, OFFSET_CHUNK_MS
from touchline.operators.tracks import CHUNK, with_previous

MAX_FILL_MS = 200  # samples further apart than this leave the grid points between them empty


def track_resample(positions: DataFrame, grid_ms: int = GRID_MS, max_fill_ms: int = MAX_FILL_MS) -> DataFrame:
    """Every track on the grid of multiples of ``grid_ms``.

    A grid point with samples takes the one with the largest seq; a point
    between two samples at most ``max_fill_ms`` apart is interpolated linearly
    in offset (``filled`` true). Grid points are generated per pair of
    consecutive samples, so at most ``max_fill_ms / grid_ms`` points per pair,
    never a whole track's grid at once.
    """
    per_offset = (positions.groupBy("match_id", "object_id", "offset_ms")
                  .agg(F.max_by(F.struct("x", "y", "z"), "seq").alias("_p"))
                  .select("match_id", "object_id", "offset_ms",
                          *[F.col("_p").getField(c).alias(c) for c in ["x", "y", "z"]])
                  .withColumn(CHUNK, F.floor(F.col("offset_ms") / F.lit(OFFSET_CHUNK_MS)).cast("long")))
    exact = (per_offset.filter(F.col("offset_ms") % grid_ms == 0)
             .select("match_id", "object_id", "offset_ms", "x", "y", "z", F.lit(False).alias("filled")))
    d = with_previous(per_offset, ["offset_ms", "x", "y", "z"], order=["offset_ms"])
    p = F.col("prev1")
    span = F.col("offset_ms") - p.getField("offset_ms")
    first = (F.floor(p.getField("offset_ms") / F.lit(grid_ms)) + 1) * F.lit(grid_ms)
    last = (F.ceil(F.col("offset_ms") / F.lit(grid_ms)) - 1) * F.lit(grid_ms)
    pairs = d.filter(p.isNotNull() & (span <= F.lit(max_fill_ms)) & (first <= last))
    pairs = pairs.withColumn("_g", F.explode(F.sequence(first.cast("long"), last.cast("long"),
                                                        F.lit(grid_ms).cast("long"))))
    frac = (F.col("_g") - p.getField("offset_ms")) / span

    def lerp(c):
        return p.getField(c) + (F.col(c) - p.getField(c)) * frac

    filled = pairs.select("match_id", "object_id", F.col("_g").alias("offset_ms"),
                          lerp("x").alias("x"), lerp("y").alias("y"), lerp("z").alias("z"),
                          F.lit(True).alias("filled"))
    return exact.unionByName(filled)
