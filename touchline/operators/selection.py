"""Selections and re-keying of position-like relations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_match(df: DataFrame, match_ids) -> DataFrame:
    """Rows of the chosen matches; the filter is pushed into the scan."""
    ids = [int(m) for m in match_ids]
    return df.filter(F.col("match_id").isin(*ids)) if ids else df.limit(0)


def filter_objects(df: DataFrame, roster: DataFrame | None = None, ids=None, types=None) -> DataFrame:
    """Rows whose sensor id is in ``ids`` or whose current roster type is in ``types``."""
    keep = F.col("object_id").isin(*[int(i) for i in ids]) if ids else F.lit(False)
    if types and roster is not None:
        typed = roster.filter(F.col("object_type").isin(*[int(t) for t in types])).select(
            "match_id", "object_id", F.lit(True).alias("_typed"))
        df = df.join(typed, ["match_id", "object_id"], "left")
        keep = keep | F.coalesce(F.col("_typed"), F.lit(False))
        return df.filter(keep).drop("_typed")
    return df.filter(keep)


def rekey_by_match(df: DataFrame) -> DataFrame:
    """Key every record by its match and co-locate each match's records."""
    return df.withColumn("key", F.col("match_id").cast("string")).repartition("key")
