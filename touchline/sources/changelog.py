"""Keyed changelogs compacted into current tables (last write per key wins).

A changelog row carries a log offset ``seq`` and a ``deleted`` flag; a later
``seq`` supersedes earlier rows of the same key and a tombstone removes the key.
Compaction is a map-side-combined ``max_by`` aggregate, so it is one small
shuffle however long the log is, and it is order-independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MATCH_KEYS = ["match_id"]
MATCH_VALUES = ["kickoff", "pitch_length", "pitch_width"]
ROSTER_KEYS = ["match_id", "object_id"]
ROSTER_VALUES = ["name", "alias", "object_type"]


def _tracked(values: list[str], order: str) -> list[str]:
    return values + [c for c in ["deleted", order] if c not in values]


def latest_versions(log: DataFrame, keys: list[str], values: list[str], order: str = "seq") -> DataFrame:
    """The row with the largest ``order`` per key, tombstones included."""
    cols = _tracked(values, order)
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order))
    return (log.groupBy(*keys).agg(latest.alias("_v"))
            .select(*keys, *[F.col("_v").getField(c).alias(c) for c in cols]))


def latest_metadata(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Current table: last write per key, deleted keys removed."""
    return (latest_versions(log, keys, values)
            .filter(~F.coalesce(F.col("deleted"), F.lit(False)))
            .select(*keys, *values))


def current_matches(match_log: DataFrame) -> DataFrame:
    """matches(match_id, kickoff, pitch_length, pitch_width) from the match changelog."""
    return latest_metadata(match_log, MATCH_KEYS, MATCH_VALUES)


def current_roster(roster_log: DataFrame) -> DataFrame:
    """roster(match_id, object_id, name, alias, object_type) from the roster changelog."""
    return latest_metadata(roster_log, ROSTER_KEYS, ROSTER_VALUES)


def merge_changelog(spark: SparkSession, batch: DataFrame, table_dir: str,
                    keys: list[str], values: list[str], version: int | None = None,
                    order: str = "seq") -> DataFrame:
    """Merge one batch of changelog rows into a persistent table folder.

    The folder keeps the latest version of every key (tombstones too, so an
    older re-sent row can never resurrect a deleted key) as numbered versions
    ``v=<n>``; each merge writes version n+1 from version n plus the batch, so
    a failed merge leaves the previous version intact. With an explicit
    ``version`` (a streaming micro-batch id) the merge reads the latest version
    below it, so replaying the same micro-batch rewrites the same version.
    Returns the current table (tombstones dropped) as of the new version.
    """
    nxt = version
    version = latest_table_version(spark, table_dir, below=nxt)
    cols = keys + _tracked(values, order)
    merged = batch.select(*cols)
    if version is not None:
        merged = spark.read.parquet(f"{table_dir}/v={version}").select(*cols).unionByName(merged)
    if nxt is None:
        nxt = 0 if version is None else version + 1
    latest_versions(merged, keys, values, order).write.mode("overwrite").parquet(f"{table_dir}/v={nxt}")
    return read_merged_table(spark, table_dir, keys, values)


def latest_table_version(spark: SparkSession, table_dir: str, below: int | None = None) -> int | None:
    """Largest committed version number of a merged table folder (optionally below a bound)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return None
    versions = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if name.startswith("v=") and name[2:].isdigit() and fs.exists(done):
            if below is None or int(name[2:]) < below:
                versions.append(int(name[2:]))
    return max(versions) if versions else None


def read_merged_table(spark: SparkSession, table_dir: str, keys: list[str],
                      values: list[str]) -> DataFrame:
    """Current rows of a merged table folder (tombstones dropped)."""
    version = latest_table_version(spark, table_dir)
    if version is None:
        return None
    df = spark.read.parquet(f"{table_dir}/v={version}")
    return df.filter(~F.coalesce(F.col("deleted"), F.lit(False))).select(*keys, *values)


def metadata_load(rows: DataFrame, schema, target: str) -> None:
    """Append match or roster changelog rows, conformed to ``schema``, to a log folder."""
    rows.to(schema).write.mode("append").parquet(target)
