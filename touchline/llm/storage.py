"""Intermediate tables and model files in the folder all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import checkpoint_root

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path below ``spark.checkpoint.dir``."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def _write(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back. The table replaces the shuffle files behind it, so Spark may drop them at once."""
    spark = df.sparkSession
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: a short lineage that outlives lost executors."""
    return _write(df, shared_path(df.sparkSession, purpose))


@contextmanager
def scratch(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """``df`` staged for the ``with`` block only; what is made from it must be written before the block ends."""
    path = shared_path(df.sparkSession, purpose)
    yield _write(df, path)
    folder = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


BROADCAST_IDS = 2_000_000


def id_list(ids: DataFrame, purpose: str) -> DataFrame:
    """Distinct ids, written out and counted: broadcast up to 16 MB of them, joined by a shuffle beyond."""
    ids = staged(ids.distinct(), purpose)
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
