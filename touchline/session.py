"""Spark session settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall time, ANSI arithmetic, adaptive execution
# (runtime broadcast of small sides, skew-join splitting, partition coalescing).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
TASK_BYTES = 8 << 20   # of a shuffle, compressed: about 400,000 samples
INPUT_BYTES = 4 << 20  # of the input for each partition that a shuffle begins with

BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

_made: set[str] = set()


def build_session(master: str | None = None, app_name: str = "touchline",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Event times are UTC wall time; render and parse them in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def size_tasks(spark: SparkSession, input_bytes: int) -> None:
    """Keep the memory of a task the same however large the input is.

    A task that orders samples needs many times the bytes it reads from a shuffle, so Spark joins small shuffle partitions
    up to ``TASK_BYTES`` only, and begins with enough of them for ``input_bytes`` of compressed input. Their number never
    falls: a result may be computed after a smaller input was opened, and Spark joins those that are too small.
    A session that joins none ignores the initial number, so there the usual one rises.
    """
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", f"{TASK_BYTES}b")
    joins = all(spark.conf.get(f"spark.sql.adaptive.{key}").lower() == "true" for key in ("enabled", "coalescePartitions.enabled"))
    number = PARTITIONS if joins else "spark.sql.shuffle.partitions"
    usual = spark.conf.get(number, None) or spark.conf.get("spark.sql.shuffle.partitions")
    if (needed := input_bytes // INPUT_BYTES) > int(usual):
        spark.conf.set(number, str(needed))


def size_batches(spark: SparkSession) -> None:
    """Hand texts to Python about ``BATCH_BYTES`` at a time.

    Spark counts rows by default, so long texts make batches that an executor holds several times, in its JVM and in each worker.
    """
    spark.conf.set(BATCH, str(BATCH_BYTES))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must persist intermediate tables, streaming checkpoints or sinks
    place them below this folder, which on a cluster is shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object-store or HDFS folder) before running jobs "
            "that write state or outputs")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run."""
    root = checkpoint_root(spark)
    path = f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    _made.add(path)
    return path


def delete_work_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`new_work_dir` made in this process."""
    if path not in _made:
        raise ValueError("only folders made by new_work_dir in this process can be deleted")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    _made.discard(path)
