"""The archive event-detection job: zone events, possession events and kinematics.

The archive and metadata are read once into a positions and a roster table below the run
folder (cutting lineage, so a lost executor recomputes from that table rather
than from the raw archive). Each output is written partitioned by match with
dynamic partition overwrite, so a match's partition is replaced as a whole
when the write commits, and an ``_done`` marker records finished outputs. A
stopped run started again with the same folder skips finished outputs and
rewrites the others; a repeated run leaves identical rows, never doubled ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.asof import ball_player_asof, ball_samples, nearest_player, players_near_ball
from touchline.operators.kinematics import KINEMATICS_COLUMNS, kinematics
from touchline.operators.possession import possession_events, changes_from_nearest
from touchline.operators.zones import add_zone_flags, zone_events
from touchline.plans.events import POSSESSION_EVENT_COLUMNS, ZONE_EVENT_COLUMNS
from touchline.plans.inputs import Archive
from touchline.session import new_work_dir
from touchline.sources.archive import CHUNK

OUTPUTS = ["zone_events", "possession_events", "kinematics"]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _mark_done(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(p, True).close()


def _write(df: DataFrame, path: str) -> None:
    # Spark splits the rows of a large match, however dense they are in time, among several tasks.
    (df.hint("rebalance", "match_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("match_id").parquet(path))


def run_archive_event_detection(spark: SparkSession, root: str, out: str) -> None:
    """Write the three outputs for every match below ``out``; safe to rerun or resume."""
    a = Archive(spark, root)
    staged, staged_roster = f"{out}/_positions", f"{out}/_roster"
    if not _exists(spark, f"{out}/_done/positions"):
        a.positions.write.mode("overwrite").parquet(staged)
        a.roster.write.mode("overwrite").parquet(staged_roster)
        _mark_done(spark, f"{out}/_done/positions")
    samples, roster = spark.read.parquet(staged), spark.read.parquet(staged_roster)
    positions = samples.repartition("match_id", "object_id", CHUNK)
    balls = ball_samples(samples, roster).repartition("match_id", "object_id", CHUNK)
    jobs = {
        "zone_events": lambda: zone_events(add_zone_flags(balls)).select(*ZONE_EVENT_COLUMNS),
        "possession_events": lambda: possession_events(
            changes_from_nearest(nearest_player(players_near_ball(ball_player_asof(positions, balls)))),
            roster).select(*POSSESSION_EVENT_COLUMNS),
        "kinematics": lambda: kinematics(positions).select(*KINEMATICS_COLUMNS),
    }
    for name in OUTPUTS:
        if _exists(spark, f"{out}/_done/{name}"):
            continue
        _write(jobs[name](), f"{out}/{name}")
        _mark_done(spark, f"{out}/_done/{name}")


def output_counts(spark: SparkSession, out: str) -> DataFrame:
    """Rows per (match_id, output) of a finished run folder."""
    parts = []
    for name in OUTPUTS:
        if _exists(spark, f"{out}/{name}"):
            parts.append(spark.read.parquet(f"{out}/{name}").groupBy("match_id")
                         .agg(F.count(F.lit(1)).alias("rows")).withColumn("output", F.lit(name)))
    if not parts:
        return spark.createDataFrame([], "match_id bigint, output string, rows bigint")
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.select("match_id", "output", "rows")


def archive_event_detection(spark: SparkSession, root: str) -> DataFrame:
    """Run the job into a fresh folder below the checkpoint root; return its row counts."""
    out = new_work_dir(spark, "archive-events")
    run_archive_event_detection(spark, root, out)
    return output_counts(spark, out)
