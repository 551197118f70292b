"""Properties that hold on any input: alternation, distinct consecutive holders, row counts,
independence from partitioning."""

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tests.compare import rows, spark_rows
from touchline.plans import events
from touchline.plans.inputs import Archive


def test_each_flag_alternates(spark, odd):
    ev = events.archive_zone_events(Archive(spark, odd))
    w = Window.partitionBy("match_id", "object_id", "event_type").orderBy("ts", "seq", "_order")
    repeats = ev.withColumn("_p", F.lag("event_state").over(w)).filter(F.col("_p") == F.col("event_state"))
    assert repeats.count() == 0


def test_consecutive_holders_differ(spark, sf001):
    ch = events.archive_possession_changes(Archive(spark, sf001))
    w = Window.partitionBy("match_id").orderBy("batch_start")
    assert ch.withColumn("_p", F.lag("object_id").over(w)).filter(F.col("_p") == F.col("object_id")).count() == 0


def test_kinematics_row_count(spark, odd):
    a = Archive(spark, odd)
    per_track = a.positions.groupBy("match_id", "object_id").count()
    expected = per_track.select(F.sum(F.greatest(F.col("count") - 2, F.lit(0)))).first()[0]
    assert events.kinematics_job(spark, odd).count() == expected


def test_result_does_not_depend_on_partition_count(spark, sf001):
    def run():
        return rows(spark_rows(events.possession_event_job(spark, sf001)), events.POSSESSION_EVENT_COLUMNS)
    before = run()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after
