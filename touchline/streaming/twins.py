"""Batch twins of the live jobs: the same results computed over the whole feed
at once. A live job's final sink must equal its twin for any micro-batch split
or restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.operators import asof, possession, zones
from touchline.operators.kinematics import KINEMATICS_COLUMNS, kinematics
from touchline.operators.tracks import CHUNK, time_chunk
from touchline.session import use_utc
from touchline.sources import changelog, feed
from touchline.sources.tables import read_table


def feed_positions(spark: SparkSession, root: str) -> DataFrame:
    """Valid, de-duplicated feed positions (null z read as 0) with the track chunk."""
    use_utc(spark)
    p = feed.feed_positions(read_table(spark, root, "feed_records"), zero_z=True)
    return p.withColumn(CHUNK, time_chunk("ts"))


def _meta(spark, root):
    return (changelog.current_matches(read_table(spark, root, "match_log")),
            changelog.current_roster(read_table(spark, root, "roster_log")))


def feed_zone_flags(spark: SparkSession, root: str) -> DataFrame:
    matches, roster = _meta(spark, root)
    names = roster.filter(F.col("object_type") == 0).select("match_id", "object_id", "name")
    d = zones.attach_pitch(feed_positions(spark, root).join(names, ["match_id", "object_id"]), matches)
    return zones.add_zone_flags(d).select("match_id", "object_id", "ts", "seq", "x", "y", "name",
                                          *zones.FLAG_COLUMNS)


def feed_zone_events(spark: SparkSession, root: str) -> DataFrame:
    matches, roster = _meta(spark, root)
    balls = asof.ball_samples(feed_positions(spark, root), roster)
    return zones.zone_events(zones.add_zone_flags(zones.attach_pitch(balls, matches))).select(
        "match_id", "ts", "event_type", "object_id", "object_key", "event_state")


def feed_kinematics(spark: SparkSession, root: str) -> DataFrame:
    return kinematics(feed_positions(spark, root)).select(*KINEMATICS_COLUMNS)


def feed_nearest(spark: SparkSession, root: str) -> DataFrame:
    _, roster = _meta(spark, root)
    p = feed_positions(spark, root)
    pairs = asof.ball_player_asof(p, asof.ball_samples(p, roster))
    return asof.nearest_player(asof.players_near_ball(pairs)).select(*asof.NEAREST_COLUMNS)


def feed_possession_events(spark: SparkSession, root: str, mode: str = "time") -> DataFrame:
    _, roster = _meta(spark, root)
    changes = possession.changes_from_nearest(feed_nearest(spark, root), mode)
    return possession.possession_events(changes, roster)


def feed_possession_count_events(spark: SparkSession, root: str) -> DataFrame:
    return feed_possession_events(spark, root, "count")


def feed_possession_counts(spark: SparkSession, root: str) -> DataFrame:
    b = possession.possession_batches(feed_nearest(spark, root))
    return b.groupBy("match_id", F.col("batch_start").alias("window_start"), "object_id").agg(
        F.count(F.lit(1)).alias("records"))


def feed_latest_positions(spark: SparkSession, root: str) -> DataFrame:
    p = feed_positions(spark, root)
    last = F.max_by(F.struct("ts", "seq", "x", "y", "z"), F.struct("ts", "seq"))
    return p.groupBy("match_id", "object_id").agg(last.alias("_l")).select("match_id", "object_id", "_l.*")


def feed_health(spark: SparkSession, root: str) -> DataFrame:
    """Per match: total, invalid, re-delivered and late records (arrival order = seq)."""
    use_utc(spark)
    parsed = feed.record_match(feed.parse_feed(read_table(spark, root, "feed_records")))
    d = parsed.withColumn("match_id", F.col("record_match_id"))
    first = Window.partitionBy("record_key", "payload").orderBy("seq")
    valid = d.filter(F.col("valid")).withColumn("_n", F.row_number().over(first))
    before = Window.partitionBy("match_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    valid = valid.withColumn("_lead", F.max("ts").over(before))
    late = (F.unix_micros("_lead") - F.unix_micros("ts")) > F.lit(10_000_000)
    v = valid.groupBy("match_id").agg(
        F.count(F.when(F.col("_n") > 1, F.lit(1))).alias("redelivered"),
        F.count(F.when(late, F.lit(1))).alias("late"))
    t = d.groupBy("match_id").agg(F.count(F.lit(1)).alias("total"),
                                  F.count(F.when(~F.col("valid"), F.lit(1))).alias("invalid"))
    return t.join(v, t["match_id"].eqNullSafe(v["match_id"]), "left").select(
        t["match_id"], "total", "invalid", F.coalesce("redelivered", F.lit(0)).alias("redelivered"),
        F.coalesce("late", F.lit(0)).alias("late"))
