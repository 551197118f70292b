"""Possession from nearest-player records: batches, votes, changes and events.

A nearest-player record is one ball sample with its holder (the closest other
object within 3 m). Records are cut into batches - epoch-aligned one-second
windows of the ball's time (``time`` mode), or runs of 25 consecutive records
per match (``count`` mode, as when a backlog is drained). The holder with the
most records of a batch wins if records / capacity >= threshold; ties go to
the holder whose first record in the batch came latest. A batch without a
winner leaves the holder unchanged, and an event is a winner that differs
from the match's previous winner (the first winner always counts). The
event's time is the holder-sample time of the batch's last record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.keys import object_key
from touchline.operators.tracks import CHUNK, running_count, time_chunk, with_previous

CAPACITY = 25
THRESHOLD = 0.5
EVENT_TYPE = "BallPossessionChange"
BATCH_KEYS = ["match_id", "batch_start"]


def possession_batches(nearest: DataFrame, mode: str = "time", seconds: int = 1,
                       rate: int = CAPACITY) -> DataFrame:
    """Assign each record a batch: (match_id, ball_seq, ball_ts, object_id, batch_id, batch_start, ts)."""
    base = nearest.select("match_id", "ball_seq", "ball_ts", "object_id", "ts")
    if mode == "time":
        micros = F.lit(seconds * 1_000_000)
        start_us = F.floor(F.unix_micros("ball_ts") / micros) * micros
        return (base.withColumn("batch_start", F.timestamp_micros(start_us.cast("long")))
                .withColumn("batch_id", (start_us / F.lit(1_000_000)).cast("long")))
    if mode == "count":
        ranked = running_count(base.withColumn(CHUNK, time_chunk("ball_ts")), out="_rank",
                               keys=["match_id"], order=["ball_ts", "ball_seq"])
        ranked = ranked.withColumn("batch_id", F.floor((F.col("_rank") - 1) / F.lit(rate)).cast("long"))
        starts = ranked.groupBy("match_id", "batch_id").agg(
            F.min_by("ball_ts", F.struct("ball_ts", "ball_seq")).alias("batch_start"))
        return ranked.drop("_rank", CHUNK).join(starts, ["match_id", "batch_id"], "inner")
    raise ValueError(f"unknown batch mode {mode!r}")


def possession_counts(batched: DataFrame) -> DataFrame:
    """Records per holder per batch, the batch size and the batch's last holder-sample ts.

    One shuffle of the records (by batch and holder, map-side combined); the
    per-batch figures are rolled up from those partial counts.
    """
    order = F.struct("ball_ts", "ball_seq")
    per_holder = batched.groupBy("match_id", "batch_id", "batch_start", "object_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min(order).alias("_first"),
        F.max(order).alias("_last_key"),
        F.max_by("ts", order).alias("_last_ts"))
    per_batch = per_holder.groupBy("match_id", "batch_id").agg(
        F.sum("records").alias("batch_records"),
        F.max_by("_last_ts", "_last_key").alias("last_ts"))
    return per_holder.join(per_batch, ["match_id", "batch_id"], "inner")


def dominant_player(counts: DataFrame, threshold: float = THRESHOLD,
                    capacity: int = CAPACITY) -> DataFrame:
    """The winning holder of each batch, if records / capacity >= threshold."""
    best = F.max_by(F.struct("object_id", "records"), F.struct("records", "_first"))
    winners = counts.groupBy("match_id", "batch_id", "batch_start").agg(
        best.alias("_w"), F.first("batch_records").alias("batch_records"),
        F.first("last_ts").alias("last_ts"))
    return (winners.select("match_id", "batch_id", "batch_start",
                           F.col("_w").getField("object_id").alias("object_id"),
                           F.col("_w").getField("records").alias("records"),
                           "batch_records", "last_ts")
            .filter(F.col("records") / F.lit(float(capacity)) >= F.lit(float(threshold))))


def possession_changes(winners: DataFrame) -> DataFrame:
    """Winners that differ from the match's previous winner, in batch order."""
    d = with_previous(winners.withColumn(CHUNK, time_chunk("batch_start", 3600)), ["object_id"],
                      keys=["match_id"], order=["batch_start", "batch_id"])
    prev = F.col("prev1").getField("object_id")
    return (d.filter(prev.isNull() | (prev != F.col("object_id")))
            .select("match_id", F.col("last_ts").alias("ts"), F.lit(EVENT_TYPE).alias("event_type"),
                    "object_id", object_key().alias("object_key"), "batch_id", "batch_start"))


def possession_events(changes: DataFrame, roster: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Changes with the new holder's name, alias and type (unrostered holders dropped), and the columns ``extra``."""
    r = roster.select("match_id", "object_id", "name", "alias", "object_type")
    return (changes.join(r, ["match_id", "object_id"], "inner")
            .select("match_id", "ts", "event_type", "object_id", "object_key",
                    "name", "alias", "object_type", *extra))


def changes_from_nearest(nearest: DataFrame, mode: str = "time") -> DataFrame:
    """nearest records -> changes (without names)."""
    return possession_changes(dominant_player(possession_counts(possession_batches(nearest, mode))))
