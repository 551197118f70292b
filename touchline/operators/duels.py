"""Duels: moments when players of both teams are within reach of the ball."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.tracks import forward_fill, with_previous

BREAK_US = 1_000_000  # contested samples further apart than this belong to different duels
_BALL_ORDER = {"keys": ["match_id"], "order": ["ball_ts", "ball_seq"]}


def _closest(team: int) -> Column:
    return F.min(F.when(F.col("object_type") == team, F.struct("distance", "object_id")))["object_id"]


def contested_samples(near: DataFrame, players: DataFrame) -> DataFrame:
    """Ball samples with players of both teams near the ball, and the closest of each (ties: lowest id)."""
    return (near.join(players, ["match_id", "object_id"])
            .groupBy("match_id", "ball_ts", "ball_seq").agg(_closest(1).alias("home_id"), _closest(2).alias("away_id"))
            .where("home_id is not null and away_id is not null"))


def duel_outcomes(near: DataFrame, nearest: DataFrame, roster: DataFrame) -> DataFrame:
    """One row per duel: when it was, the two players at its end, and who held the ball next.

    ``near`` holds the objects in reach at each ball sample, ``nearest`` the holder. The winner is the first
    player of either team to hold the ball after the duel, and null if nobody does.
    """
    players = roster.where("object_type in (1, 2)").select("match_id", "object_id", "object_type")
    samples = with_previous(contested_samples(near, players), ["ball_ts"], **_BALL_ORDER)
    samples = with_previous(samples, ["ball_ts"], **_BALL_ORDER, descending=True, prefix="next")
    at, before, after = (F.unix_micros(c) for c in (F.col("ball_ts"), F.col("prev1.ball_ts"), F.col("next1.ball_ts")))
    starts = F.when(before.isNull() | (at - before > BREAK_US), F.col("ball_ts"))
    duels = (forward_fill(samples.withColumn("_start", starts), "_start", "start_ts", **_BALL_ORDER)
             .where(after.isNull() | (after - at > BREAK_US))
             .select("match_id", "ball_ts", "ball_seq", "start_ts", "home_id", "away_id", F.lit(1).alias("_duel")))
    holders = nearest.join(players, ["match_id", "object_id"]).select(
        "match_id", "ball_ts", "ball_seq", F.lit(0).alias("_duel"), F.struct("object_id", "object_type").alias("_holder"))
    followed = forward_fill(duels.unionByName(holders, allowMissingColumns=True), "_holder", "_next", **_BALL_ORDER,
                            tiebreak=["_duel"], descending=True)
    return followed.where("_duel = 1").select(
        "match_id", "start_ts", F.col("ball_ts").alias("end_ts"), "home_id", "away_id",
        F.col("_next.object_id").alias("winner_id"), F.col("_next.object_type").alias("won_by"))
