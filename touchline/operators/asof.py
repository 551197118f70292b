"""Backward as-of lookups between the ball and the other tracked objects.

For each ball sample b and each other object o of the match, o's latest sample
with (ts, seq) <= b's. An inequality join on the match alone would be
quadratic per match; instead each ball sample becomes one probe row per object
of its match, probes and real samples are unioned, and each object's latest
sample is forward-filled along (ts, seq) within time chunks (see ``tracks``).
Work is linear in samples + probes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.geometry import distance_2d, distance_3d
from touchline.operators.tracks import CHUNK, forward_fill, time_chunk

PAIR_COLUMNS = ["match_id", "ball_seq", "ball_ts", "bx", "by", "bz",
                "object_id", "ts", "seq", "x", "y", "z"]
NEAREST_COLUMNS = ["match_id", "object_id", "ts", "seq", "x", "y", "z",
                   "ball_ts", "ball_seq", "distance"]


def ball_samples(positions: DataFrame, roster: DataFrame) -> DataFrame:
    """Positions of objects the roster calls a ball (object_type 0)."""
    balls = roster.filter(F.col("object_type") == 0).select("match_id", "object_id")
    return positions.join(balls, ["match_id", "object_id"], "left_semi")


def objects_of_type(positions: DataFrame, roster: DataFrame, types: list[int]) -> DataFrame:
    """Positions of objects whose current roster type is one of ``types``."""
    keep = roster.filter(F.col("object_type").isin(*types)).select("match_id", "object_id")
    return positions.join(keep, ["match_id", "object_id"], "left_semi")


def ball_player_asof(positions: DataFrame, balls: DataFrame) -> DataFrame:
    """Every ball sample with every other object's latest sample at or before it."""
    columns = ["match_id", "object_id", "ts", "seq", "x", "y", "z"]
    # Samples without a match or object answer no probe; without them, both branches of the fill share one shuffle.
    positions = positions.filter(F.col("match_id").isNotNull() & F.col("object_id").isNotNull())
    objects = positions.select("match_id", "object_id").distinct()
    probes = (balls.select(*columns).withColumnRenamed("object_id", "_ball_id").join(objects, "match_id", "inner")
              .filter(F.col("object_id") != F.col("_ball_id"))
              .select(*columns, F.lit(1).alias("_kind")))
    # Samples and probes move as the same few columns, once; what the fill needs is made from them afterwards.
    union = (positions.select(*columns, F.lit(0).alias("_kind")).unionByName(probes)
             .withColumn(CHUNK, time_chunk("ts")).repartition("match_id", "object_id", CHUNK)
             .withColumn("_sample", F.when(F.col("_kind") == 0, F.struct("ts", "seq", "x", "y", "z"))))
    filled = forward_fill(union, "_sample", "_latest", tiebreak=["_kind"])
    latest = F.col("_latest")
    return (filled.filter((F.col("_kind") == 1) & latest.isNotNull())
            .select("match_id", F.col("seq").alias("ball_seq"), F.col("ts").alias("ball_ts"), F.col("x").alias("bx"),
                    F.col("y").alias("by"), F.col("z").alias("bz"), "object_id",
                    latest.getField("ts").alias("ts"), latest.getField("seq").alias("seq"),
                    latest.getField("x").alias("x"), latest.getField("y").alias("y"),
                    latest.getField("z").alias("z")))


def players_near_ball(pairs: DataFrame, radius: float = 3.0,
                      tolerance_seconds: float | None = None) -> DataFrame:
    """As-of pairs within ``radius`` (3-D, strict) and, if set, at most
    ``tolerance_seconds`` older than the ball sample; adds ``distance``."""
    d = pairs.withColumn("distance", distance_3d("bx", "by", "bz", "x", "y", "z"))
    keep = F.col("distance") < F.lit(float(radius))
    if tolerance_seconds is not None:
        age = F.unix_micros("ball_ts") - F.unix_micros("ts")
        keep = keep & (age <= F.lit(int(round(tolerance_seconds * 1_000_000))))
    return d.filter(keep)


def nearest_player(near: DataFrame) -> DataFrame:
    """Arg-min of distance per ball sample; equal distances go to the lowest id."""
    row = F.struct(*[F.col(c) for c in ["object_id", "ts", "seq", "x", "y", "z", "ball_ts", "distance"]])
    best = F.min_by(row, F.struct("distance", "object_id"))
    return (near.groupBy("match_id", "ball_seq").agg(best.alias("_b"))
            .select("match_id", *[F.col("_b").getField(c).alias(c)
                                  for c in ["object_id", "ts", "seq", "x", "y", "z", "ball_ts"]],
                    "ball_seq", F.col("_b").getField("distance").alias("distance")))


def positions_at_ball_samples(pairs: DataFrame, roster: DataFrame,
                              types: tuple[int, ...] = (1, 2)) -> DataFrame:
    """Per ball sample, the latest positions of rostered players as one array.

    The array holds at most one entry per tracked object of the match, a small
    bound independent of how long the match runs.
    """
    typed = pairs.join(roster.filter(F.col("object_type").isin(*types))
                       .select("match_id", "object_id", "object_type"),
                       ["match_id", "object_id"], "inner")
    return (typed.groupBy("match_id", "ball_seq")
            .agg(F.collect_list(F.struct("object_id", "object_type", "x", "y")).alias("players")))


def nearest_opponent(pairs: DataFrame, roster: DataFrame) -> DataFrame:
    """For every player at every ball sample, the nearest player of the other
    team in x-y distance (ties to the lowest id)."""
    snap = positions_at_ball_samples(pairs, roster)
    me = F.col("me")

    def candidates(p):
        return F.filter(p, lambda o: o.getField("object_type") != me.getField("object_type"))

    scored = F.transform(candidates(F.col("players")), lambda o: F.struct(
        distance_2d(me.getField("x"), me.getField("y"), o.getField("x"), o.getField("y")).alias("distance"),
        o.getField("object_id").alias("opponent_id")))
    best = F.array_min(scored)
    return (snap.select("match_id", "ball_seq", "players", F.explode("players").alias("me"))
            .select("ball_seq", "match_id", me.getField("object_id").alias("object_id"),
                    best.alias("_best"))
            .filter(F.col("_best").isNotNull())
            .select("ball_seq", "match_id", "object_id",
                    F.col("_best").getField("opponent_id").alias("opponent_id"),
                    F.col("_best").getField("distance").alias("distance")))


def pressure_on_holder(nearest: DataFrame, positions: DataFrame, roster: DataFrame,
                       radius: float = 5.0) -> DataFrame:
    """Opponents within ``radius`` (x-y, strict) of the ball holder per ball sample.

    Only opponents are looked up, and only at ball samples with a holder; the lookup takes the holder's place for the ball's.
    """
    holders = nearest.select("match_id", "object_id", F.col("ball_ts").alias("ts"), F.col("ball_seq").alias("seq"), "x", "y", "z")
    teams = {t: objects_of_type(holders, roster, [t]) for t in (1, 2)}
    pairs = (ball_player_asof(objects_of_type(positions, roster, [2]), teams[1])
             .unionByName(ball_player_asof(objects_of_type(positions, roster, [1]), teams[2])))
    distance = distance_2d(F.col("bx"), F.col("by"), F.col("x"), F.col("y"))
    seen = (pairs.select("match_id", "ball_seq", distance.alias("_d")).groupBy("match_id", "ball_seq")
            .agg(F.count_if(F.col("_d") < F.lit(float(radius))).alias("opponents"), F.min("_d").alias("nearest")))
    return (teams[1].unionByName(teams[2]).select("match_id", F.col("seq").alias("ball_seq"), "object_id")
            .join(seen, ["match_id", "ball_seq"], "left")
            .select("ball_seq", "match_id", "object_id", F.coalesce("opponents", F.lit(0).cast("bigint")).alias("opponents"), "nearest"))


__all__ = ["PAIR_COLUMNS", "NEAREST_COLUMNS", "ball_samples", "objects_of_type",
           "ball_player_asof", "players_near_ball", "nearest_player",
           "positions_at_ball_samples", "nearest_opponent", "pressure_on_holder"]
