"""Match analytics built on steps, flags, zone events and possession changes.

A *step* goes from one sample of a track to the next. A step is *plausible*
if 0 < dt <= 1 s and its speed does not exceed a ceiling (12 m/s for players,
45 m/s for the ball); implausible steps (sensor glitches, gaps) are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.functions.timefmt import elapsed_seconds
from touchline.operators.kinematics import _step
from touchline.operators.tracks import CHUNK, forward_fill, running_count, time_chunk, with_previous
from touchline.operators.zones import FLAG_COLUMNS

PLAYER_MAX_SPEED = 12.0  # m/s; faster steps are sensor errors
BALL_MAX_SPEED = 45.0    # m/s
HALF_TIME_OFFSET_MS = 3_600_000  # the second half starts at this offset

# Speed bands in m/s: (name, lower bound inclusive, upper bound exclusive);
# the top band also includes the ceiling itself.
SPEED_BANDS = [("walk", 0.0, 2.0), ("jog", 2.0, 4.0), ("run", 4.0, 5.5),
               ("high", 5.5, 7.0), ("sprint", 7.0, 12.0)]
SPRINT_MIN_SPEED = 7.0
SPRINT_MIN_SECONDS = 1.0


def plausible(dt, speed, ceiling: float):
    return (dt > F.lit(0.0)) & (dt <= F.lit(1.0)) & (speed <= F.lit(ceiling))


def track_steps(positions: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """All positions with their incoming step: distance, dt and speed (null on the first)."""
    d = with_previous(positions, ["ts", "x", "y", "z"])
    s = _step(None, "prev1", False)
    return d.select("match_id", "object_id", "ts", "seq", *(extra or []),
                    F.col("prev1").getField("ts").alias("prev_ts"),
                    s["distance"].alias("distance"), s["dt"].alias("dt"),
                    s["velocity"].alias("speed"))


def distance_covered(positions: DataFrame, ceiling: float = PLAYER_MAX_SPEED) -> DataFrame:
    """Metres covered per (match, object, half) over plausible steps."""
    s = track_steps(positions, ["offset_ms"])
    counted = plausible(F.col("dt"), F.col("speed"), ceiling) & F.col("prev_ts").isNotNull()
    half = F.when(F.col("offset_ms") < F.lit(HALF_TIME_OFFSET_MS), F.lit(1)).otherwise(F.lit(2))
    return (s.withColumn("half", half).withColumn("_c", F.coalesce(counted, F.lit(False)))
            .groupBy("match_id", "object_id", "half")
            .agg(F.coalesce(F.sum(F.when(F.col("_c"), F.col("distance"))), F.lit(0.0)).alias("metres"),
                 F.count(F.when(F.col("_c"), F.lit(1))).alias("steps")))


def top_speed(positions: DataFrame, ceiling: float = PLAYER_MAX_SPEED) -> DataFrame:
    """Highest plausible step speed per (match, object) and the time of that step."""
    s = track_steps(positions).filter(plausible(F.col("dt"), F.col("speed"), ceiling))
    best = F.min_by(F.struct("speed", "ts"), F.struct((-F.col("speed")).alias("k"), "ts", "seq"))
    return (s.groupBy("match_id", "object_id").agg(best.alias("_b"))
            .select("match_id", "object_id", F.col("_b").getField("speed").alias("max_speed"),
                    F.col("_b").getField("ts").alias("ts")))


def speed_zone_time(positions: DataFrame) -> DataFrame:
    """Seconds per (match, object, speed band) over plausible steps."""
    s = track_steps(positions).filter(plausible(F.col("dt"), F.col("speed"), PLAYER_MAX_SPEED))
    band = None
    for name, lo, hi in SPEED_BANDS:
        upper = (F.col("speed") <= F.lit(hi)) if name == SPEED_BANDS[-1][0] else (F.col("speed") < F.lit(hi))
        cond = (F.col("speed") >= F.lit(lo)) & upper
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    return (s.withColumn("band", band).filter(F.col("band").isNotNull())
            .groupBy("match_id", "object_id", "band").agg(F.sum("dt").alias("seconds"))
            .filter(F.col("seconds") > 0))


def sprints(positions: DataFrame) -> DataFrame:
    """Maximal runs of consecutive fast steps lasting at least one second."""
    d = with_previous(positions, ["ts", "x", "y", "z"], depth=2).filter(F.col("prev1").isNotNull())
    now, before = _step(None, "prev1", False), _step("prev1", "prev2", False)

    def fast(s):
        return plausible(s["dt"], s["velocity"], PLAYER_MAX_SPEED) & (s["velocity"] >= F.lit(SPRINT_MIN_SPEED))

    is_fast = F.coalesce(fast(now), F.lit(False))
    was_fast = F.coalesce(F.col("prev2").isNotNull() & fast(before), F.lit(False))
    steps = (d.select("match_id", "object_id", "ts", "seq", CHUNK,
                      F.col("prev1").getField("ts").alias("prev_ts"),
                      now["distance"].alias("distance"), now["velocity"].alias("speed"),
                      is_fast.alias("_fast"), was_fast.alias("_was_fast"))
             .filter(F.col("_fast")))
    marker = F.when(~F.col("_was_fast"), F.col("prev_ts"))
    runs = forward_fill(steps.withColumn("_start", marker), "_start", "start_ts")
    out = runs.groupBy("match_id", "object_id", "start_ts").agg(
        F.max("ts").alias("end_ts"), F.sum("distance").alias("metres"), F.max("speed").alias("max_speed"))
    return out.filter(elapsed_seconds("end_ts", "start_ts") >= F.lit(SPRINT_MIN_SECONDS)).select(
        "match_id", "object_id", "start_ts", "end_ts", "metres", "max_speed")


def speed_quantiles(positions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of plausible step speed per track."""
    s = track_steps(positions).filter(plausible(F.col("dt"), F.col("speed"), PLAYER_MAX_SPEED))
    q = F.percentile_approx("speed", [0.5, 0.95], accuracy)
    return (s.groupBy("match_id", "object_id").agg(F.count(F.lit(1)).alias("steps"), q.alias("_q"))
            .select("match_id", "object_id", "steps", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def ball_top_speed(balls: DataFrame) -> DataFrame:
    """The ball's fastest plausible step per match."""
    t = top_speed(balls, BALL_MAX_SPEED)
    best = F.min_by(F.struct("max_speed", "ts"), F.struct((-F.col("max_speed")).alias("k"), "ts"))
    return (t.groupBy("match_id").agg(best.alias("_b"))
            .select("match_id", F.col("_b").getField("max_speed").alias("max_speed"),
                    F.col("_b").getField("ts").alias("ts")))


def distance_leaders(covered: DataFrame, n: int = 3) -> DataFrame:
    """The n players with the most metres per match (ties to the lower id)."""
    per_player = covered.groupBy("match_id", "object_id").agg(F.sum("metres").alias("metres"))
    w = Window.partitionBy("match_id").orderBy(F.col("metres").desc(), F.col("object_id").asc())
    return (per_player.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("match_id", "rank", "object_id", "metres"))


def ball_zone_time(ball_flags: DataFrame, max_interval: float = 1.0) -> DataFrame:
    """Seconds the ball spends in each zone per match; each sample holds until the next."""
    d = with_previous(ball_flags, ["ts"], descending=True, prefix="next")
    interval = elapsed_seconds(F.col("next1").getField("ts"), F.col("ts"))
    held = F.when(interval <= F.lit(max_interval), interval).otherwise(F.lit(0.0))
    d = d.withColumn("_held", F.coalesce(held, F.lit(0.0)))
    per_zone = F.array(*[F.struct(F.lit(c).alias("zone"),
                                  F.when(F.col(c) == 1, F.col("_held")).otherwise(F.lit(0.0)).alias("s"))
                         for c in FLAG_COLUMNS])
    return (d.select("match_id", F.inline(per_zone)).groupBy("match_id", "zone")
            .agg(F.sum("s").alias("seconds")))


def out_of_play_intervals(zone_events: DataFrame) -> DataFrame:
    """From each ISONPITCH exit (state 0) to the next entry (state 1) per match."""
    ev = (zone_events.filter(F.col("event_type") == "ISONPITCH")
          .select("match_id", "ts", "seq", "event_state")
          .withColumn(CHUNK, time_chunk("ts")))
    entry = F.when(F.col("event_state") == 1, F.col("ts"))
    filled = forward_fill(ev.withColumn("_entry", entry), "_entry", "_next_entry",
                          keys=["match_id"], descending=True)
    exits = filled.filter(F.col("event_state") == 0)
    # The fill includes the row itself, which is an exit, so it never picks its own ts.
    return exits.select("match_id", F.col("ts").alias("start_ts"), F.col("_next_entry").alias("end_ts"),
                        elapsed_seconds("_next_entry", "ts").alias("seconds"))


def zone_event_counts(zone_events: DataFrame) -> DataFrame:
    """Entries (state 1) and exits (state 0) per match and event type."""
    return zone_events.groupBy("match_id", "event_type").agg(
        F.count(F.when(F.col("event_state") == 1, F.lit(1))).alias("entries"),
        F.count(F.when(F.col("event_state") == 0, F.lit(1))).alias("exits"))


def match_periods(balls: DataFrame, gap_seconds: float = 60.0) -> DataFrame:
    """Playing periods from breaks of more than ``gap_seconds`` in the ball's samples."""
    b = balls.select("match_id", "ts", "seq").withColumn(CHUNK, time_chunk("ts"))
    d = with_previous(b, ["ts"], keys=["match_id"])
    gap = elapsed_seconds(F.col("ts"), F.col("prev1").getField("ts"))
    starts = F.col("prev1").isNull() | (gap > F.lit(gap_seconds))
    numbered = running_count(d.withColumn("_start", starts).drop("prev1"), F.col("_start"),
                             out="period", keys=["match_id"])
    return (numbered.groupBy("match_id", "period").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("ball_samples"))
        .select("match_id", F.col("period").cast("int").alias("period"), "start_ts", "end_ts", "ball_samples"))


def possession_spells(changes: DataFrame, balls: DataFrame) -> DataFrame:
    """Spell k runs from change k to change k+1; the last ends at the match's last ball sample."""
    c = changes.select("match_id", "object_id", "ts", "batch_id").withColumn(CHUNK, time_chunk("ts"))
    d = with_previous(c, ["ts"], keys=["match_id"], order=["ts", "batch_id"], descending=True, prefix="next")
    last_ball = balls.groupBy("match_id").agg(F.max("ts").alias("_last_ball"))
    end = F.coalesce(F.col("next1").getField("ts"), F.col("_last_ball"))
    return (d.join(last_ball, "match_id", "left")
            .select("match_id", "object_id", F.col("ts").alias("start_ts"), end.alias("end_ts"))
            .withColumn("seconds", elapsed_seconds("end_ts", "start_ts")))


def possession_share(winners: DataFrame, roster: DataFrame) -> DataFrame:
    """Share of won batches per team (object type 1 or 2; others count as null)."""
    r = roster.select("match_id", "object_id", "object_type")
    d = winners.join(r, ["match_id", "object_id"], "left").withColumn(
        "team", F.when(F.col("object_type").isin(1, 2), F.col("object_type")))
    per_team = d.groupBy("match_id", "team").agg(F.count(F.lit(1)).alias("batches"))
    totals = per_team.groupBy("match_id").agg(F.sum("batches").alias("_all"))
    return (per_team.join(totals, "match_id")
            .select("match_id", F.col("team").cast("int").alias("team"), "batches",
                    (F.col("batches") / F.col("_all")).alias("share")))


def heatmap_counts(positions: DataFrame, cell: float = 5.0) -> DataFrame:
    """Samples per (match, object, cell) of a ``cell`` x ``cell`` metre grid."""
    return (positions.select("match_id", "object_id",
                             F.floor(F.col("x") / F.lit(cell)).cast("int").alias("cell_x"),
                             F.floor(F.col("y") / F.lit(cell)).cast("int").alias("cell_y"))
            .groupBy("match_id", "object_id", "cell_x", "cell_y").agg(F.count(F.lit(1)).alias("samples")))


def team_shape(players: DataFrame) -> DataFrame:
    """Per (match, team, second): players used, centroid and RMS spread in x-y.

    ``players`` carries object_type as the team; each player's last sample in
    the second is used.
    """
    second = F.date_trunc("second", F.col("ts"))
    last = (players.withColumn("second_start", second)
            .groupBy("match_id", "object_type", "object_id", "second_start")
            .agg(F.max_by(F.struct("x", "y"), F.struct("ts", "seq")).alias("_p")))
    x, y = F.col("_p").getField("x"), F.col("_p").getField("y")
    agg = last.groupBy("match_id", "object_type", "second_start").agg(
        F.count(F.lit(1)).alias("players"), F.avg(x).alias("cx"), F.avg(y).alias("cy"),
        F.sqrt(F.var_pop(x) + F.var_pop(y)).alias("spread"))
    return agg.select("match_id", F.col("object_type").alias("team"), "second_start", "players",
                      "cx", "cy", "spread")


def pass_network(changes: DataFrame, roster: DataFrame) -> DataFrame:
    """Possession passing between teammates: consecutive changes, in batch order, within one team."""
    r = roster.select("match_id", "object_id", "object_type")
    c = (changes.select("match_id", "object_id", "batch_start", "batch_id")
         .join(r, ["match_id", "object_id"], "left").withColumn(CHUNK, time_chunk("batch_start", 3600)))
    d = with_previous(c, ["object_id", "object_type"], keys=["match_id"], order=["batch_start", "batch_id"])
    prev = F.col("prev1")
    is_pass = (prev.getField("object_type") == F.col("object_type")) & F.col("object_type").isin(1, 2)
    return (d.filter(F.coalesce(is_pass, F.lit(False)))
            .groupBy("match_id", prev.getField("object_id").alias("from_id"), F.col("object_id").alias("to_id"))
            .agg(F.count(F.lit(1)).alias("passes")))


def match_summary(positions: DataFrame, zone_events: DataFrame, possession: DataFrame) -> DataFrame:
    """One overview row per match with positions."""
    base = positions.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("samples"), F.count_distinct("object_id").alias("objects"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    z = zone_events.groupBy("match_id").agg(F.count(F.lit(1)).alias("zone_events"))
    p = possession.groupBy("match_id").agg(F.count(F.lit(1)).alias("possession_changes"))
    return (base.join(z, "match_id", "left").join(p, "match_id", "left")
            .select("match_id", "samples", "objects", "first_ts", "last_ts",
                    F.coalesce("zone_events", F.lit(0)).cast("bigint").alias("zone_events"),
                    F.coalesce("possession_changes", F.lit(0)).cast("bigint").alias("possession_changes")))
