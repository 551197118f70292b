"""Shot detection: fast ball movement towards a goal that ends near it.

A shot is a run of consecutive fast ball steps (speed at least
``MIN_SHOT_SPEED``, plausible) heading towards one goal: each step's direction
projected to that goal line crosses it within ``AIM_MARGIN`` of the posts. The
run must end within ``END_DISTANCE`` of the goal centre. The shooter is the
ball's holder on the last nearest-player record at most ``SHOOTER_WINDOW``
seconds before the run starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.geometry import distance_2d
from touchline.functions.timefmt import elapsed_seconds
from touchline.operators.analytics import BALL_MAX_SPEED, plausible
from touchline.operators.kinematics import _step
from touchline.operators.tracks import CHUNK, forward_fill, time_chunk, with_previous
from touchline.operators.zones import GOAL_HALF_WIDTH

MIN_SHOT_SPEED = 12.0   # m/s
AIM_MARGIN = 2.0        # metres beyond each post still counted as on target
END_DISTANCE = 20.0     # metres from the goal centre where the run must end
SHOOTER_WINDOW = 2.0    # seconds


def _aim(goal_x, x, y, dx, dy):
    """y where the step's direction meets the goal line, if it moves towards it."""
    towards = (goal_x - x) * dx > 0
    return F.when(towards & (dx != 0), y + dy * (goal_x - x) / dx)


def shot_detection(balls: DataFrame, nearest: DataFrame) -> DataFrame:
    """Shots per match: start and end time, goal side, top speed, metres, shooter."""
    d = with_previous(balls, ["ts", "x", "y", "z"], depth=2).filter(F.col("prev1").isNotNull())
    now, before = _step(None, "prev1", False), _step("prev1", "prev2", False)
    hx = F.col("pitch_length") / F.lit(2.0)
    limit = F.lit(GOAL_HALF_WIDTH + AIM_MARGIN)

    def side(s, x, y):
        px = F.col("prev1").getField("x") if x is None else x
        py = F.col("prev1").getField("y") if y is None else y
        right = _aim(hx, px, py, s["dx"], s["dy"])
        left = _aim(-hx, px, py, s["dx"], s["dy"])
        fast = plausible(s["dt"], s["velocity"], BALL_MAX_SPEED) & (s["velocity"] >= F.lit(MIN_SHOT_SPEED))
        return (F.when(fast & (F.abs(right) <= limit), F.lit("right"))
                .when(fast & (F.abs(left) <= limit), F.lit("left")))

    cur_side = side(now, None, None)
    prev_side = F.when(F.col("prev2").isNotNull(),
                       side(before, F.col("prev2").getField("x"), F.col("prev2").getField("y")))
    steps = (d.select("match_id", "object_id", "ts", "seq", CHUNK, "x", "y", "pitch_length",
                      F.col("prev1").getField("ts").alias("prev_ts"),
                      now["distance"].alias("distance"), now["velocity"].alias("speed"),
                      cur_side.alias("goal"), prev_side.alias("_prev_goal"))
             .filter(F.col("goal").isNotNull()))
    start = F.when(F.col("_prev_goal").isNull() | (F.col("_prev_goal") != F.col("goal")),
                   F.struct(F.col("prev_ts").alias("t"), F.col("goal").alias("g")))
    runs = forward_fill(steps.withColumn("_start", start), "_start", "_run")
    shots = runs.groupBy("match_id", "object_id", F.col("_run").getField("t").alias("start_ts"),
                         F.col("goal")).agg(
        F.max("ts").alias("end_ts"), F.max("speed").alias("max_speed"), F.sum("distance").alias("metres"),
        F.max_by(F.struct("x", "y", "pitch_length"), "ts").alias("_end"))
    e = F.col("_end")
    goal_x = F.when(F.col("goal") == "right", e.getField("pitch_length") / 2).otherwise(
        -e.getField("pitch_length") / 2)
    shots = shots.filter(distance_2d(e.getField("x"), e.getField("y"), goal_x, F.lit(0.0))
                         <= F.lit(END_DISTANCE))
    holders = nearest.select("match_id", F.col("ball_ts").alias("ts"), F.col("ball_seq").alias("seq"),
                             F.col("object_id").alias("holder"))
    # A probe sorts after the records of its own time, so a one-touch shot finds its holder.
    probes = shots.select("match_id", F.col("start_ts").alias("ts"), F.lit(2**63 - 1).cast("bigint").alias("seq"),
                          F.lit(None).cast("int").alias("holder"), F.col("start_ts").alias("_probe"))
    u = (holders.withColumn("_probe", F.lit(None).cast("timestamp")).unionByName(probes)
         .withColumn("_h", F.when(F.col("holder").isNotNull(), F.struct("holder", "ts")))
         .withColumn(CHUNK, time_chunk("ts")))
    filled = forward_fill(u, "_h", "_last", keys=["match_id"], order=["ts", "seq"])
    shooter = (filled.filter(F.col("_probe").isNotNull())
               .select("match_id", F.col("_probe").alias("start_ts"),
                       F.when(elapsed_seconds("_probe", F.col("_last").getField("ts"))
                              <= F.lit(SHOOTER_WINDOW), F.col("_last").getField("holder")).alias("shooter_id"))
               .dropDuplicates(["match_id", "start_ts"]))
    return (shots.join(shooter, ["match_id", "start_ts"], "left")
            .select("match_id", F.col("object_id").alias("ball_id"), "start_ts", "end_ts", "goal",
                    "max_speed", "metres", "shooter_id"))
