"""Pitch geometry, zone flags and zone entry/exit events.

Coordinates are metres from the centre spot. With hx = length / 2 and
hy = width / 2 the zones are:

    pitch              (-hx,        hx,          -hy,    hy)
    pitch_left         (-hx,        0,           -hy,    hy)
    pitch_right        (0,          hx,          -hy,    hy)
    penalty_box_left   (-hx,        -hx + 16.5,  -20.16, 20.16)
    penalty_box_right  (hx - 16.5,  hx,          -20.16, 20.16)
    goal_left          (-hx - 2,    -hx,         -3.66,  3.66)
    goal_right         (hx,         hx + 2,      -3.66,  3.66)

Flags use strict comparisons and ignore height; a null coordinate gives 0.
The left-half flag is only x < 0, so it holds off the pitch too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.geometry import in_box
from touchline.functions.keys import object_key
from touchline.operators.tracks import with_previous

BOX_DEPTH = 16.5       # penalty box depth from the goal line, metres
BOX_HALF_WIDTH = 20.16  # half the penalty box width, metres
GOAL_DEPTH = 2.0       # depth of the goal behind the line, metres
GOAL_HALF_WIDTH = 3.66  # half the goal width, metres

ZONE_NAMES = ["pitch", "pitch_left", "pitch_right", "penalty_box_left",
              "penalty_box_right", "goal_left", "goal_right"]

# (flag column, event type, value before the first sample), in reporting order.
FLAGS = [
    ("is_on_pitch", "ISONPITCH", 0),
    ("is_pitch_left", "ISPITCHLEFT", -1),
    ("is_penalty_box_left", "ISPENALTYBOXLEFT", 0),
    ("is_penalty_box_right", "ISPENALTYBOXRIGHT", 0),
    ("is_goal_left", "ISGOALLEFT", 0),
    ("is_goal_right", "ISGOALRIGHT", 0),
]
FLAG_COLUMNS = [f for f, _, _ in FLAGS]


def _rect(xmin, xmax, ymin, ymax) -> Column:
    return F.struct(xmin.cast("double").alias("xmin"), xmax.cast("double").alias("xmax"),
                    ymin.cast("double").alias("ymin"), ymax.cast("double").alias("ymax"))


def zone_rectangles(length: Column, width: Column) -> dict[str, Column]:
    hx, hy = length / F.lit(2.0), width / F.lit(2.0)
    zero = F.lit(0.0)
    bw, gw = F.lit(BOX_HALF_WIDTH), F.lit(GOAL_HALF_WIDTH)
    return {
        "pitch": _rect(-hx, hx, -hy, hy),
        "pitch_left": _rect(-hx, zero, -hy, hy),
        "pitch_right": _rect(zero, hx, -hy, hy),
        "penalty_box_left": _rect(-hx, -hx + F.lit(BOX_DEPTH), -bw, bw),
        "penalty_box_right": _rect(hx - F.lit(BOX_DEPTH), hx, -bw, bw),
        "goal_left": _rect(-hx - F.lit(GOAL_DEPTH), -hx, -gw, gw),
        "goal_right": _rect(hx, hx + F.lit(GOAL_DEPTH), -gw, gw),
    }


def pitch_zones(matches: DataFrame) -> DataFrame:
    """Seven named rectangles per match."""
    rects = zone_rectangles(F.col("pitch_length"), F.col("pitch_width"))
    return matches.select("match_id", *[rects[n].alias(n) for n in ZONE_NAMES])


def pitch_bounds(matches: DataFrame) -> DataFrame:
    """Four flat pitch bounds per match."""
    hx, hy = F.col("pitch_length") / F.lit(2.0), F.col("pitch_width") / F.lit(2.0)
    return matches.select("match_id", (-hx).alias("x_min"), hx.alias("x_max"),
                          (-hy).alias("y_min"), hy.alias("y_max"))


def distinct_pitch(matches: DataFrame) -> DataFrame:
    """Distinct pitch sizes in use and the number of matches on each."""
    return matches.groupBy("pitch_length", "pitch_width").agg(F.count(F.lit(1)).alias("matches"))


def flag_columns(x="x", y="y", length="pitch_length", width="pitch_width") -> dict[str, Column]:
    """The six 0/1 zone flags of a point on a pitch of the given size."""
    xc, yc = F.col(x), F.col(y)
    hx, hy = F.col(length) / F.lit(2.0), F.col(width) / F.lit(2.0)
    bw, gw = F.lit(BOX_HALF_WIDTH), F.lit(GOAL_HALF_WIDTH)
    return {
        "is_on_pitch": in_box(xc, yc, -hx, hx, -hy, hy),
        "is_pitch_left": F.when(xc < F.lit(0.0), F.lit(1)).otherwise(F.lit(0)),
        "is_penalty_box_left": in_box(xc, yc, -hx, F.lit(BOX_DEPTH) - hx, -bw, bw),
        "is_penalty_box_right": in_box(xc, yc, hx - F.lit(BOX_DEPTH), hx, -bw, bw),
        "is_goal_left": in_box(xc, yc, -hx - F.lit(GOAL_DEPTH), -hx, -gw, gw),
        "is_goal_right": in_box(xc, yc, hx, hx + F.lit(GOAL_DEPTH), -gw, gw),
    }


def add_zone_flags(df: DataFrame) -> DataFrame:
    """Add the six flags to rows carrying x, y, pitch_length and pitch_width."""
    return df.withColumns(flag_columns())


def attach_pitch(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Join each row with its match's pitch size."""
    return df.join(matches.select("match_id", "pitch_length", "pitch_width"), "match_id", "inner")


def zone_events(flags: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per flag change along each track, against the seeded initial values.

    Output: match_id, object_id, ts, seq, event_type, event_state, object_key.
    """
    keys = keys or ["match_id", "object_id"]
    d = with_previous(flags, FLAG_COLUMNS, keys=keys)
    changes = F.array(*[
        F.struct(F.lit(i).alias("_order"), F.lit(name).alias("event_type"),
                 F.col(col).alias("event_state"),
                 F.coalesce(F.col("prev1").getField(col), F.lit(init)).alias("_before"))
        for i, (col, name, init) in enumerate(FLAGS)])
    return (d.select("match_id", "object_id", "ts", "seq", F.inline(changes))
            .filter(F.col("event_state") != F.col("_before"))
            .withColumn("object_key", object_key())
            .drop("_before"))
