"""Per-sample displacement, speed and acceleration along each track.

A track is one (match, object) in (ts, seq) order. ``distance`` is the 3-D
length of one step, the direction is the raw difference, ``velocity`` is
distance / dt and ``acceleration`` (velocity - previous velocity) / dt with the
same dt. Nothing is smoothed. A zero or negative dt gives a null speed, and a
null acceleration wherever it depends on one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.geometry import distance_3d
from touchline.functions.timefmt import elapsed_seconds
from touchline.operators.tracks import with_previous

KINEMATICS_COLUMNS = ["match_id", "object_id", "ts", "seq", "dx", "dy", "dz",
                      "distance", "velocity", "acceleration"]


def _step(cur: str | None, prev: str, subsecond_only: bool) -> dict[str, Column]:
    def f(name):
        return F.col(name) if cur is None else F.col(cur).getField(name)
    p = F.col(prev)
    dx, dy, dz = f("x") - p.getField("x"), f("y") - p.getField("y"), f("z") - p.getField("z")
    dt = elapsed_seconds(f("ts"), p.getField("ts"), subsecond_only)
    dist = distance_3d(f("x"), f("y"), f("z"), p.getField("x"), p.getField("y"), p.getField("z"))
    ok = (dt > F.lit(0.0)) if not subsecond_only else (dt != F.lit(0.0))
    return {"dx": dx, "dy": dy, "dz": dz, "dt": dt, "distance": dist,
            "velocity": F.when(ok, dist / dt)}


def displacement(positions: DataFrame) -> DataFrame:
    """dx, dy, dz and distance from the previous sample (nulls on the first)."""
    d = with_previous(positions, ["ts", "x", "y", "z"])
    s = _step(None, "prev1", False)
    return d.select("match_id", "object_id", "ts", "seq", s["dx"].alias("dx"),
                    s["dy"].alias("dy"), s["dz"].alias("dz"), s["distance"].alias("distance"))


def velocity(positions: DataFrame) -> DataFrame:
    """dt in seconds and speed from the previous sample (null when dt <= 0)."""
    d = with_previous(positions, ["ts", "x", "y", "z"])
    s = _step(None, "prev1", False)
    return d.select("match_id", "object_id", "ts", "seq", s["dt"].alias("dt"),
                    s["velocity"].alias("velocity"))


def steps(positions: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Every step of every track: the sample, its distance, dt and speed.

    Rows are the samples after the first of each track; ``prev_ts`` is the
    previous sample's time.
    """
    extra = extra or []
    d = with_previous(positions, ["ts", "x", "y", "z"]).filter(F.col("prev1").isNotNull())
    s = _step(None, "prev1", False)
    return d.select("match_id", "object_id", "ts", "seq", *extra,
                    F.col("prev1").getField("ts").alias("prev_ts"),
                    s["distance"].alias("distance"), s["dt"].alias("dt"),
                    F.when(s["dt"] > F.lit(0.0), s["distance"] / s["dt"]).alias("speed"))


def kinematics(positions: DataFrame, subsecond_only: bool = False) -> DataFrame:
    """Full kinematics record per sample from the third sample of a track on.

    With ``subsecond_only`` the time step keeps only the sub-second part of the
    elapsed time, matching legacy live kinematics records.
    """
    d = with_previous(positions, ["ts", "x", "y", "z"], depth=2).filter(F.col("prev2").isNotNull())
    now = _step(None, "prev1", subsecond_only)
    before = _step("prev1", "prev2", subsecond_only)
    v, pv, dt = now["velocity"], before["velocity"], now["dt"]
    ok = (dt > F.lit(0.0)) if not subsecond_only else (dt != F.lit(0.0))
    acc = F.when(ok & v.isNotNull() & pv.isNotNull(), (v - pv) / dt)
    return d.select("match_id", "object_id", "ts", "seq", now["dx"].alias("dx"),
                    now["dy"].alias("dy"), now["dz"].alias("dz"),
                    now["distance"].alias("distance"), v.alias("velocity"),
                    acc.alias("acceleration"))
