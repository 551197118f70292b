"""Geometry, lookup and selection queries over current metadata and positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import asof, zones
from touchline.operators.selection import filter_match, filter_objects
from touchline.operators.tracks import running_count
from touchline.plans.inputs import Archive
from touchline.schemas import POSITION_COLUMNS

FLAG_OUTPUT = ["match_id", "object_id", "ts", "seq", "x", "y"]


def pitch_zones(spark: SparkSession, root: str) -> DataFrame:
    """Seven named rectangles per current match."""
    return zones.pitch_zones(Archive(spark, root).matches)


def pitch_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Four flat pitch bounds per current match."""
    return zones.pitch_bounds(Archive(spark, root).matches)


def distinct_pitch(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pitch sizes with the number of matches on each."""
    return zones.distinct_pitch(Archive(spark, root).matches)


def enrich_with_roster(spark: SparkSession, root: str) -> DataFrame:
    """Positions with the current roster's name, alias and type; unknown sensors dropped."""
    a = Archive(spark, root)
    return a.scan_positions.select(*POSITION_COLUMNS).join(a.roster, ["match_id", "object_id"], "inner").select(
        *POSITION_COLUMNS, "name", "alias", "object_type")


def latest_position(spark: SparkSession, root: str) -> DataFrame:
    """Each track's sample with the largest (ts, seq)."""
    p = Archive(spark, root).scan_positions
    last = F.max_by(F.struct("ts", "seq", "x", "y", "z"), F.struct("ts", "seq"))
    return (p.groupBy("match_id", "object_id").agg(last.alias("_l"))
            .select("match_id", "object_id", *[F.col("_l").getField(c).alias(c) for c in ["ts", "seq", "x", "y", "z"]]))


def head_per_object(spark: SparkSession, root: str, n: int = 2000) -> DataFrame:
    """The first n samples of every track with their rank."""
    ranked = running_count(Archive(spark, root).positions, out="rank")
    return ranked.filter(F.col("rank") <= n).select(*POSITION_COLUMNS, F.col("rank").cast("int").alias("rank"))


def preview_limit(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The n positions with the smallest (ts, seq): a top-k, merged from per-partition tops."""
    return Archive(spark, root).scan_positions.select(*POSITION_COLUMNS).orderBy("ts", "seq").limit(n)


def ball_semi_join(spark: SparkSession, root: str) -> DataFrame:
    """Position columns of objects the current roster calls a ball."""
    a = Archive(spark, root)
    return asof.ball_samples(a.scan_positions, a.roster).select(*POSITION_COLUMNS)


def match_positions(spark: SparkSession, root: str, match_ids=(19990001,)) -> DataFrame:
    """Positions of the chosen matches; the filter reaches the parquet scan."""
    return filter_match(Archive(spark, root).scan_positions, match_ids).select(*POSITION_COLUMNS)


def object_samples(spark: SparkSession, root: str, ids=(200,), types=()) -> DataFrame:
    """Positions of chosen sensor ids or current-roster object types."""
    a = Archive(spark, root)
    return filter_objects(a.scan_positions.select(*POSITION_COLUMNS), a.roster, ids, types).select(*POSITION_COLUMNS)


def ball_zone_flags(spark: SparkSession, root: str) -> DataFrame:
    """Six zone flags for every ball sample with the ball's roster name."""
    a = Archive(spark, root)
    names = a.roster.filter(F.col("object_type") == 0).select("match_id", "object_id", "name")
    flagged = zones.add_zone_flags(a.scan_positions.join(names, ["match_id", "object_id"], "inner"))
    return flagged.select(*FLAG_OUTPUT, "name", *zones.FLAG_COLUMNS)


def object_zone_flags(spark: SparkSession, root: str) -> DataFrame:
    """The six zone flags for every tracked object."""
    return zones.add_zone_flags(Archive(spark, root).scan_positions).select(*FLAG_OUTPUT, *zones.FLAG_COLUMNS)


def player_zone_events(spark: SparkSession, root: str) -> DataFrame:
    """Zone entry and exit events of every rostered player."""
    a = Archive(spark, root)
    players = a.tracks(1, 2)
    return zones.zone_events(zones.add_zone_flags(players)).select(
        "match_id", "object_id", "ts", "seq", "event_type", "event_state")


def ball_player_asof(spark: SparkSession, root: str) -> DataFrame:
    """Every ball sample with every other object's latest sample at or before it."""
    return Archive(spark, root).pairs.select(*asof.PAIR_COLUMNS)


def players_near_ball(spark: SparkSession, root: str, radius: float = 3.0,
                      tolerance_seconds: float | None = None) -> DataFrame:
    """Objects within ``radius`` of the ball at each ball sample, with distance."""
    return Archive(spark, root).near(radius, tolerance_seconds).select(
        "match_id", "ball_seq", "ball_ts", "object_id", "ts", "seq", "distance")


def nearest_player_fresh(spark: SparkSession, root: str, tolerance_seconds: float = 1.0) -> DataFrame:
    """Nearest object to the ball ignoring candidate samples older than the tolerance."""
    a = Archive(spark, root)
    return asof.nearest_player(a.near(3.0, tolerance_seconds)).select(*asof.NEAREST_COLUMNS)


def nearest_opponent(spark: SparkSession, root: str) -> DataFrame:
    """Distance from every player to the nearest opponent at every ball sample."""
    a = Archive(spark, root)
    return asof.nearest_opponent(a.pairs, a.roster)


def pressure_on_holder(spark: SparkSession, root: str) -> DataFrame:
    """Opponents within 5 m of the ball holder at each ball sample."""
    a = Archive(spark, root)
    return asof.pressure_on_holder(a.nearest, a.saved_positions, a.roster)
