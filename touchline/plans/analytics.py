"""Match analytics queries: running, speed, possession, zones, shape, shots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import analytics as an
from touchline.operators.graph import player_influence_rank as rank_players
from touchline.operators.possession import dominant_player, possession_batches, possession_counts
from touchline.operators.resample import track_resample as resample
from touchline.operators.shape import formation_clusters as cluster_formations
from touchline.operators.shots import shot_detection as detect_shots
from touchline.operators.zones import add_zone_flags
from touchline.plans.events import archive_possession_changes, archive_zone_events, possession_events
from touchline.plans.inputs import Archive


def _players(a: Archive) -> DataFrame:
    return a.tracks(1, 2)


def _winners(a: Archive) -> DataFrame:
    return dominant_player(possession_counts(possession_batches(a.nearest)))


def distance_covered(spark: SparkSession, root: str) -> DataFrame:
    """Metres each object covers per match and half over plausible steps."""
    return an.distance_covered(Archive(spark, root).positions)


def top_speed(spark: SparkSession, root: str) -> DataFrame:
    """Each player's highest plausible speed per match and when it happened."""
    return an.top_speed(_players(Archive(spark, root)))


def speed_zone_time(spark: SparkSession, root: str) -> DataFrame:
    """Seconds each player spends in each speed band per match."""
    return an.speed_zone_time(_players(Archive(spark, root)))


def sprints(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive fast steps lasting at least one second."""
    return an.sprints(_players(Archive(spark, root)))


def speed_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of each player's plausible speed."""
    return an.speed_quantiles(_players(Archive(spark, root)))


def ball_top_speed(spark: SparkSession, root: str) -> DataFrame:
    """The ball's fastest plausible step per match."""
    return an.ball_top_speed(Archive(spark, root).balls)


def distance_leaders(spark: SparkSession, root: str) -> DataFrame:
    """The three players covering the most distance in each match."""
    a = Archive(spark, root)
    return an.distance_leaders(an.distance_covered(_players(a)))


def ball_zone_time(spark: SparkSession, root: str) -> DataFrame:
    """Seconds the ball spends in each zone per match."""
    return an.ball_zone_time(add_zone_flags(Archive(spark, root).balls))


def ball_out_of_play_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Intervals from the ball leaving the pitch to re-entering it."""
    return an.out_of_play_intervals(archive_zone_events(Archive(spark, root)))


def zone_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Entries and exits per match and zone event type."""
    return an.zone_event_counts(archive_zone_events(Archive(spark, root)))


def match_periods(spark: SparkSession, root: str) -> DataFrame:
    """Playing periods from breaks of more than 60 s in the ball's samples."""
    return an.match_periods(Archive(spark, root).balls)


def possession_spells(spark: SparkSession, root: str) -> DataFrame:
    """Periods of continuous possession per match."""
    a = Archive(spark, root)
    return an.possession_spells(archive_possession_changes(a), a.balls)


def possession_share(spark: SparkSession, root: str) -> DataFrame:
    """Each team's share of won possession batches per match."""
    a = Archive(spark, root)
    return an.possession_share(_winners(a), a.roster)


def heatmap_counts(spark: SparkSession, root: str) -> DataFrame:
    """Samples per 5 x 5 m cell per object and match."""
    return an.heatmap_counts(Archive(spark, root).scan_positions)


def team_shape(spark: SparkSession, root: str) -> DataFrame:
    """Per match, team and second: centroid and spread of the team's players."""
    a = Archive(spark, root)
    teams = a.roster.filter(F.col("object_type").isin(1, 2)).select("match_id", "object_id", "object_type")
    return an.team_shape(a.positions.join(teams, ["match_id", "object_id"], "inner"))


def pass_network(spark: SparkSession, root: str) -> DataFrame:
    """Possession passes between teammates per match."""
    a = Archive(spark, root)
    return an.pass_network(archive_possession_changes(a), a.roster)


def player_influence_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of players in each match's pass network."""
    a = Archive(spark, root)
    return rank_players(an.pass_network(archive_possession_changes(a), a.roster))


def match_summary(spark: SparkSession, root: str) -> DataFrame:
    """One overview row per match."""
    a = Archive(spark, root)
    return an.match_summary(a.positions, archive_zone_events(a),
                            possession_events(archive_possession_changes(a), a.roster))


def track_resample(spark: SparkSession, root: str) -> DataFrame:
    """Tracks on an exact 40 ms grid with short gaps interpolated."""
    return resample(Archive(spark, root).positions)


def formation_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Formation lines per match and team, clustered by team shape."""
    a = Archive(spark, root)
    teams = a.roster.filter(F.col("object_type").isin(1, 2)).select("match_id", "object_id", "object_type")
    return cluster_formations(a.positions.join(teams, ["match_id", "object_id"], "inner"))


def shot_detection(spark: SparkSession, root: str) -> DataFrame:
    """Fast ball runs towards a goal ending near it, with the shooter."""
    a = Archive(spark, root)
    return detect_shots(a.balls, a.nearest)
