"""The three event jobs over the archive: zone events, kinematics, possession."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.kinematics import KINEMATICS_COLUMNS, kinematics
from touchline.operators import possession as poss
from touchline.operators.possession import possession_events
from touchline.operators.zones import add_zone_flags, zone_events
from touchline.plans.inputs import Archive

ZONE_EVENT_COLUMNS = ["match_id", "ts", "event_type", "object_id", "object_key", "event_state"]
POSSESSION_EVENT_COLUMNS = ["match_id", "ts", "event_type", "object_id", "object_key",
                            "name", "alias", "object_type"]


def archive_zone_events(a: Archive) -> DataFrame:
    """Zone events of every ball track, with seq kept for ordering."""
    return zone_events(add_zone_flags(a.balls))


def zone_event_job(spark: SparkSession, root: str) -> DataFrame:
    """When each match's ball enters or leaves the pitch, left half, boxes and goals."""
    return archive_zone_events(Archive(spark, root)).select(*ZONE_EVENT_COLUMNS)


def kinematics_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-sample displacement, distance, speed and acceleration, from sample 3 on."""
    return kinematics(Archive(spark, root).positions).select(*KINEMATICS_COLUMNS)


def kinematics_legacy_dt(spark: SparkSession, root: str) -> DataFrame:
    """Kinematics with the legacy time step that keeps only the sub-second part of the elapsed time."""
    return kinematics(Archive(spark, root).positions, subsecond_only=True).select(*KINEMATICS_COLUMNS)


def archive_possession_changes(a: Archive, mode: str = "time") -> DataFrame:
    return poss.possession_changes(poss.dominant_player(poss.possession_counts(
        poss.possession_batches(a.nearest, mode))))


def possession_event_job(spark: SparkSession, root: str) -> DataFrame:
    """Each change of ball possession per match, with the new holder's names."""
    a = Archive(spark, root)
    return possession_events(archive_possession_changes(a), a.roster).select(*POSSESSION_EVENT_COLUMNS)


def possession_events_count_mode(spark: SparkSession, root: str) -> DataFrame:
    """Possession changes with batches of 25 consecutive records per match."""
    a = Archive(spark, root)
    return possession_events(archive_possession_changes(a, "count"), a.roster).select(
        *POSSESSION_EVENT_COLUMNS)


def nearest_player(spark: SparkSession, root: str) -> DataFrame:
    """For every ball sample, the closest other object within 3 m."""
    from touchline.operators.asof import NEAREST_COLUMNS
    return Archive(spark, root).nearest.select(*NEAREST_COLUMNS)


__all__ = ["zone_event_job", "kinematics_job", "kinematics_legacy_dt", "possession_event_job",
           "possession_events_count_mode", "nearest_player", "archive_zone_events",
           "archive_possession_changes", "F", "displacement", "velocity", "possession_batches",
           "possession_counts", "dominant_player", "possession_changes"]


def duel_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Every duel for the ball between players of both teams, and who won it."""
    from touchline.operators.duels import duel_outcomes as outcomes
    a = Archive(spark, root)
    return outcomes(a.near(), a.nearest, a.roster)


def displacement(spark: SparkSession, root: str) -> DataFrame:
    """Step displacement and distance of every sample from the previous one of its track."""
    from touchline.operators.kinematics import displacement as disp
    return disp(Archive(spark, root).positions)


def velocity(spark: SparkSession, root: str) -> DataFrame:
    """Elapsed seconds and speed of every sample from the previous one of its track."""
    from touchline.operators.kinematics import velocity as vel
    return vel(Archive(spark, root).positions)


def possession_batches(spark: SparkSession, root: str, mode: str = "time") -> DataFrame:
    """Every nearest-player record with its possession batch."""
    return poss.possession_batches(Archive(spark, root).nearest, mode).select(
        "match_id", "ball_seq", "ball_ts", "object_id", "batch_id", "batch_start")


def possession_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per holder in each one-second batch, the batch size and last timestamp."""
    return poss.possession_counts(poss.possession_batches(Archive(spark, root).nearest)).select(
        "match_id", "batch_start", "object_id", "records", "batch_records", "last_ts")


def dominant_player(spark: SparkSession, root: str) -> DataFrame:
    """The winning holder of each one-second batch with at least 13 of 25 records."""
    return poss.dominant_player(poss.possession_counts(poss.possession_batches(Archive(spark, root).nearest))).select(
        "match_id", "batch_start", "object_id", "records")


def possession_changes(spark: SparkSession, root: str) -> DataFrame:
    """Batch winners that differ from the match's previous winner."""
    return archive_possession_changes(Archive(spark, root)).select(
        "match_id", "ts", "event_type", "object_id", "object_key")


def run_zone_event_job(spark: SparkSession, root: str, out: str) -> None:
    """Write zone events as keyed JSON records keyed by match, in (ts, seq) order per match."""
    from touchline.sources.keyed import keyed_json_sink
    ev = archive_zone_events(Archive(spark, root))
    keyed_json_sink(ev, "match_id", out, order=["ts", "seq"], columns=ZONE_EVENT_COLUMNS)


def run_kinematics_job(spark: SparkSession, root: str, out: str) -> None:
    """Write kinematics as keyed JSON records keyed by '<match_id>.<object_id>'."""
    from touchline.functions.keys import object_key
    from touchline.sources.keyed import keyed_json_sink
    k = kinematics(Archive(spark, root).positions).select(*KINEMATICS_COLUMNS)
    keyed_json_sink(k, object_key(), out, order=["ts", "seq"], columns=KINEMATICS_COLUMNS)


def run_possession_event_job(spark: SparkSession, root: str, out: str) -> None:
    """Write possession events as keyed JSON records keyed by match."""
    from touchline.sources.keyed import keyed_json_sink
    keyed_json_sink(possession_event_job(spark, root), "match_id", out, order=["ts"],
                    columns=POSSESSION_EVENT_COLUMNS)
