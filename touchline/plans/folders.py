"""From raw match folders to events, without any changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import asof, folders, possession, zones
from touchline.plans.inputs import Archive
from touchline.sources.archive import archive_positions, read_property_files, tracking_csv_scan
from touchline.sources.keyed import keyed_json_sink

EVENT_COLUMNS = ["match_id", "ts", "event_type", "object_id", "event_state", "alias", "name"]


def folder_events(run: Archive, samples: DataFrame, properties: DataFrame) -> DataFrame:
    """Zone and possession events of all usable folders, with ``seq`` for the order of events at one time.

    The samples are read once, into the run folder.
    """
    found = folders.folder_matches(properties).filter("match_id is not null and kickoff is not null")
    key = F.xxhash64("folder")  # the operators know a match by a number
    matches = run.saved(found.withColumn("_folder_match", F.col("match_id")).withColumn("match_id", key), "matches")
    lines = (samples.withColumns({"folder": folders.folder_name("file_path"), "team": folders.team_type("file_path")})
             .filter("folder is not null and object_id is not null").withColumn("match_id", key))
    positions = run.saved(archive_positions(lines, matches, keep_pitch=True, extra=("team",)), "folder-positions")
    teams = positions.groupBy("match_id", "object_id").agg(F.min("team").alias("object_type"))
    roster = run.saved(folders.named_objects(matches).withColumn("match_id", key).join(teams, ["match_id", "object_id"]), "folder-roster")

    balls = asof.ball_samples(positions, roster)
    names = roster.select("match_id", "object_id", "alias", "name")
    zone = zones.zone_events(zones.add_zone_flags(balls)).join(names, ["match_id", "object_id"]).select("seq", *EVENT_COLUMNS)
    nearest = run.saved(asof.nearest_player(asof.players_near_ball(asof.ball_player_asof(positions, balls))), "folder-nearest")
    held = possession.possession_events(possession.changes_from_nearest(nearest), roster).withColumns(
        {"seq": F.lit(None).cast("bigint"), "event_state": F.lit(None).cast("int")}).select("seq", *EVENT_COLUMNS)
    ids = matches.select("match_id", "_folder_match")
    return zone.unionByName(held).join(ids, "match_id").withColumn("match_id", F.col("_folder_match")).select("seq", *EVENT_COLUMNS)


def match_folder_detection(spark: SparkSession, root: str) -> DataFrame:
    """Events of the match folders whose CSV lines and property files the tables hold."""
    run = Archive(spark, root)
    return folder_events(run, run.samples, run.table("match_properties")).select(*EVENT_COLUMNS)


def run_match_folders(spark: SparkSession, archive: str, out: str) -> None:
    """Read the match folders ``archive``/m<digits> and write their events as keyed JSON, and a report of unusable folders.

    Events are keyed by match and stand in order of time. A rerun replaces both.
    """
    samples = tracking_csv_scan(spark, f"{archive}/m*/*/*.csv")
    properties = read_property_files(spark, f"{archive}/m*/*.properties")
    with Archive(spark, archive) as run:
        events = folder_events(run, samples, properties)
        keyed_json_sink(events, "match_id", f"{out}/events", order=["ts", "seq"], columns=EVENT_COLUMNS)
        folders.unusable_folders(samples, properties).write.mode("overwrite").json(f"{out}/unusable")
