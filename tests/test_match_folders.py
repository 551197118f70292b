"""Match folders to events: line order over splits, and the same events as from changelogs that say the same."""

import re

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from touchline.plans import events, folders
from touchline.plans.inputs import Archive
from touchline.sources.archive import tracking_csv_scan

MATCHES = "seq long, match_id long, kickoff timestamp, pitch_length double, pitch_width double, deleted boolean, logged_at timestamp"
ROSTER = "seq long, match_id long, object_id int, name string, alias string, object_type int, deleted boolean, logged_at timestamp"
TABLES = ["tracking_samples", "match_properties"]


def rows(df):
    return sorted(map(tuple, spark_rows(df).astype(object).where(lambda v: v.notna(), None).values.tolist()), key=repr)


def changelogs(spark, root):
    """The property files' content as changelog rows, read with plain Python."""
    matches, roster = [], []
    for file in spark.read.parquet(f"{root}/match_properties.parquet").collect():
        values = {}
        for line in file.body.lstrip("﻿").splitlines():
            if "=" in line and not line.startswith("#"):
                key, value = line.split("=", 1)
                values.setdefault(key.strip(), value.strip().strip('"'))
        match_id, time = values.get("TrackMeta.match.iId"), values.get("TrackMeta.match.dtTime")
        if match_id and time:
            sizes = [float(values[k]) if k in values else None for k in ("TrackMeta.match.fPitchXSizeMeters", "TrackMeta.match.fPitchYSizeMeters")]
            matches.append((1, int(match_id), f"{values['TrackMeta.match.dtDate']} {time}", *sizes, False))
            for sensor, alias, name in re.findall(r"\{(\d+):([^:]*):([^}]*)\}", values["match.objectRenameMap"]):
                kind = 0 if int(sensor) == 200 else 1 if int(sensor) < 100 else 2
                roster.append((1, int(match_id), int(sensor), name, alias, kind, False))
    now = F.current_timestamp()
    kickoff = F.to_timestamp("kickoff")
    return (spark.createDataFrame(matches, MATCHES.replace("kickoff timestamp", "kickoff string").rsplit(",", 1)[0])
            .withColumn("kickoff", kickoff).withColumn("logged_at", now),
            spark.createDataFrame(roster, ROSTER.rsplit(",", 1)[0]).withColumn("logged_at", now))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_folders_give_the_events_of_equal_changelogs(spark, request, folder, tmp_path):
    root = request.getfixturevalue(folder)
    for table in TABLES:
        spark.read.parquet(f"{root}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    matches, roster = changelogs(spark, root)
    matches.write.parquet(f"{tmp_path}/match_log.parquet")
    roster.write.parquet(f"{tmp_path}/roster_log.parquet")
    named = Archive(spark, str(tmp_path)).roster.select("match_id", "object_id", "alias", "name")
    zone = events.zone_event_job(spark, str(tmp_path)).join(named, ["match_id", "object_id"])
    held = events.possession_event_job(spark, str(tmp_path)).withColumn("event_state", F.lit(None).cast("int"))
    expected = zone.select(*folders.EVENT_COLUMNS).union(held.select(*folders.EVENT_COLUMNS))
    assert rows(folders.match_folder_detection(spark, str(tmp_path))) == rows(expected)


@pytest.fixture
def raw_archive(tmp_path):
    """Made-up match folders: a usable one, and others that lack a property file, an id or a kick-off."""
    properties = ('# TrackMeta.match.iId = "1"\nTrackMeta.match.iId = "77"\nTrackMeta.match.dtDate = "2025-08-08"\nTrackMeta.match.dtTime = "18:30:00"\n'
                  'TrackMeta.match.fPitchXSizeMeters = "100"\nTrackMeta.match.fPitchYSizeMeters = "60"\nmatch.objectRenameMap={200:BALL:Ball}%{7:A1:Ann}\n')
    configs = {"m1": properties, "m2": None, "m3": properties.replace('iId = "77"', 'iId = ""'), "m4": properties.replace("dtTime", "other")}
    for name, config in configs.items():
        for group, sensor in (("ball", 200), ("home", 7)):
            (tmp_path / name / group).mkdir(parents=True)
            lines = [f"{40 * k},{k % 2 * 60 - 1},0.5,0.0,{sensor}" for k in range(60)]
            (tmp_path / name / group / f"{sensor}.csv").write_text("\n".join(['"Timestamp","X","Y","Z","ID"', *lines, ""]))
        if config:
            (tmp_path / name / "config.properties").write_text(config)
    return tmp_path


def test_seq_follows_line_order_over_splits(spark, raw_archive):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "150")
    try:
        read = tracking_csv_scan(spark, f"{raw_archive}/m*/*/*.csv")
        assert read.select("seq").distinct().count() == 4 * 2 * 60
        order = [(r.file_path, r.offset_ms) for r in read.orderBy("seq").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert order == sorted(order)


def test_raw_folders_are_written_as_keyed_events(spark, raw_archive):
    for _ in range(2):  # a rerun replaces the events
        folders.run_match_folders(spark, str(raw_archive), f"{raw_archive}/out")
    events_out = spark.read.json(f"{raw_archive}/out/events")
    assert {r.key for r in events_out.collect()} == {"77"}
    # The ball starts in the left half and leaves and enters the pitch with every sample.
    assert events_out.filter(F.col("value").contains("ISONPITCH")).count() == 60
    report = {r.folder: r.reason for r in spark.read.json(f"{raw_archive}/out/unusable").collect()}
    assert report == {"m2": "no property file", "m3": "no match id", "m4": "no kick-off"}
