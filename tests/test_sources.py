"""Feed payload variants, property files and archive paths, on rows the tests build."""

import datetime as dt

from pyspark.sql import functions as F

from touchline.sources import archive, feed

UTC = dt.timezone.utc


def records(spark, rows):
    received = dt.datetime(2026, 2, 22, 18, 46, tzinfo=UTC)
    return spark.createDataFrame([(i, k, p, received) for i, (k, p) in enumerate(rows)],
                                 "seq bigint, record_key string, payload string, received timestamp")


# Made-up feed records covering every accepted variant and each kind of defect.
FEED = [
    ("1.7", '{"ts": "2026.02.22T18:45:00.040000", "x": 30.01, "y": -1.5, "z": 0.0, "id": 7, "matchid": 1}'),
    ("1.7", '{"ts": "2026-02-22T18:45:00.080000", "x": "30.02", "y": "-1.5", "z": "0", "id": "7", "matchid": "1"}'),
    ("1.7", '{"TS": "2026.02.22T18:45:00.120", "X": 30.03, "Y": -1.5, "Z": 0.0, "ID": 7, "MATCHID": 1}'),
    ("1.7", '{"ts": "2026.02.22T18:45:01Z", "x": 30.04, "y": -1.5, "id": 7, "matchid": 1}'),
    ("1.7", '{"ts": "2026.02.22T18:45:00.040000", "x": 30.01, "y": -1.5, "z": 0.0, "id": 7, "matchid": 1}'),
    ("1.7", '{"ts": "2026.02.22T18:45:02.000000", "x": 30.0, "y": -1.5, "z": 0.0, "id": 7, "matchid"'),
    ("1.7", '{"ts": "2026.02.22T18:45:02.000000", "x": null, "y": -1.5, "z": 0.0, "id": 7, "matchid": 1}'),
    ("b'1.7'", '{"ts": "2026.02.22T18:45:02.040000", "x": 1.0, "y": -1.5, "z": 0.0, "id": 7, "matchid": 1}'),
    ("1.8", '{"ts": "2026.02.22T18:45:02.080000", "x": 1.0, "y": -1.5, "z": 0.0, "id": 7, "matchid": 1}'),
    ("1.7", '{"ts": " 2026.02.22T18:45:02.120000", "x": 1.0, "y": -1.5, "z": 0.0, "id": 7, "matchid": 1}'),
    ("1.7", '{"ts": "2026.02.22T18:45:02.1200", "x": 1.0, "y": -1.5, "z": 0.0, "id": 7, "matchid": 1}'),
]


def test_feed_variants_and_quarantine(spark):
    df = records(spark, FEED)
    kept = {r.seq: r for r in feed.feed_positions(df).collect()}
    assert sorted(kept) == [0, 1, 2, 3]          # seq 4 re-delivers seq 0
    assert kept[1].x == 30.02 and kept[1].z == 0.0
    assert kept[2].ts.microsecond == 120000
    assert kept[3].z is None
    reasons = {r.seq: r.reason for r in feed.feed_quarantine(feed.parse_feed(df)).collect()}
    assert reasons == {5: "malformed_payload", 6: "missing_field", 7: "key_mismatch", 8: "key_mismatch",
                       9: "unparsable_field", 10: "unparsable_field"}


def test_event_time_formats(spark):
    df = records(spark, FEED)
    ts = {r.seq: r.ts for r in feed.feed_event_times(df).select("seq", F.unix_micros("ts").alias("ts")).collect()}
    base = int(dt.datetime(2026, 2, 22, 18, 45, tzinfo=UTC).timestamp() * 1_000_000)
    assert ts[0] - base == 40_000 and ts[1] - base == 80_000 and ts[2] - base == 120_000
    assert ts[3] - base == 1_000_000
    assert ts[5] is None and ts[9] is None and ts[10] is None


def test_record_key_parts(spark):
    df = records(spark, FEED)
    parts = {r.seq: r for r in feed.record_key_parts(df).collect()}
    assert parts[0].consistent and parts[0].match_id == 1 and parts[0].object_id == 7
    assert parts[7].match_id is None and not parts[7].consistent
    assert parts[8].object_id == 8 and not parts[8].consistent


# Made-up property files: comments holding the same keys, quotes or not, CRLF, a byte-order mark.
PROPS = [
    ("/a/m1/config.properties", '#  <match iId="9" dtDate="1999-01-01">\nTrackMeta.match.iId = "1"\n'
     'TrackMeta.match.dtDate = "2025-08-08"\nTrackMeta.match.dtTime = "18:30:00"\n'
     'TrackMeta.match.fPitchXSizeMeters = "110.00"\nTrackMeta.match.fPitchYSizeMeters = "68.00"\n'),
    ("/a/m2/config.properties", '\ufeffTrackMeta.match.iId=2\r\nTrackMeta.match.dtDate=2025-09-01\r\n'
     'TrackMeta.match.dtTime=20:00:00\r\nTrackMeta.match.fPitchXSizeMeters=105\r\n'),
    ("/a/m3/config.properties", 'TrackMeta.match.iId = "3"\nTrackMeta.match.dtDate = "2025-09-01"\n'
     'TrackMeta.match.iId = "4"\n'),
]


def test_match_config_scan(spark):
    df = spark.createDataFrame(PROPS, "file_path string, body string")
    got = {r.file_path: r for r in archive.match_config_scan(df).select(
        "file_path", "match_id", F.unix_micros("kickoff").alias("k"), "pitch_length", "pitch_width").collect()}
    one = got["/a/m1/config.properties"]
    assert one.match_id == 1 and one.pitch_length == 110.0 and one.pitch_width == 68.0
    assert one.k == int(dt.datetime(2025, 8, 8, 18, 30, tzinfo=UTC).timestamp() * 1_000_000)
    two = got["/a/m2/config.properties"]
    assert two.match_id == 2 and two.pitch_length == 105.0 and two.pitch_width is None and two.k is not None
    three = got["/a/m3/config.properties"]
    assert three.match_id == 3 and three.k is None


def test_manifest_paths(spark):
    paths = ["/x/2025-26/m10/home/7.csv", "D:\\x\\m10\\away\\110.CSV", "/x/m10/ball/200.csv.bak",
             "/x/m10/config.properties", "/x/m10/Home/8.csv", "/x/n10/home/9.csv", "/x/m10/other/999.csv"]
    df = spark.createDataFrame([(p, 1, None) for p in paths], "path string, size_bytes bigint, modified timestamp")
    got = {(r.match_id, r.file_group, r.object_id) for r in archive.tracking_file_manifest(df).collect()}
    assert got == {(10, "home", 7), (10, "away", 110), (10, "other", 999)}
    counts = {(r.match_id, r.file_group): r.files for r in archive.manifest_counts(
        archive.tracking_file_manifest(df)).collect()}
    assert counts[(10, None)] == 3 and counts[(10, "home")] == 1


def test_csv_scan_round_trip(spark, tmp_path):
    folder = tmp_path / "2025-26" / "m42" / "ball"
    folder.mkdir(parents=True)
    (folder / "200.csv").write_text("Timestamp,X,Y,Z,ID\n40,1.5,2.5,0.3,200\n80,1.6,2.4,0.2,200\n")
    got = archive.tracking_csv_scan(spark, str(tmp_path / "*" / "m*" / "*" / "*.csv")).collect()
    assert sorted((r.match_id, r.offset_ms, r.object_id, r.x) for r in got) == [(42, 40, 200, 1.5), (42, 80, 200, 1.6)]
    assert len({r.seq for r in got}) == 2


def test_keyed_json_round_trip(spark, tmp_path):
    from touchline.schemas import POSITIONS
    from touchline.sources.keyed import keyed_json_sink, keyed_json_source
    from touchline.functions.keys import object_key
    when = dt.datetime(2019, 6, 5, 20, 45, 0, 40000, tzinfo=UTC)
    df = spark.createDataFrame([(1, 7, when, 3, 1.5, -2.0, 0.0), (1, 200, when, 4, 0.5, 0.25, 1.0)], POSITIONS)
    out = str(tmp_path / "keyed")
    keyed_json_sink(df, object_key(), out, order=["ts", "seq"], columns=POSITIONS.fieldNames())
    back = keyed_json_source(spark.read.json(out), POSITIONS)
    got = sorted((r.record_key, r.object_id, r.seq, r.x, r.ts.microsecond) for r in back.collect())
    assert got == [("1.200", 200, 4, 0.5, 40000), ("1.7", 7, 3, 1.5, 40000)]


def test_metadata_load_and_merge(spark, tmp_path):
    from touchline.schemas import MATCH_LOG
    from touchline.sources.changelog import MATCH_KEYS, MATCH_VALUES, merge_changelog, metadata_load
    k = dt.datetime(2025, 1, 1, tzinfo=UTC)
    rows = [(1, 5, k, 105.0, 68.0, False, k), (2, 5, k, 100.0, 64.0, False, k), (3, 6, k, 105.0, 68.0, False, k),
            (4, 6, None, None, None, True, k)]
    log = str(tmp_path / "log")
    metadata_load(spark.createDataFrame(rows[:2], MATCH_LOG), MATCH_LOG, log)
    metadata_load(spark.createDataFrame(rows[2:], MATCH_LOG), MATCH_LOG, log)
    table = str(tmp_path / "matches")
    merge_changelog(spark, spark.read.parquet(log).filter("seq <= 2"), table, MATCH_KEYS, MATCH_VALUES)
    final = merge_changelog(spark, spark.read.parquet(log).filter("seq > 2"), table, MATCH_KEYS, MATCH_VALUES)
    assert [(r.match_id, r.pitch_length) for r in final.collect()] == [(5, 100.0)]
