"""Hand-worked cases for the zone, kinematics, nearest-player and possession rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from touchline.operators import asof, kinematics, possession, tracks, zones
from touchline.operators.graph import pagerank

KICKOFF = dt.datetime(2019, 6, 5, 20, 45, tzinfo=dt.timezone.utc)


def positions(spark, rows, pitch=(105.0, 68.0)):
    """rows: (object_id, offset_ms, x, y, z[, seq])."""
    data = []
    for i, r in enumerate(rows):
        oid, off, x, y, z = r[:5]
        x, y, z = (None if v is None else float(v) for v in (x, y, z))
        seq = r[5] if len(r) > 5 else i
        data.append((19060518, oid, KICKOFF + dt.timedelta(milliseconds=off), seq, x, y, z, off,
                     float(pitch[0]), float(pitch[1])))
    schema = ("match_id bigint, object_id int, ts timestamp, seq bigint, x double, y double, z double, "
              "offset_ms bigint, pitch_length double, pitch_width double")
    return spark.createDataFrame(data, schema)


FLAG_CASES = [
    ((105, 68), -0.62, -2.32, [1, 1, 0, 0, 0, 0]),
    ((105, 68), 0, 0, [1, 0, 0, 0, 0, 0]),
    ((105, 68), -36, 0, [1, 1, 0, 0, 0, 0]),
    ((105, 68), -40, 0, [1, 1, 1, 0, 0, 0]),
    ((105, 68), -52.5, 0, [0, 1, 0, 0, 0, 0]),
    ((105, 68), -53, 0, [0, 1, 0, 0, 1, 0]),
    ((105, 68), -55, 0, [0, 1, 0, 0, 0, 0]),
    ((105, 68), -10, 40, [0, 1, 0, 0, 0, 0]),
    ((105, 68), 40, 20.16, [1, 0, 0, 0, 0, 0]),
    ((105, 68), 51, 0, [1, 0, 0, 1, 0, 0]),
    ((100, 64), 51, 0, [0, 0, 0, 0, 0, 1]),
]


@pytest.mark.parametrize("pitch,x,y,want", FLAG_CASES)
def test_zone_flags(spark, pitch, x, y, want):
    df = zones.add_zone_flags(positions(spark, [(200, 40, float(x), float(y), 2.5)], pitch))
    assert list(df.select(*zones.FLAG_COLUMNS).first()) == want


def test_null_coordinate_flags_are_zero(spark):
    df = zones.add_zone_flags(positions(spark, [(200, 40, None, 1.0, 0.0)]))
    assert list(df.select(*zones.FLAG_COLUMNS).first()) == [0, 0, 0, 0, 0, 0]


def test_zone_events_along_the_axis(spark):
    xs = [0, -1, -2, -40, -53]
    df = zones.zone_events(zones.add_zone_flags(
        positions(spark, [(200, 40 * (i + 1), float(x), 0.0, 0.0) for i, x in enumerate(xs)])))
    got = sorted((r.seq, r.event_type, r.event_state) for r in df.collect())
    assert got == sorted([(0, "ISONPITCH", 1), (0, "ISPITCHLEFT", 0), (1, "ISPITCHLEFT", 1),
                   (3, "ISPENALTYBOXLEFT", 1), (4, "ISONPITCH", 0), (4, "ISPENALTYBOXLEFT", 0),
                   (4, "ISGOALLEFT", 1)])


def test_kinematics_worked_example(spark):
    p = positions(spark, [(101, 40, 50.92, 1.15, 0.0), (101, 80, 50.86, 1.16, 0.0), (101, 120, 50.79, 1.14, 0.0)])
    r = kinematics.kinematics(p).collect()
    assert len(r) == 1
    assert r[0].distance == pytest.approx(0.072801, abs=1e-6)
    assert r[0].velocity == pytest.approx(1.820027, abs=1e-6)
    assert r[0].acceleration == pytest.approx(7.483421, abs=1e-5)


def test_time_step_variants(spark):
    p = positions(spark, [(7, 0, 0.0, 0.0, 0.0), (7, 1040, 1.0, 0.0, 0.0), (7, 1040, 2.0, 0.0, 0.0),
                          (7, 2080, 3.0, 0.0, 0.0)])
    true = {r.seq: r.velocity for r in kinematics.velocity(p).collect()}
    assert true[1] == pytest.approx(0.961538, abs=1e-6)
    assert true[2] is None  # repeated timestamp
    legacy = {r.seq: r.velocity for r in kinematics.kinematics(p, subsecond_only=True).collect()}
    assert legacy[3] == pytest.approx(25.0)


def test_n_samples_give_n_minus_two_rows(spark):
    for n in range(0, 6):
        p = positions(spark, [(7, 40 * i, float(i), 0.0, 0.0) for i in range(n)])
        if n == 0:
            continue
        assert kinematics.kinematics(p).count() == max(n - 2, 0)


def nearest_of(spark, rows):
    p = positions(spark, rows)
    balls = p.filter(F.col("object_id") == 200)
    return asof.nearest_player(asof.players_near_ball(asof.ball_player_asof(p, balls))).collect()


@pytest.mark.parametrize("players,ball,want", [
    ([(10, 40, -0.39, -2.24, 0.0)], (-0.38, -2.23, 0.0), 10),
    ([(7, 40, 3.0, 0.0, 0.0)], (0.0, 0.0, 0.0), None),
    ([(7, 40, 0.0, 0.0, 0.0)], (0.0, 0.0, 3.5), None),
    ([(7, 40, 2.0, 0.0, 0.0), (110, 40, 1.0, 0.0, 0.0)], (0.0, 0.0, 0.0), 110),
    ([(7, 40, 1.0, 0.0, 0.0), (110, 40, -1.0, 0.0, 0.0)], (0.0, 0.0, 0.0), 7),
])
def test_nearest_player_cases(spark, players, ball, want):
    got = nearest_of(spark, players + [(200, 40, *ball)])
    assert (got[0].object_id if got else None) == want


def test_nearest_uses_older_sample_and_never_a_future_one(spark):
    got = nearest_of(spark, [(7, 1000, 1.0, 0.0, 0.0), (200, 5000, 0.0, 0.0, 0.0)])
    assert got[0].object_id == 7 and got[0].ts.second == 1
    assert nearest_of(spark, [(7, 2000, 1.0, 0.0, 0.0), (200, 1000, 0.0, 0.0, 0.0)]) == []
    p = positions(spark, [(7, 1000, 1.0, 0.0, 0.0), (200, 5000, 0.0, 0.0, 0.0)])
    fresh = asof.players_near_ball(asof.ball_player_asof(p, p.filter("object_id = 200")), 3.0, 1.0)
    assert fresh.count() == 0


def nearest_records(spark, seconds):
    """Nearest-player records: seconds is a list of lists of holders, one list per second."""
    rows, seq = [], 0
    for s, holders in enumerate(seconds):
        for i, h in enumerate(holders):
            ts = KICKOFF + dt.timedelta(seconds=s, milliseconds=10 * i)
            rows.append((19060518, h, ts, seq, 0.0, 0.0, 0.0, ts, seq, 1.0))
            seq += 1
    schema = ("match_id bigint, object_id int, ts timestamp, seq bigint, x double, y double, z double, "
              "ball_ts timestamp, ball_seq bigint, distance double")
    return spark.createDataFrame(rows, schema)


A, B = 7, 110


def test_possession_time_mode(spark):
    secs = [[A] * 13 + [B] * 12, [A] * 25, [B] * 12, [A] * 13, [A] * 5 + [B] * 20]
    ch = possession.changes_from_nearest(nearest_records(spark, secs)).orderBy("ts").collect()
    assert [r.object_id for r in ch] == [A, B]
    assert ch[0].ts.second == 0 and ch[0].ts.microsecond == 240000  # B's last record of batch 1


def test_possession_count_mode(spark):
    secs = [[A] * 13 + [B] * 12, [A] * 25, [B] * 12, [A] * 13, [A] * 5 + [B] * 20]
    ch = possession.changes_from_nearest(nearest_records(spark, secs), "count").orderBy("ts").collect()
    assert [r.object_id for r in ch] == [A, B]


def test_modes_differ_on_thin_seconds(spark):
    secs = [[A] * 10, [A] * 10, [A] * 10]
    assert possession.changes_from_nearest(nearest_records(spark, secs)).count() == 0
    assert possession.changes_from_nearest(nearest_records(spark, secs), "count").count() == 1


def test_lag_across_chunks_matches_plain_window(spark, monkeypatch):
    monkeypatch.setattr(tracks, "CHUNK_SECONDS", 1)
    rows = [(7, off, float(i), 0.0, 0.0) for i, off in enumerate([0, 40, 5000, 5040, 9000, 20000, 20040])]
    got = tracks.with_previous(positions(spark, rows), ["x"], depth=2).orderBy("seq").collect()
    assert [(r.prev1.x if r.prev1 else None, r.prev2.x if r.prev2 else None) for r in got] == [
        (None, None), (0.0, None), (1.0, 0.0), (2.0, 1.0), (3.0, 2.0), (4.0, 3.0), (5.0, 4.0)]
    ranked = tracks.running_count(positions(spark, rows)).orderBy("seq").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 8))


def test_pagerank_symmetric_cycle_is_uniform():
    scores = pagerank([1, 2, 3], [(1, 2, 1.0), (2, 3, 1.0), (3, 1, 1.0)])
    assert all(v == pytest.approx(1 / 3) for v in scores.values())


def test_pagerank_dangling_node_spreads():
    scores = pagerank([1, 2], [(1, 2, 5.0)])
    assert sum(scores.values()) == pytest.approx(1.0)
    assert scores[2] > scores[1]
