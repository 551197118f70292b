"""Duels, the audit of match sources, and re-delivery counts, on small rows made up for the tests."""

import datetime as dt
from types import SimpleNamespace

import pandas as pd

from touchline.operators.duels import duel_outcomes
from touchline.operators.quality import match_source_audit
from touchline.streaming.state import feed_health_state

NOON = dt.datetime(2026, 1, 1, 12)


def at(seconds):
    return NOON + dt.timedelta(seconds=seconds)


def test_duels_end_after_a_second_and_name_the_next_holder(spark):
    near = [(1, 1, at(0), 7, 1.0), (1, 1, at(0), 107, 2.0),
            (1, 2, at(1), 7, 2.0), (1, 2, at(1), 8, 2.0), (1, 2, at(1), 107, 1.0),
            (1, 3, at(1.5), 107, 1.0),                              # one team only
            (1, 4, at(400), 8, 1.0), (1, 4, at(400), 108, 0.5),     # another time chunk
            (1, 5, at(401), 901, 0.5)]                              # a referee
    columns = "match_id bigint, ball_seq bigint, ball_ts timestamp, object_id int, distance double"
    roster = spark.createDataFrame([(1, 7, 1), (1, 8, 1), (1, 107, 2), (1, 108, 2)],
                                   "match_id bigint, object_id int, object_type int")
    nearest = spark.createDataFrame([near[0], near[4], near[5], near[7], near[8]], columns)
    found = duel_outcomes(spark.createDataFrame(near, columns), nearest, roster).orderBy("start_ts").collect()
    assert [tuple(r) for r in found] == [(1, at(0), at(1), 7, 107, 107, 2), (1, at(400), at(400), 8, 108, None, None)]


def test_audit_names_what_each_match_lacks(spark):
    samples = spark.createDataFrame([(1, 5, 200), (1, 5, 200), (1, 6, 7), (4, 9, 7)], "match_id bigint, seq bigint, object_id int")
    shape = "match_id bigint, kickoff timestamp, pitch_length double, pitch_width double"
    matches = spark.createDataFrame([(1, NOON, 105.0, 68.0), (2, NOON, 105.0, None)], shape)
    configs = spark.createDataFrame([(1, NOON, 105.0, 68.0), (1, NOON, 100.0, 68.0), (2, None, 105.0, None),
                                     (3, NOON, 1.0, 1.0), (None, NOON, 1.0, 1.0)], shape)
    roster = spark.createDataFrame([(1, 200, 0), (2, 200, 0)], "match_id bigint, object_id int, object_type int")
    manifest = spark.createDataFrame([(1, 200), (1, 8), (5, 8)], "match_id bigint, object_id int")
    found = match_source_audit(samples, matches, roster, configs, manifest).orderBy("match_id").collect()
    assert [tuple(r) for r in found] == [
        (1, 2, 1, 1, False, True, True), (2, 0, 0, 0, True, False, False), (3, 0, 0, 0, None, None, False),
        (4, 1, 1, 0, None, None, False), (5, 0, 0, 1, None, None, False)]


def test_a_copy_counts_as_redelivered_however_late_it_comes():
    state = SimpleNamespace(exists=False, get=None)

    def update(value):
        state.exists, state.get = True, value

    state.update = update
    hour = 3_600_000_000
    for seq, (payload, ts) in enumerate([(11, 0), (12, hour), (11, 0)]):
        batch = pd.DataFrame({"seq": [seq], "valid": [True], "h": [payload], "ts_us": [ts]})
        last = next(feed_health_state((1,), [batch], state))
    assert last.iloc[0].tolist() == [1, 3, 0, 1, 1]
