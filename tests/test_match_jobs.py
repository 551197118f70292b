"""Formation lines, pass order, shooter lookup order, export order, and how the rows reach the track windows."""

import datetime as dt
import re

import pytest

from touchline.operators.analytics import pass_network
from touchline.operators.graph import pagerank
from touchline.operators.shape import formation_lines
from touchline.plans import analytics, events


def lines_of(spark, depths):
    rows = [(1, 1, i, float(d), 0.0) for i, d in enumerate(depths)]
    avg = spark.createDataFrame(rows, "match_id bigint, object_type int, object_id int, depth double, width double")
    counts = formation_lines(avg).groupBy("line").count().orderBy("line").collect()
    return [r["count"] for r in counts]


def test_formations_follow_the_gaps_in_depth(spark):
    keeper, defence = [-45], [-30, -29, -28, -30]
    assert lines_of(spark, keeper + defence + [-5, -4, -3, -6] + [15, 16]) == [4, 4, 2]
    assert lines_of(spark, keeper + defence + [-5, -4, -3] + [15, 16, 14]) == [4, 3, 3]
    assert lines_of(spark, keeper + [-10]) == [1]


def test_passes_follow_batch_order(spark):
    """The second batch closes with an older sample than the first."""
    at = [dt.datetime(2026, 1, 1, 12, 0, s) for s in range(10)]
    rows = [(1, 7, at[5], 5, at[5]), (1, 8, at[4], 6, at[6]), (1, 9, at[7], 7, at[7])]
    changes = spark.createDataFrame(rows, "match_id bigint, object_id int, ts timestamp, batch_id bigint, batch_start timestamp")
    roster = spark.createDataFrame([(1, 7, 1), (1, 8, 1), (1, 9, 1)], "match_id bigint, object_id int, object_type int")
    passes = {(r.from_id, r.to_id) for r in pass_network(changes, roster).collect()}
    assert passes == {(7, 8), (8, 9)}


@pytest.mark.parametrize("job", [events.zone_event_job, analytics.top_speed])
def test_tracks_stay_sliced_when_the_roster_is_not_broadcast(spark, sf0001, job):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    steps = re.findall(r"Window \[.*row_number|Exchange hashpartitioning\(match_id#\d+L?, object_id#\d+, _chunk#|LeftSemi", plan)
    joins = [k for k, step in enumerate(steps) if step == "LeftSemi"]
    for k in joins:
        assert steps[k - 1].startswith("Exchange"), "a window reads the roster join without an exchange by chunk"


def test_unfinished_scores_are_an_error(monkeypatch):
    monkeypatch.setattr("touchline.operators.graph.MAX_ITERATIONS", 1)
    with pytest.raises(ArithmeticError):
        pagerank([1, 2, 3], [(1, 2, 1.0), (2, 3, 5.0)])
