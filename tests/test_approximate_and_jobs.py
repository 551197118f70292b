"""Approximate aggregates within their stated error; the archive job resumes without duplicates."""

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_rows
from touchline.plans import analytics, detection, quality
from touchline.plans.inputs import Archive
from touchline.session import new_work_dir


def ranks_ok(values, estimate, q):
    """The estimate's rank among ``values`` lies within 1% of n of ceil(q * n)."""
    values = sorted(values)
    n = len(values)
    target = max(math.ceil(q * n), 1)
    lo = sum(1 for v in values if v < estimate) + 1
    hi = sum(1 for v in values if v <= estimate)
    slack = max(math.ceil(0.01 * n), 1)
    return lo - slack <= target <= hi + slack


def test_feed_latency_quantiles(spark, sf001):
    got = quality.feed_latency_quantiles(spark, sf001).collect()
    from touchline.sources.feed import feed_with_received
    from touchline.sources.tables import read_table
    d = (feed_with_received(read_table(spark, sf001, "feed_records"))
         .select("match_id", ((F.unix_micros("received") - F.unix_micros("ts")) / 1e6).alias("d")).collect())
    for r in got:
        delays = [x.d for x in d if x.match_id == r.match_id]
        assert r.n == len(delays)
        for q, est in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
            assert ranks_ok(delays, est, q)


def test_speed_quantiles(spark, sf001):
    got = {(r.match_id, r.object_id): r for r in analytics.speed_quantiles_approx(spark, sf001).collect()}
    sql = """SELECT s.match_id, s.object_id, list(s.speed) AS v FROM speeds s
             JOIN roster r ON r.match_id = s.match_id AND r.object_id = s.object_id
             WHERE r.object_type IN (1, 2) AND s.dt > 0 AND s.dt <= 1 AND s.speed <= 12 GROUP BY ALL"""
    from touchline.plans.reference import _text
    exact = duckdb_rows(sf001, f"WITH {_text('archive_inputs')} {sql}")
    assert len(exact) == len(got)
    for rec in exact.itertuples():
        r = got[(rec.match_id, rec.object_id)]
        assert r.steps == len(rec.v)
        assert ranks_ok(list(rec.v), r.p50, 0.5) and ranks_ok(list(rec.v), r.p95, 0.95)


def test_approx_distinct_sensors(spark, sf001):
    got = {r.match_id: r for r in quality.approx_distinct_sensors(spark, sf001).collect()}
    exact = duckdb_rows(sf001, """SELECT match_id, count(*) AS rows, count(DISTINCT object_id) AS sensors,
        count(DISTINCT offset_ms // 1000) AS seconds FROM tracking_samples GROUP BY match_id""")
    for rec in exact.itertuples():
        r = got[rec.match_id]
        assert r.rows == rec.rows
        assert abs(r.sensors - rec.sensors) <= 0.05 * rec.sensors
        assert abs(r.seconds - rec.seconds) <= 0.05 * rec.seconds


def test_archive_job_resumes_without_duplicates(spark, sf0001):
    out = new_work_dir(spark, "archive-resume")
    detection.run_archive_event_detection(spark, sf0001, out)
    first = sorted(tuple(r) for r in detection.output_counts(spark, out).collect())
    # A second run over the same folder, and a run after losing one output's completion marker,
    # must leave the same rows.
    detection.run_archive_event_detection(spark, sf0001, out)
    os.remove(os.path.join(out, "_done", "kinematics"))
    detection.run_archive_event_detection(spark, sf0001, out)
    again = sorted(tuple(r) for r in detection.output_counts(spark, out).collect())
    assert first == again
    from touchline.plans import events
    zone = events.zone_event_job(spark, sf0001).groupBy("match_id").count().collect()
    counts = {(m, o): n for m, o, n in first}
    for r in zone:
        assert counts[(r.match_id, "zone_events")] == r["count"]


def test_formation_clusters_shape(spark, sf001):
    df = analytics.formation_clusters(spark, sf001)
    rows = df.collect()
    assert rows and all(r.team in (1, 2) for r in rows)
    for r in rows:
        assert sum(int(p) for p in r.formation.split("-")) >= 1


def test_influence_scores_sum_to_one(spark, sf001):
    scores = analytics.player_influence_rank(spark, sf001).groupBy("match_id").agg(F.sum("score").alias("s"))
    assert all(abs(r.s - 1.0) < 1e-9 for r in scores.collect())
