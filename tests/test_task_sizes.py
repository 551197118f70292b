"""Tasks stay small however large the archive is."""

import glob
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from touchline import session
from touchline.llm import pieces, secret_scan, toxicity
from touchline.operators import asof
from touchline.plans import analytics, detection, events, tables
from touchline.plans.inputs import Archive
from tests.test_plans import plan_text

TRACK_QUERIES = [
    (tables, "player_zone_events"),
    (analytics, "speed_zone_time"),
    (analytics, "speed_quantiles_approx"),
    (analytics, "top_speed"),
    (analytics, "sprints"),
    (events, "displacement"),
    (events, "kinematics_job"),
    (events, "kinematics_legacy_dt"),
    (events, "velocity"),
    (analytics, "track_resample"),
    (tables, "latest_position"),
    (tables, "head_per_object"),
    (analytics, "distance_leaders"),
    (analytics, "team_shape"),
    (analytics, "distance_covered"),
]


@pytest.mark.parametrize("module,name", TRACK_QUERIES)
def test_shuffles_begin_with_more_partitions_for_a_larger_archive(spark, sf0001, monkeypatch, module, name):
    monkeypatch.setattr(session, "INPUT_BYTES", 1000)
    plan = plan_text(getattr(module, name)(spark.newSession(), sf0001))
    into_order = re.findall(r"hashpartitioning\(match_id#\w+, object_id#\w+, _chunk#\w+, (\d+)\), REPARTITION", plan)
    assert into_order and min(map(int, into_order)) > 50


def test_a_session_that_joins_no_partitions_gets_more_of_them(spark, sf0001, monkeypatch):
    monkeypatch.setattr(session, "INPUT_BYTES", 1000)
    apart = spark.newSession()
    apart.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    plan = plan_text(events.displacement(apart, sf0001))
    into_order = re.findall(r"_chunk#\w+, (\d+)\), REPARTITION", plan)
    assert into_order and min(map(int, into_order)) > 50


def test_a_dense_match_is_written_by_several_tasks(spark, tmp_path):
    apart = spark.newSession()
    apart.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    rows = apart.range(0, 200_000, 1, 8).select(F.lit(1).alias("match_id"), F.timestamp_micros("id").alias("ts"), F.rand(1).alias("x"))
    detection._write(rows, str(tmp_path / "out"))
    assert len(list((tmp_path / "out" / "match_id=1").glob("*.parquet"))) > 4
    assert apart.read.parquet(str(tmp_path / "out")).count() == 200_000


def test_the_lookup_moves_each_sample_once(spark, sf0001):
    positions = Archive(spark.newSession(), sf0001).positions
    plan = plan_text(asof.ball_player_asof(positions, positions.filter("object_id = 200")))
    moved = plan.split("Union\n")[1].splitlines()[0]
    assert "_kind" in moved and "struct" not in moved


def test_pressure_counts_opponents_only(spark):
    row = "match_id long, object_id int, ts timestamp, seq long, x double, y double, z double"
    at = "timestamp'2024-01-01 10:00:00'"
    positions = spark.sql(f"select * from values (1L, 5, {at}, 1L, 0D, 0D, 0D), (1L, 6, {at}, 2L, 1D, 0D, 0D), (1L, 7, {at}, 3L, 3D, 4D, 0D), "
                          f"(1L, 8, {at}, 4L, 0D, 2D, 9D), (1L, 8, {at}, 9L, 0D, 1D, 0D) as t(match_id, object_id, ts, seq, x, y, z)").to(spark.createDataFrame([], row).schema)
    roster = spark.createDataFrame([(1, 5, 1), (1, 6, 1), (1, 7, 2), (1, 8, 2)], "match_id long, object_id int, object_type int")
    held = positions.filter("object_id = 5").selectExpr("*", "ts as ball_ts", "explode(array(2L, 5L)) as ball_seq")
    found = asof.pressure_on_holder(held, positions, roster).orderBy("ball_seq").collect()
    assert [tuple(r) for r in found] == [(2, 1, 5, 0, None), (5, 1, 5, 1, 2.0)]


@pytest.mark.parametrize("prepare", [
    lambda texts: pieces.encode_texts(texts, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")),
    secret_scan.mask_texts,
    lambda texts: toxicity.score_toxicity(texts, toxicity.ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0)),
])
def test_long_texts_reach_python_in_small_batches(spark, prepare):
    apart = spark.newSession()
    texts = apart.range(0, 3000, 1, 1).selectExpr("id as doc_id", "repeat('a b ', 5000) as text")
    prepare(texts)
    sizes = texts.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"bytes": [b.nbytes]}) for b in batches), "bytes long").collect()
    assert sum(r.bytes for r in sizes) > 60_000_000 and max(r.bytes for r in sizes) < 5_000_000
