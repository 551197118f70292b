"""Physical plans of the batch jobs: no Python evaluation, no cartesian or nested-loop joins, every
window partitioned, track windows sliced by time chunk, filters and column pruning at the scan."""

import re

import pytest

from touchline.plans import events, tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["kinematics_job", "zone_event_job"])
def test_track_windows_use_time_chunks(spark, sf0001, name):
    # The windows over the samples (those numbering rows) are sliced by chunk; only the
    # carry-in window, over a few tail rows per chunk, is partitioned by whole tracks.
    plan = plan_text(getattr(events, name)(spark, sf0001))
    numbering = [m for m in re.finditer(r"Window \[(.*?)\], \[(.*?)\], \[", plan) if "row_number" in m.group(1)]
    assert numbering and all("_chunk" in m.group(2) for m in numbering)


@pytest.mark.parametrize("name, scans", [("kinematics_job", 1), ("displacement", 1), ("zone_event_job", 1), ("possession_event_job", 0)])
def test_archive_is_scanned_once(spark, sf0001, name, scans):
    """Possession reads positions that the query itself has written, so no scan is left in the result's own plan."""
    result = getattr(events, name)(spark, sf0001)
    result.collect()
    final = plan_text(result).split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet [^\n]*tracking_samples", final)) == scans


def test_match_filter_and_pruning_reach_the_scan(spark, sf0001):
    # With positions already cached in the session, Spark reads the cache instead; in a fresh
    # session the match filter must reach the archive scan.
    spark.catalog.clearCache()
    plan = plan_text(tables.match_positions(spark, sf0001))
    scan = [line for line in plan.splitlines() if "tracking_samples" in line and "FileScan" in line]
    assert scan and "19990001" in scan[0]
    assert "file_path" not in scan[0].split("ReadSchema")[-1]
