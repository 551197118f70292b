"""Archive and feed quality queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import quality as q
from touchline.plans.inputs import Archive
from touchline.session import use_utc
from touchline.sources import archive
from touchline.sources.feed import feed_with_received
from touchline.sources.tables import read_table


def track_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every gap of more than 60 ms in each object's track."""
    return q.track_gaps(read_table(spark, root, "tracking_samples"))


def track_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-track counts of repeats, repeated offsets, nulls, off-grid offsets and glitches."""
    return q.track_quality_report(read_table(spark, root, "tracking_samples"))


def roster_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Tracked versus rostered sensors per tracked match."""
    a = Archive(spark, root)
    return q.roster_coverage(a.samples, a.roster)


def match_source_audit(spark: SparkSession, root: str) -> DataFrame:
    """Which matches are ready to process, and where their sources disagree."""
    a = Archive(spark, root)
    return q.match_source_audit(a.samples, a.matches, a.roster, archive.match_config_scan(a.table("match_properties")),
                                archive.tracking_file_manifest(a.table("archive_files")))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per match, rows that arrived after later samples, and the largest lag."""
    return q.late_arrivals(read_table(spark, root, "tracking_samples"))


def sample_path_check(spark: SparkSession, root: str) -> DataFrame:
    """Each row's source path checked against its match and sensor."""
    return q.sample_path_check(read_table(spark, root, "tracking_samples"))


def approx_distinct_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct sensors and seconds with data per match."""
    return q.approx_inventory(read_table(spark, root, "tracking_samples"))


def feed_latency_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate delivery-delay quantiles of the live feed per match."""
    use_utc(spark)
    d = feed_with_received(read_table(spark, root, "feed_records")).withColumn(
        "delay", (F.unix_micros("received") - F.unix_micros("ts")) / F.lit(1e6))
    qs = F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy)
    return (d.groupBy("match_id").agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
            .select("match_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))
