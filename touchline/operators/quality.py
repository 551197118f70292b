"""Data-quality checks of the raw archive: gaps, repeats, late rows, paths, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.operators.tracks import CHUNK, with_previous

OFFSET_CHUNK_MS = 300_000
GRID_MS = 40           # sampling interval at 25 Hz
GAP_MS = 60            # consecutive offsets further apart than this are a gap
GLITCH_METRES = 200.0  # coordinates beyond this are sensor glitches
LATE_MS = 1000         # a row this far behind its match's leading offset is late


def distinct_samples(samples: DataFrame) -> DataFrame:
    """One row per seq (copies of a seq are identical)."""
    return samples.dropDuplicates(["seq"])


def track_gaps(samples: DataFrame) -> DataFrame:
    """Pairs of consecutive samples of a track more than 60 ms apart."""
    d = (distinct_samples(samples).select("match_id", "object_id", "offset_ms", "seq")
         .withColumn(CHUNK, F.floor(F.col("offset_ms") / F.lit(OFFSET_CHUNK_MS)).cast("long")))
    d = with_previous(d, ["offset_ms"], order=["offset_ms", "seq"])
    prev = F.col("prev1").getField("offset_ms")
    return (d.filter(F.col("offset_ms") - prev > F.lit(GAP_MS))
            .select("match_id", "object_id", prev.alias("from_offset_ms"),
                    F.col("offset_ms").alias("to_offset_ms"),
                    (F.round((F.col("offset_ms") - prev) / F.lit(float(GRID_MS))) - 1).cast("bigint").alias("missing")))


def track_quality_report(samples: DataFrame) -> DataFrame:
    """Per track: rows, repeats, repeated offsets, null coordinates, off-grid offsets, glitches."""
    per_seq = samples.groupBy("match_id", "object_id", "seq").agg(
        F.count(F.lit(1)).alias("copies"), F.first("offset_ms").alias("offset_ms"),
        F.first("x").alias("x"), F.first("y").alias("y"), F.first("z").alias("z"))

    def flag(cond):
        return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")

    per_offset = per_seq.groupBy("match_id", "object_id", "offset_ms").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("n"),
        flag(F.col("x").isNull() | F.col("y").isNull()).alias("null_xy"),
        flag(F.col("z").isNull()).alias("null_z"),
        flag((F.abs("x") > GLITCH_METRES) | (F.abs("y") > GLITCH_METRES)).alias("glitches"))
    return per_offset.groupBy("match_id", "object_id").agg(
        F.sum("rows").alias("rows"),
        (F.sum("rows") - F.sum("n")).alias("repeats"),
        F.sum("n").alias("samples"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("repeated_offsets"),
        F.sum("null_xy").alias("null_xy"), F.sum("null_z").alias("null_z"),
        F.sum(F.when(F.col("offset_ms") % GRID_MS != 0, F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("off_grid"),
        F.sum("glitches").alias("glitches"))


def roster_coverage(samples: DataFrame, roster: DataFrame) -> DataFrame:
    """Tracked-but-unrostered and rostered-but-untracked sensors per tracked match."""
    tracked = (samples.select("match_id", "object_id", "seq").dropDuplicates(["seq"])
               .groupBy("match_id", "object_id").agg(F.count(F.lit(1)).alias("samples")))
    r = roster.select("match_id", "object_id", F.lit(True).alias("_r"))
    both = tracked.withColumn("_t", F.lit(True)).join(r, ["match_id", "object_id"], "full_outer")
    matches = tracked.select("match_id").distinct()
    return (both.join(matches, "match_id", "left_semi")
            .select("match_id", "object_id", F.coalesce("_t", F.lit(False)).alias("tracked"),
                    F.coalesce("_r", F.lit(False)).alias("rostered"),
                    F.coalesce("samples", F.lit(0)).cast("bigint").alias("samples")))


def late_arrivals(samples: DataFrame, seq_chunk: int = 1_000_000) -> DataFrame:
    """Rows whose offset lies more than 1 s behind the largest offset of earlier-arrived rows.

    ``lead`` is a running maximum along arrival order (seq) per match, computed
    within seq chunks plus the maximum of all earlier chunks.
    """
    d = (distinct_samples(samples).select("match_id", "seq", "offset_ms")
         .withColumn(CHUNK, F.floor(F.col("seq") / F.lit(seq_chunk)).cast("long")))
    w = (Window.partitionBy("match_id", CHUNK).orderBy("seq")
         .rowsBetween(Window.unboundedPreceding, -1))
    d = d.withColumn("_within", F.max("offset_ms").over(w))
    chunks = d.groupBy("match_id", CHUNK).agg(F.max("offset_ms").alias("_m"))
    wc = Window.partitionBy("match_id").orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("match_id", CHUNK, F.max("_m").over(wc).alias("_before"))
    lead = F.greatest(F.col("_within"), F.col("_before"))
    lag = lead - F.col("offset_ms")
    late = lag > F.lit(LATE_MS)
    return (d.join(chunks, ["match_id", CHUNK], "left").withColumn("_lag", lag)
            .groupBy("match_id").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count(F.when(late, F.lit(1))).alias("late"),
                F.max(F.when(late, F.col("_lag"))).alias("max_lag_ms")))


def sample_path_check(samples: DataFrame) -> DataFrame:
    """Check each row's source path against its match and sensor."""
    parts = F.split(F.col("file_path"), r"[/\\]")
    last, parent, grand = (F.try_element_at(parts, F.lit(-1)), F.try_element_at(parts, F.lit(-2)),
                           F.try_element_at(parts, F.lit(-3)))
    n = F.size(parts)
    path_object = F.when(last.rlike(r"^[0-9]+\.(?i:csv)$"),
                         F.regexp_extract(last, r"^([0-9]+)\.", 1).try_cast("int"))
    path_group = F.when(n >= 2, parent)
    path_match = F.when((n >= 3) & grand.rlike(r"^m[0-9]+$"),
                        F.regexp_extract(grand, r"^m([0-9]+)$", 1).try_cast("bigint"))
    oid = F.col("object_id")
    expected = (F.when(oid == 200, F.lit("ball"))
                .when((oid >= 1) & (oid <= 99), F.lit("home"))
                .when((oid >= 101) & (oid <= 199), F.lit("away"))
                .otherwise(F.lit("other")))
    d = distinct_samples(samples).select(
        "seq", "match_id", "object_id", path_match.alias("path_match"),
        path_group.alias("path_group"), path_object.alias("path_object"), expected.alias("_expected"))
    ok = ((F.col("path_match") == F.col("match_id")) & (F.col("path_object") == F.col("object_id"))
          & (F.col("path_group") == F.col("_expected")))
    return d.select("seq", "path_match", "path_group", "path_object",
                    F.coalesce(ok, F.lit(False)).alias("ok"))


def approx_inventory(samples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per match: exact rows, approximate distinct sensors and seconds with data."""
    return samples.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("object_id", rsd).alias("sensors"),
        F.approx_count_distinct(F.floor(F.col("offset_ms") / F.lit(1000)), rsd).alias("seconds"))


def match_source_audit(samples: DataFrame, matches: DataFrame, roster: DataFrame, configs: DataFrame,
                       manifest: DataFrame) -> DataFrame:
    """What each source holds of every match, where they disagree, and whether the match can be processed.

    ``configs`` are the matches' property files and ``manifest`` their listed tracking files. A match is
    ready if it has samples, a kick-off, a pitch size and a ball in the roster.
    """
    loaded = samples.select("match_id", "object_id").distinct().withColumn("_loaded", F.lit(True))
    listed = manifest.select("match_id", "object_id").distinct().withColumn("_listed", F.lit(True))
    objects = loaded.join(listed, ["match_id", "object_id"], "full").groupBy("match_id").agg(
        F.count_if(F.col("_listed").isNull()).alias("unlisted"), F.count_if(F.col("_loaded").isNull()).alias("unloaded"))
    counted = samples.groupBy("match_id").agg(F.count_distinct("seq").alias("samples"))
    current = matches.select("match_id", F.struct("kickoff", "pitch_length", "pitch_width").alias("_current"))

    def differs(name: str):
        return F.when(F.col("_current").isNotNull(), ~F.col(name).eqNullSafe(F.col("_current")[name]))

    compared = configs.where("match_id is not null").join(current, "match_id", "left").groupBy("match_id").agg(
        F.bool_or(differs("kickoff")).alias("kickoff_differs"),
        F.bool_or(differs("pitch_length") | differs("pitch_width")).alias("pitch_differs"))
    balls = roster.where("object_type = 0").select("match_id").distinct().withColumn("_ball", F.lit(True))
    ready = F.col("samples").isNotNull() & F.col("_ball").isNotNull()
    for name in ("kickoff", "pitch_length", "pitch_width"):
        ready = ready & F.col("_current")[name].isNotNull()
    return (objects.join(counted, "match_id", "left").join(compared, "match_id", "full")
            .join(current, "match_id", "full").join(balls, "match_id", "left")
            .select("match_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("samples", "unlisted", "unloaded")),
                    "kickoff_differs", "pitch_differs", ready.alias("ready")))
