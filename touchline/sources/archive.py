"""The match archive: per-object tracking CSVs, property files, file listings.

Positions are the archive's usable samples with absolute event times. The
builder shuffles once, by (match, object, time chunk), removing repeated rows
in the same exchange that the track windows downstream reuse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.timefmt import event_time_from_offset
from touchline.operators.tracks import CHUNK, time_chunk
from touchline.schemas import TRACKING_CSV

GROUPS = ["home", "away", "ball", "other"]
_SEP = r"[/\\]"


def _path_parts(path: Column):
    parts = F.split(path, _SEP)
    return (F.try_element_at(parts, F.lit(-1)), F.try_element_at(parts, F.lit(-2)),
            F.try_element_at(parts, F.lit(-3)))


def parse_tracking_path(path) -> tuple[Column, Column, Column]:
    """(match_id, file_group, object_id) of '.../m<match>/<group>/<id>.csv', else nulls.

    The file name must be digits with a '.csv' extension in any case, the
    parent folder one of home, away, ball, other, the grandparent 'm<digits>'.
    """
    p = F.col(path) if isinstance(path, str) else path
    last, parent, grand = _path_parts(p)
    stem_ok = last.rlike(r"^[0-9]+\.(?i:csv)$")
    group_ok = parent.isin(*GROUPS)
    match_ok = grand.rlike(r"^m[0-9]+$")
    ok = stem_ok & group_ok & match_ok
    match_id = F.when(ok, F.regexp_extract(grand, r"^m([0-9]+)$", 1).try_cast("bigint"))
    object_id = F.when(ok, F.regexp_extract(last, r"^([0-9]+)\.", 1).try_cast("int"))
    return match_id, F.when(ok, parent), object_id


def tracking_file_manifest(files: DataFrame) -> DataFrame:
    """One row per tracking file of an archive listing (path, size_bytes, ...)."""
    match_id, group, object_id = parse_tracking_path("path")
    return (files.select("path", match_id.alias("match_id"), group.alias("file_group"),
                         object_id.alias("object_id"), "size_bytes")
            .filter(F.col("match_id").isNotNull()))


def manifest_counts(manifest: DataFrame) -> DataFrame:
    """Tracking files per (match, group), plus a total per match (group null)."""
    # One pass: the rollup's (match, group) and (match) levels; the grand total is dropped.
    # Tracking files always have a match and a group, so a null group marks the match total.
    return (manifest.rollup("match_id", "file_group").agg(F.count(F.lit(1)).alias("files"))
            .filter(F.col("match_id").isNotNull())
            .select("match_id", "file_group", "files"))


def list_archive(spark: SparkSession, root: str) -> DataFrame:
    """List every file below ``root`` as (path, size_bytes, modified).

    Only file metadata is read; file contents are pruned from the scan.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
            .select(F.col("path"), F.col("length").alias("size_bytes"),
                    F.col("modificationTime").alias("modified")))


def read_property_files(spark: SparkSession, glob: str) -> DataFrame:
    """(file_path, body): the whole text of each match property file."""
    return (spark.read.text(glob, wholetext=True)
            .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("body")))


PROPERTY_PREFIX = "TrackMeta.match."


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def property_value(body: Column, key: str) -> Column:
    """Value of the first non-comment line ``<prefix><key> = value`` of a property text.

    The key is compared after trimming; the value is trimmed and one pair of
    surrounding double quotes is removed. Null when the key is absent.
    """
    text = F.regexp_replace(body, r"^\uFEFF", "")
    lines = F.split(text, r"\r?\n")
    full_key = PROPERTY_PREFIX + key
    hits = F.filter(lines, lambda l: (~l.startswith("#")) & (F.instr(l, "=") > 0)
                    & (_trimmed(F.substring_index(l, "=", 1)) == F.lit(full_key)))
    first = F.get(hits, 0)
    raw = _trimmed(F.substr(first, F.instr(first, "=") + F.lit(1)))
    return F.regexp_replace(raw, r'^"(.*)"$', "$1")


def match_config_scan(properties: DataFrame) -> DataFrame:
    """One row per property file: match id, kick-off (UTC), pitch length and width."""
    body = F.col("body")
    date, time = property_value(body, "dtDate"), property_value(body, "dtTime")
    kickoff = F.when(date.rlike(r"^\d{4}-\d{2}-\d{2}$") & time.rlike(r"^\d{2}:\d{2}:\d{2}$"),
                     F.try_to_timestamp(F.concat(date, F.lit(" "), time, F.lit("Z")),
                                        F.lit("yyyy-MM-dd HH:mm:ssX")))
    return properties.select(
        "file_path",
        property_value(body, "iId").try_cast("bigint").alias("match_id"),
        kickoff.alias("kickoff"),
        property_value(body, "fPitchXSizeMeters").try_cast("double").alias("pitch_length"),
        property_value(body, "fPitchYSizeMeters").try_cast("double").alias("pitch_width"))


def _bytes_before(files: DataFrame) -> DataFrame:
    """Each file's number of bytes in all files before it, in order of path.

    Sizes are summed within a folder and then over folders, so no task orders the whole listing.
    """
    folder = F.regexp_extract("file_path", r"^(.*)[/\\\\]", 1)
    files = files.withColumn("_folder", folder)
    earlier = Window.partitionBy("_folder").orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1)
    folders = files.groupBy("_folder").agg(F.sum("file_size").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_folder").rowsBetween(Window.unboundedPreceding, -1))
    return (files.withColumn("_within", F.coalesce(F.sum("file_size").over(earlier), F.lit(0)))
            .join(folders.select("_folder", F.coalesce(before, F.lit(0)).alias("_before")), "_folder")
            .select(F.col("file_path").alias("_file"), (F.col("_before") + F.col("_within")).alias("_bytes_before")))


def tracking_csv_scan(spark: SparkSession, glob: str) -> DataFrame:
    """Read per-object tracking CSVs into the samples layout.

    ``seq`` is unique and follows the order of lines: it adds the bytes of all files before, the
    start of the line's split, and the line's place in the split. A split has at least as many bytes as lines,
    so a file read in several splits keeps its order, and reruns agree while no file changes.
    """
    raw = (spark.read.schema(TRACKING_CSV).option("header", "true").csv(glob)
           .select("*", "_metadata.file_path", F.col("_metadata.file_block_start").alias("_start"))
           .withColumn("_read", F.monotonically_increasing_id()))
    place = F.row_number().over(Window.partitionBy("file_path", "_start").orderBy("_read"))
    sizes = spark.read.format("binaryFile").load(glob).select("_metadata.file_path", "_metadata.file_size")
    lines = raw.withColumn("_place", place).join(_bytes_before(sizes), F.col("file_path") == F.col("_file"))
    match_id, _, _ = parse_tracking_path("file_path")
    return lines.select(
        match_id.alias("match_id"), (F.col("_bytes_before") + F.col("_start") + F.col("_place")).alias("seq"),
        F.col("Timestamp").alias("offset_ms"), F.col("ID").alias("object_id"),
        F.col("X").alias("x"), F.col("Y").alias("y"), F.col("Z").alias("z"), "file_path")


def _with_kickoff(samples: DataFrame, matches: DataFrame) -> DataFrame:
    m = matches.select("match_id", "kickoff", "pitch_length", "pitch_width")
    return samples.join(m, "match_id", "inner")


def archive_positions(samples: DataFrame, matches: DataFrame, zero_z: bool = True,
                      keep_pitch: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Usable archive samples as positions(match_id, object_id, ts, seq, x, y, z).

    A sample is usable if its match is current and x and y are present; copies
    of a seq count once; ``ts`` is kick-off plus the offset. With ``zero_z`` a
    missing height reads as 0; ``extra`` names further columns to keep. The result is hash-partitioned by
    (match_id, object_id, time chunk) and carries the chunk column, which the
    track helpers reuse without another shuffle.
    """
    kept = (_with_kickoff(samples.filter(F.col("x").isNotNull() & F.col("y").isNotNull()), matches)
            .withColumn("ts", event_time_from_offset("kickoff", "offset_ms")))
    if zero_z:
        kept = kept.withColumn("z", F.coalesce(F.col("z"), F.lit(0.0)))
    kept = kept.withColumn(CHUNK, time_chunk("ts"))
    cols = ["match_id", "object_id", "ts", "seq", "x", "y", "z", "offset_ms", CHUNK, *extra]
    if keep_pitch:
        cols += ["pitch_length", "pitch_width"]
    return (kept.select(*cols)
            .repartition("match_id", "object_id", CHUNK)
            .dropDuplicates(["match_id", "object_id", CHUNK, "seq"]))


def archive_quarantine(samples: DataFrame, matches: DataFrame) -> DataFrame:
    """Archive rows that cannot become positions, one per seq, with a reason."""
    known = matches.select("match_id", F.lit(True).alias("_known"))
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_match"))
              .when(F.col("x").isNull() | F.col("y").isNull(), F.lit("null_xy")))
    return (samples.join(known, "match_id", "left").withColumn("reason", reason)
            .filter(F.col("reason").isNotNull()).drop("_known")
            .dropDuplicates(["seq"]))


def archive_ingest(samples: DataFrame, matches: DataFrame) -> DataFrame:
    """The typed positions table: z copied as read (null stays null)."""
    return archive_positions(samples, matches, zero_z=False).select(
        "match_id", "object_id", "ts", "seq", "x", "y", "z")


def append_positions(positions: DataFrame, path: str, keys: list[str]) -> None:
    """Add the positions whose keys a table partitioned by match does not hold yet."""
    spark = positions.sparkSession
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        held = spark.read.schema(positions.schema).parquet(path).select(*keys)
        positions = positions.join(held, keys, "left_anti")
    positions.write.mode("append").partitionBy("match_id").parquet(path)


def write_positions(positions: DataFrame, path: str) -> None:
    """Write positions partitioned by match; a rerun replaces the same partitions."""
    (positions.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("match_id").parquet(path))
