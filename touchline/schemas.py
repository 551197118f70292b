"""Explicit schemas of every input table and of the main derived relations."""

from pyspark.sql.types import (
    BooleanType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)


def _schema(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


TRACKING_SAMPLES = _schema(
    ("match_id", LongType()), ("seq", LongType()), ("offset_ms", LongType()),
    ("object_id", IntegerType()), ("x", DoubleType()), ("y", DoubleType()),
    ("z", DoubleType()), ("file_path", StringType()))

FEED_RECORDS = _schema(
    ("seq", LongType()), ("record_key", StringType()), ("payload", StringType()),
    ("received", TimestampType()))

MATCH_PROPERTIES = _schema(("file_path", StringType()), ("body", StringType()))

MATCH_LOG = _schema(
    ("seq", LongType()), ("match_id", LongType()), ("kickoff", TimestampType()),
    ("pitch_length", DoubleType()), ("pitch_width", DoubleType()),
    ("deleted", BooleanType()), ("logged_at", TimestampType()))

ROSTER_LOG = _schema(
    ("seq", LongType()), ("match_id", LongType()), ("object_id", IntegerType()),
    ("name", StringType()), ("alias", StringType()), ("object_type", IntegerType()),
    ("deleted", BooleanType()), ("logged_at", TimestampType()))

ARCHIVE_FILES = _schema(
    ("path", StringType()), ("size_bytes", LongType()), ("modified", TimestampType()))

TABLE_SCHEMAS = {
    "tracking_samples": TRACKING_SAMPLES,
    "feed_records": FEED_RECORDS,
    "match_properties": MATCH_PROPERTIES,
    "match_log": MATCH_LOG,
    "roster_log": ROSTER_LOG,
    "archive_files": ARCHIVE_FILES,
}

# Per-object CSV of the match archive: Timestamp (ms since kick-off), X, Y, Z, ID.
TRACKING_CSV = _schema(
    ("Timestamp", LongType()), ("X", DoubleType()), ("Y", DoubleType()),
    ("Z", DoubleType()), ("ID", IntegerType()))

POSITIONS = _schema(
    ("match_id", LongType()), ("object_id", IntegerType()), ("ts", TimestampType()),
    ("seq", LongType()), ("x", DoubleType()), ("y", DoubleType()), ("z", DoubleType()))

MATCHES = _schema(
    ("match_id", LongType()), ("kickoff", TimestampType()),
    ("pitch_length", DoubleType()), ("pitch_width", DoubleType()))

ROSTER = _schema(
    ("match_id", LongType()), ("object_id", IntegerType()), ("name", StringType()),
    ("alias", StringType()), ("object_type", IntegerType()))

POSITION_COLUMNS = ["match_id", "object_id", "ts", "seq", "x", "y", "z"]
