"""Keyed JSON records: (key, value) frames read as typed relations and written back.

Values are JSON objects whose field names may be in any case and whose
numbers may be quoted. Reading parses each value to map<string, string> and
casts every field of the target schema on its own, so a variant spelling or a
quoted number does not silently become null. Files carry one JSON line per
record; a message bus is a different ``format`` on the same frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from touchline.functions.payload import parse_payload, payload_field
from touchline.functions.timefmt import WIRE_FORMAT, format_event_time, parse_event_time


def keyed_json_source(records: DataFrame, schema: StructType, key: str = "key",
                      value: str = "value") -> DataFrame:
    """Typed relation from keyed JSON records; the key is kept as ``record_key``.

    Timestamp fields accept the feed's event-time formats; other fields are
    cast with ``try_cast`` (null when absent or unparsable).
    """
    m = parse_payload(value)
    cols = [F.col(key).alias("record_key")]
    for f in schema.fields:
        raw = payload_field(m, f.name.lower())
        typed = parse_event_time(raw) if isinstance(f.dataType, TimestampType) else raw.try_cast(f.dataType)
        cols.append(typed.alias(f.name))
    return records.select(*[c for c in records.columns if c not in (key, value)], *cols)


def keyed_json_records(df: DataFrame, key, columns: list[str] | None = None) -> DataFrame:
    """(key, value) records: ``key`` as text and the other columns as one JSON object.

    Timestamps are rendered in the feed's wire format.
    """
    k = F.col(key) if isinstance(key, str) else key
    columns = columns or [c for c in df.columns if not (isinstance(key, str) and c == key)]
    fields = [format_event_time(c, WIRE_FORMAT).alias(c) if isinstance(df.schema[c].dataType, TimestampType)
              else F.col(c) for c in columns]
    return df.select(k.cast("string").alias("key"), F.to_json(F.struct(*fields)).alias("value"))


def keyed_json_sink(df: DataFrame, key, path: str, order: list[str] | None = None,
                    columns: list[str] | None = None) -> None:
    """Write keyed records as JSON lines; each key's records are contiguous, in ``order``.

    A key with many records spans consecutive files.
    """
    k = F.col(key) if isinstance(key, str) else key
    staged = df.withColumn("_key", k.cast("string"))
    staged = staged.orderBy("_key", *(order or []))
    cols = columns or [c for c in df.columns if not (isinstance(key, str) and c == key)]
    keyed_json_records(staged, "_key", cols).write.mode("overwrite").json(path)
