"""The live keyed JSON feed: parsing, validation, quarantine and de-duplication.

Each record is (seq, record_key, payload, received). Payload field names match
case-insensitively and numbers may be bare or quoted, so the payload is parsed
to map<string, string> and each field is cast on its own; a typed ``from_json``
would silently null such values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.keys import KEY_PATTERN, object_key, split_object_key
from touchline.functions.payload import parse_payload, payload_field
from touchline.functions.timefmt import parse_event_time

FEED_FIELDS = ["ts", "x", "y", "z", "id", "matchid"]


def parse_feed(records: DataFrame) -> DataFrame:
    """Add typed payload fields, a validity flag and a quarantine reason."""
    m = F.col("_payload")
    raw = {f: payload_field(m, f) for f in FEED_FIELDS}
    d = (records.withColumn("_payload", parse_payload("payload"))
         .withColumn("ts", parse_event_time(raw["ts"]))
         .withColumn("x", raw["x"].try_cast("double"))
         .withColumn("y", raw["y"].try_cast("double"))
         .withColumn("z", raw["z"].try_cast("double"))
         .withColumn("object_id", raw["id"].try_cast("int"))
         .withColumn("match_id", raw["matchid"].try_cast("bigint")))
    missing = F.lit(False)
    for f in ["ts", "x", "y", "id", "matchid"]:
        missing = missing | raw[f].isNull()
    unparsable = (F.col("ts").isNull() | F.col("x").isNull() | F.col("y").isNull()
                  | F.col("object_id").isNull() | F.col("match_id").isNull())
    key_ok = F.col("record_key") == object_key("match_id", "object_id")
    reason = (F.when(m.isNull(), F.lit("malformed_payload"))
              .when(missing, F.lit("missing_field"))
              .when(unparsable, F.lit("unparsable_field"))
              .when(~F.coalesce(key_ok, F.lit(False)), F.lit("key_mismatch")))
    return d.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).drop("_payload")


def feed_quarantine(parsed: DataFrame) -> DataFrame:
    """Invalid records: the raw row and the reason."""
    return parsed.filter(~F.col("valid")).select("seq", "record_key", "payload", "received", "reason")


def valid_feed(parsed: DataFrame) -> DataFrame:
    """Valid records with typed fields (re-deliveries still present)."""
    return parsed.filter(F.col("valid")).drop("valid", "reason")


def drop_redeliveries(valid: DataFrame) -> DataFrame:
    """Keep the smallest seq among records with equal (record_key, payload)."""
    cols = [c for c in valid.columns if c not in ("record_key", "payload")]
    first = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("seq"))
    return (valid.groupBy("record_key", "payload").agg(first.alias("_r"))
            .select("record_key", "payload", *[F.col("_r").getField(c).alias(c) for c in cols]))


def first_deliveries(records: DataFrame) -> DataFrame:
    """One record per distinct (record_key, payload): the smallest seq.

    Validity depends on the key and payload alone, so removing re-deliveries
    before parsing is exact; the aggregate combines map-side, and every
    distinct record is then parsed once, in parallel after the shuffle.
    """
    first = F.min_by(F.struct("seq", "received"), F.col("seq"))
    return (records.groupBy("record_key", "payload").agg(first.alias("_r"))
            .select(F.col("_r.seq").alias("seq"), "record_key", "payload", F.col("_r.received").alias("received")))


def _valid_after_dedup() -> Column:
    # Referencing seq (an aggregate output) keeps the optimizer from pushing the
    # validity test below the de-duplication, where it would run before the shuffle.
    return F.when(F.col("seq").isNotNull(), F.col("valid")).otherwise(F.lit(False))


def feed_positions(records: DataFrame, zero_z: bool = False) -> DataFrame:
    """Valid, de-duplicated feed records as positions."""
    d = parse_feed(first_deliveries(records)).filter(_valid_after_dedup())
    z = F.coalesce(F.col("z"), F.lit(0.0)) if zero_z else F.col("z")
    return d.select("match_id", "object_id", "ts", "seq", "x", "y", z.alias("z"))


def feed_with_received(records: DataFrame) -> DataFrame:
    """Valid, de-duplicated feed records keeping their delivery time."""
    d = parse_feed(first_deliveries(records)).filter(_valid_after_dedup())
    return d.select("match_id", "object_id", "ts", "seq", "received")


def record_key_parts(records: DataFrame) -> DataFrame:
    """Key parts, payload ids and whether they agree, per record."""
    key_match, key_object = split_object_key("record_key")
    m = parse_payload("payload")
    pm = payload_field(m, "matchid").try_cast("bigint")
    po = payload_field(m, "id").try_cast("int")
    consistent = F.coalesce(
        key_match.isNotNull() & key_object.isNotNull() & pm.isNotNull() & po.isNotNull()
        & (key_match == pm) & (key_object == po), F.lit(False))
    return records.select("seq", key_match.alias("match_id"), key_object.alias("object_id"),
                          pm.alias("payload_match_id"), po.alias("payload_object_id"),
                          consistent.alias("consistent"))


def feed_event_times(records: DataFrame) -> DataFrame:
    """(seq, ts): the payload's event time, whatever its accepted format."""
    m = parse_payload("payload")
    return records.select("seq", parse_event_time(payload_field(m, "ts")).alias("ts"))


def record_match(records: DataFrame) -> DataFrame:
    """Match of a record: a well-formed key's match, else the payload's matchid."""
    key_match, _ = split_object_key("record_key")
    pm = payload_field(parse_payload("payload"), "matchid").try_cast("bigint")
    return records.withColumn("record_match_id", F.coalesce(key_match, pm))


__all__ = ["KEY_PATTERN", "parse_feed", "first_deliveries", "feed_quarantine", "valid_feed", "drop_redeliveries",
           "feed_positions", "feed_with_received", "record_key_parts", "feed_event_times",
           "record_match"]
