"""Loose JSON payloads: field names in any case, numbers bare or quoted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_payload(text) -> Column:
    """The payload as map<string, string> (raw text of each value); null if malformed."""
    t = F.col(text) if isinstance(text, str) else text
    return F.from_json(t, "map<string,string>")


def payload_field(payload_map, name: str) -> Column:
    """Raw text of the first field whose name equals ``name`` ignoring case."""
    m = F.col(payload_map) if isinstance(payload_map, str) else payload_map
    hits = F.filter(F.map_entries(m), lambda e: F.lower(e.getField("key")) == F.lit(name))
    return F.get(hits, 0).getField("value")
