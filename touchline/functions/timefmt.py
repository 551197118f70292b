"""Event-time parsing, rendering and arithmetic.

Event times are UTC wall time. Parsing appends an explicit zero offset, so the
result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed's wire format for event times (six fraction digits, no zone).
WIRE_FORMAT = "yyyy.MM.dd'T'HH:mm:ss.SSSSSS"

# Accepted event-time texts, each matched against the whole value:
#   yyyy.MM.dd'T'HH:mm:ss.SSSSSS   yyyy-MM-dd'T'HH:mm:ss.SSSSSS
#   yyyy.MM.dd'T'HH:mm:ss.SSS      yyyy.MM.dd'T'HH:mm:ss'Z'
_DOTTED = r"^\d{4}\.\d{2}\.\d{2}T\d{2}:\d{2}:\d{2}(\.\d{6}|\.\d{3}|Z)$"
_DASHED = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}$"


def parse_event_time(text) -> Column:
    """Timestamp of an event-time text in any accepted format, else null."""
    t = F.col(text) if isinstance(text, str) else text
    accepted = t.rlike(_DOTTED) | t.rlike(_DASHED)
    canonical = F.regexp_replace(
        F.regexp_replace(t, r"^(\d{4})[.-](\d{2})[.-](\d{2})T", "$1-$2-$3 "), "Z$", "")
    parsed = F.try_to_timestamp(F.concat(canonical, F.lit("Z")),
                                F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]X"))
    return F.when(accepted, parsed)


def format_event_time(ts, pattern: str = WIRE_FORMAT) -> Column:
    """Render a timestamp in the session time zone (UTC for these jobs)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, pattern)


def event_time_from_offset(kickoff, offset_ms) -> Column:
    """Absolute event time: kick-off plus a millisecond offset."""
    k = F.col(kickoff) if isinstance(kickoff, str) else kickoff
    o = F.col(offset_ms) if isinstance(offset_ms, str) else offset_ms
    return F.timestamp_micros(F.unix_micros(k) + o * F.lit(1000))


def elapsed_seconds(new, old, subsecond_only: bool = False) -> Column:
    """Seconds from ``old`` to ``new``.

    With ``subsecond_only`` only the microsecond part of the elapsed time is
    kept (modulo one second, always in [0, 1)), as legacy live records were computed.
    """
    n = F.col(new) if isinstance(new, str) else new
    o = F.col(old) if isinstance(old, str) else old
    micros = F.unix_micros(n) - F.unix_micros(o)
    if subsecond_only:
        micros = F.pmod(micros, F.lit(1_000_000))
    return micros / F.lit(1e6)
