"""Column expressions shared by the operators; all run inside the JVM."""

from touchline.functions.geometry import distance_2d, distance_3d, in_rect, in_box
from touchline.functions.keys import object_key, split_object_key
from touchline.functions.timefmt import (
    WIRE_FORMAT, elapsed_seconds, event_time_from_offset, format_event_time,
    parse_event_time,
)
from touchline.functions.payload import payload_field, parse_payload

__all__ = [
    "distance_2d", "distance_3d", "in_rect", "in_box", "object_key", "split_object_key",
    "WIRE_FORMAT", "elapsed_seconds",
    "parse_event_time", "payload_field", "parse_payload",
]
