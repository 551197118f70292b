"""Record keys of the form '<match_id>.<object_id>'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_PATTERN = r"^([0-9]+)\.([0-9]+)$"


def object_key(match_id="match_id", object_id="object_id") -> Column:
    """'<match_id>.<object_id>' from the two id columns."""
    m = F.col(match_id) if isinstance(match_id, str) else match_id
    o = F.col(object_id) if isinstance(object_id, str) else object_id
    return F.concat_ws(".", m.cast("string"), o.cast("string"))


def split_object_key(key) -> tuple[Column, Column]:
    """(match_id bigint, object_id int) of a well-formed key, else nulls."""
    k = F.col(key) if isinstance(key, str) else key
    ok = k.rlike(KEY_PATTERN)
    match_id = F.when(ok, F.regexp_extract(k, KEY_PATTERN, 1).try_cast("bigint"))
    object_id = F.when(ok, F.regexp_extract(k, KEY_PATTERN, 2).try_cast("int"))
    return match_id, object_id
