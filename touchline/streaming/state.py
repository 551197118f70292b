"""Stateful stream functions for ``applyInPandasWithState``.

Rows reach a group unsorted and spread over micro-batches. All times are microseconds since the epoch (``ts_us``).
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Ship this module's functions to Python workers by value, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ------------------------------------------------------------ latest position
LATEST_IN = ["ts_us", "seq", "h", "x", "y", "z"]
LATEST_STATE = "ts_us bigint, seq bigint, x double, y double, z double, copies array<bigint>"
LATEST_OUT = "match_id bigint, object_id int, ts_us bigint, seq bigint, x double, y double, z double"


def latest_position_state(key, pdfs, state):
    """The sample with the largest (ts, seq) of one track.

    The hashes of all samples at the latest time are kept, so a copy of any of them that comes later changes nothing.
    """
    best = tuple(state.get) if state.exists else None
    rows = []
    new = pd.concat([p[LATEST_IN] for p in pdfs], ignore_index=True)
    if best is not None:
        new = new[(new["ts_us"] > best[0]) | (new["ts_us"] == best[0]) & ~new["h"].isin(best[5])]
    if len(new):
        new = new[new["ts_us"] == new["ts_us"].max()].sort_values("seq", kind="stable").drop_duplicates("h", keep="first")
        last, copies = new.iloc[-1], new["h"].tolist()
        if best is not None and best[0] == int(last["ts_us"]):
            copies += best[5]
        if best is None or (int(last["ts_us"]), int(last["seq"])) > best[:2]:
            best = (int(last["ts_us"]), int(last["seq"]), float(last["x"]), float(last["y"]), float(last["z"]), copies)
            rows = [(int(key[0]), int(key[1]), *best[:5])]
        else:
            best = (*best[:5], copies)
        state.update(best)
    frame = pd.DataFrame(rows, columns=["match_id", "object_id", "ts_us", "seq", "x", "y", "z"])
    yield frame.astype({"match_id": "int64", "object_id": "int32", "ts_us": "int64", "seq": "int64"})


# -------------------------------------------------------------- feed health
HEALTH_IN = ["seq", "valid", "h", "ts_us"]
HEALTH_STATE = ("total bigint, invalid bigint, redelivered bigint, late bigint, max_ts bigint, "
                "seen binary")
HEALTH_OUT = "match_id bigint, total bigint, invalid bigint, redelivered bigint, late bigint"
LATE_US = 10_000_000


def feed_health_state(key, pdfs, state):
    """Running counts of one match's feed records, in arrival (seq) order.

    The hashes of all valid payloads of the match are kept, 8 bytes each, as a copy may arrive at any time.
    """
    match_id = key[0]
    parts = [p[HEALTH_IN] for p in pdfs if len(p)]
    if state.exists:
        total, invalid, redelivered, late, max_ts, seen = state.get
        seen = np.frombuffer(bytes(seen), np.int64)
    else:
        total = invalid = redelivered = late = 0
        max_ts, seen = None, np.zeros(0, np.int64)
    if parts:
        new = pd.concat(parts, ignore_index=True).sort_values("seq", kind="stable")
        valid = new[new["valid"].fillna(False).astype(bool)]
        total += len(new)
        invalid += len(new) - len(valid)
        if len(valid):
            h = valid["h"].to_numpy(np.int64)
            ts = valid["ts_us"].to_numpy(np.int64)
            again = pd.Series(h).duplicated(keep="first").to_numpy() | np.isin(h, seen)
            redelivered += int(again.sum())
            # the largest event time among earlier valid records, carried in from the state
            before = np.maximum.accumulate(ts)
            before = np.concatenate([[np.iinfo(np.int64).min], before[:-1]])
            if max_ts is not None:
                before = np.maximum(before, max_ts)
            has_before = np.arange(len(ts)) > 0 if max_ts is None else np.ones(len(ts), bool)
            late += int((has_before & (ts < before - LATE_US)).sum())
            seen = np.union1d(seen, h)
            max_ts = int(ts.max()) if max_ts is None else max(int(max_ts), int(ts.max()))
    state.update((total, invalid, redelivered, late, max_ts, seen.tobytes()))
    frame = pd.DataFrame({"match_id": pd.array([match_id], dtype="Int64"), "total": [total],
                          "invalid": [invalid], "redelivered": [redelivered], "late": [late]})
    yield frame.astype({"total": "int64", "invalid": "int64", "redelivered": "int64", "late": "int64"})
