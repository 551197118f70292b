SELECT match_id, object_id, ts, seq, x, y, z FROM kept
