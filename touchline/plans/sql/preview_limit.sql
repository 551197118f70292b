SELECT match_id, object_id, ts, seq, x, y, z FROM positions ORDER BY ts, seq LIMIT 100
