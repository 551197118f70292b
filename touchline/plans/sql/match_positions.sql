SELECT match_id, object_id, ts, seq, x, y, z FROM positions WHERE match_id IN (19990001)
