SELECT match_id, object_id, ts, seq, x, y, z, CAST(rn AS INTEGER) AS rank FROM track_steps WHERE rn <= 2000
