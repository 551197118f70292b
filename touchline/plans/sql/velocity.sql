SELECT match_id, object_id, ts, seq, dt, speed AS velocity FROM speeds
