SELECT match_id, ball_seq, ball_ts, bx, "by", bz, object_id, ts, seq, x, y, z FROM pairs
