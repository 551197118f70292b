SELECT match_id, ball_seq, ball_ts, object_id, ts, seq, distance FROM near WHERE distance < 3.0
