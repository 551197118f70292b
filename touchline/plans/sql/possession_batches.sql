SELECT match_id, ball_seq, ball_ts, object_id, batch_id, make_timestamptz(batch_id * 1000000) AS batch_start
FROM batched
