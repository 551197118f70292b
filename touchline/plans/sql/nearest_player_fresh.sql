SELECT match_id, object_id, ts, seq, x, y, z, ball_ts, ball_seq, distance
FROM (SELECT *, row_number() OVER (PARTITION BY match_id, ball_seq ORDER BY distance, object_id) AS rn
      FROM near WHERE distance < 3.0 AND epoch_us(ball_ts) - epoch_us(ts) <= 1000000)
WHERE rn = 1
