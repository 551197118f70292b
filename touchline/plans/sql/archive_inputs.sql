-- Shared definitions: current metadata, usable positions and the derived
-- relations most queries build on. Unreferenced definitions are not computed.
matches AS (
  SELECT match_id, kickoff, pitch_length, pitch_width
  FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY seq DESC) AS rn FROM match_log)
  WHERE rn = 1 AND NOT deleted
),
roster AS (
  SELECT match_id, object_id, name, alias, object_type
  FROM (SELECT *, row_number() OVER (PARTITION BY match_id, object_id ORDER BY seq DESC) AS rn FROM roster_log)
  WHERE rn = 1 AND NOT deleted
),
kept AS (
  SELECT DISTINCT s.match_id, s.object_id, s.seq, s.offset_ms, s.x, s.y, s.z,
         m.kickoff + to_milliseconds(s.offset_ms) AS ts, m.pitch_length, m.pitch_width
  FROM tracking_samples s JOIN matches m ON m.match_id = s.match_id
  WHERE s.x IS NOT NULL AND s.y IS NOT NULL
),
positions AS (
  SELECT match_id, object_id, ts, seq, x, y, coalesce(z, 0.0) AS z, offset_ms, pitch_length, pitch_width
  FROM kept
),
balls AS (
  SELECT p.* FROM positions p
  WHERE EXISTS (SELECT 1 FROM roster r WHERE r.match_id = p.match_id AND r.object_id = p.object_id
                AND r.object_type = 0)
),
players AS (
  SELECT p.*, r.object_type FROM positions p
  JOIN roster r ON r.match_id = p.match_id AND r.object_id = p.object_id AND r.object_type IN (1, 2)
),
flagged AS (
  SELECT *,
    CASE WHEN x > -pitch_length / 2 AND x < pitch_length / 2 AND y > -pitch_width / 2 AND y < pitch_width / 2
         THEN 1 ELSE 0 END AS is_on_pitch,
    CASE WHEN x < 0 THEN 1 ELSE 0 END AS is_pitch_left,
    CASE WHEN x > -pitch_length / 2 AND x < CAST(16.5 AS DOUBLE) - pitch_length / 2
          AND y > -CAST(20.16 AS DOUBLE) AND y < CAST(20.16 AS DOUBLE) THEN 1 ELSE 0 END AS is_penalty_box_left,
    CASE WHEN x > pitch_length / 2 - CAST(16.5 AS DOUBLE) AND x < pitch_length / 2
          AND y > -CAST(20.16 AS DOUBLE) AND y < CAST(20.16 AS DOUBLE) THEN 1 ELSE 0 END AS is_penalty_box_right,
    CASE WHEN x > -pitch_length / 2 - 2 AND x < -pitch_length / 2
          AND y > -CAST(3.66 AS DOUBLE) AND y < CAST(3.66 AS DOUBLE) THEN 1 ELSE 0 END AS is_goal_left,
    CASE WHEN x > pitch_length / 2 AND x < pitch_length / 2 + 2
          AND y > -CAST(3.66 AS DOUBLE) AND y < CAST(3.66 AS DOUBLE) THEN 1 ELSE 0 END AS is_goal_right
  FROM positions
),
ball_flags AS (
  SELECT f.* FROM flagged f
  WHERE EXISTS (SELECT 1 FROM roster r WHERE r.match_id = f.match_id AND r.object_id = f.object_id
                AND r.object_type = 0)
),
ball_flag_lags AS (
  SELECT *,
    lag(is_on_pitch, 1, 0) OVER w AS p0, lag(is_pitch_left, 1, -1) OVER w AS p1,
    lag(is_penalty_box_left, 1, 0) OVER w AS p2, lag(is_penalty_box_right, 1, 0) OVER w AS p3,
    lag(is_goal_left, 1, 0) OVER w AS p4, lag(is_goal_right, 1, 0) OVER w AS p5
  FROM ball_flags WINDOW w AS (PARTITION BY match_id, object_id ORDER BY ts, seq)
),
zone_events AS (
  SELECT match_id, ts, seq, event_type, object_id,
         CAST(match_id AS VARCHAR) || '.' || CAST(object_id AS VARCHAR) AS object_key, event_state
  FROM (
    SELECT match_id, ts, seq, object_id, 'ISONPITCH' AS event_type, is_on_pitch AS event_state, p0 AS b FROM ball_flag_lags
    UNION ALL SELECT match_id, ts, seq, object_id, 'ISPITCHLEFT', is_pitch_left, p1 FROM ball_flag_lags
    UNION ALL SELECT match_id, ts, seq, object_id, 'ISPENALTYBOXLEFT', is_penalty_box_left, p2 FROM ball_flag_lags
    UNION ALL SELECT match_id, ts, seq, object_id, 'ISPENALTYBOXRIGHT', is_penalty_box_right, p3 FROM ball_flag_lags
    UNION ALL SELECT match_id, ts, seq, object_id, 'ISGOALLEFT', is_goal_left, p4 FROM ball_flag_lags
    UNION ALL SELECT match_id, ts, seq, object_id, 'ISGOALRIGHT', is_goal_right, p5 FROM ball_flag_lags)
  WHERE event_state <> b
),
track_steps AS (
  SELECT *, (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 AS dt,
         sqrt((x - px) * (x - px) + (y - py) * (y - py) + (z - pz) * (z - pz)) AS distance
  FROM (SELECT *, lag(ts) OVER w AS prev_ts, lag(x) OVER w AS px, lag(y) OVER w AS py, lag(z) OVER w AS pz,
               row_number() OVER w AS rn
        FROM positions WINDOW w AS (PARTITION BY match_id, object_id ORDER BY ts, seq))
),
speeds AS (
  SELECT *, CASE WHEN dt > 0 THEN distance / dt END AS speed FROM track_steps
),
asof_objects AS (SELECT DISTINCT match_id, object_id FROM positions),
asof_union AS (
  SELECT match_id, object_id, ts, seq, 0 AS kind, seq AS sample_seq,
         CAST(NULL AS BIGINT) AS ball_seq, CAST(NULL AS TIMESTAMPTZ) AS ball_ts,
         CAST(NULL AS DOUBLE) AS bx, CAST(NULL AS DOUBLE) AS "by", CAST(NULL AS DOUBLE) AS bz
  FROM positions
  UNION ALL
  SELECT b.match_id, o.object_id, b.ts, b.seq, 1, CAST(NULL AS BIGINT), b.seq, b.ts, b.x, b.y, b.z
  FROM balls b JOIN asof_objects o ON o.match_id = b.match_id AND o.object_id <> b.object_id
),
asof_filled AS (
  SELECT *, last_value(sample_seq IGNORE NULLS) OVER (
           PARTITION BY match_id, object_id ORDER BY ts, seq, kind
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS latest_seq
  FROM asof_union
),
pairs AS (
  SELECT f.match_id, f.ball_seq, f.ball_ts, f.bx, f."by", f.bz, p.object_id, p.ts, p.seq, p.x, p.y, p.z
  FROM asof_filled f JOIN positions p ON p.seq = f.latest_seq AND p.match_id = f.match_id
       AND p.object_id = f.object_id
  WHERE f.kind = 1
),
near AS (
  SELECT *, sqrt((bx - x) * (bx - x) + ("by" - y) * ("by" - y) + (bz - z) * (bz - z)) AS distance FROM pairs
),
nearest AS (
  SELECT match_id, object_id, ts, seq, x, y, z, ball_ts, ball_seq, distance
  FROM (SELECT *, row_number() OVER (PARTITION BY match_id, ball_seq ORDER BY distance, object_id) AS rn
        FROM near WHERE distance < 3.0)
  WHERE rn = 1
),
batched AS (
  SELECT *, epoch_us(ball_ts) // 1000000 AS batch_id,
         row_number() OVER (PARTITION BY match_id, epoch_us(ball_ts) // 1000000 ORDER BY ball_ts, ball_seq) AS pos,
         count(*) OVER (PARTITION BY match_id, epoch_us(ball_ts) // 1000000) AS batch_records
  FROM nearest
),
batch_counts AS (
  SELECT match_id, batch_id, object_id, count(*) AS records, min(pos) AS first_pos,
         any_value(batch_records) AS batch_records
  FROM batched GROUP BY match_id, batch_id, object_id
),
batch_last AS (
  SELECT match_id, batch_id, ts AS last_ts FROM batched WHERE pos = batch_records
),
winners AS (
  SELECT c.match_id, c.batch_id, c.object_id, c.records, l.last_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY match_id, batch_id ORDER BY records DESC, first_pos DESC) AS rn
        FROM batch_counts) c
  JOIN batch_last l ON l.match_id = c.match_id AND l.batch_id = c.batch_id
  WHERE c.rn = 1 AND c.records / 25.0 >= 0.5
),
changes AS (
  SELECT match_id, last_ts AS ts, 'BallPossessionChange' AS event_type, object_id,
         CAST(match_id AS VARCHAR) || '.' || CAST(object_id AS VARCHAR) AS object_key, batch_id
  FROM (SELECT *, lag(object_id) OVER (PARTITION BY match_id ORDER BY batch_id) AS prev FROM winners)
  WHERE prev IS NULL OR prev <> object_id
),
possession_events AS (
  SELECT c.match_id, c.ts, c.event_type, c.object_id, c.object_key, r.name, r.alias, r.object_type
  FROM changes c JOIN roster r ON r.match_id = c.match_id AND r.object_id = c.object_id
)
