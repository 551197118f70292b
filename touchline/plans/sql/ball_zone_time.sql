WITH n AS (
  SELECT *, (epoch_us(lead(ts) OVER (PARTITION BY match_id, object_id ORDER BY ts, seq)) - epoch_us(ts)) / 1e6 AS iv
  FROM ball_flags),
h AS (SELECT *, CASE WHEN iv <= 1 THEN iv ELSE 0.0 END AS held FROM n)
SELECT match_id, zone, sum(s) AS seconds FROM (
  SELECT match_id, 'is_on_pitch' AS zone, CASE WHEN is_on_pitch = 1 THEN coalesce(held, 0.0) ELSE 0.0 END AS s FROM h
  UNION ALL SELECT match_id, 'is_pitch_left', CASE WHEN is_pitch_left = 1 THEN coalesce(held, 0.0) ELSE 0.0 END FROM h
  UNION ALL SELECT match_id, 'is_penalty_box_left', CASE WHEN is_penalty_box_left = 1 THEN coalesce(held, 0.0) ELSE 0.0 END FROM h
  UNION ALL SELECT match_id, 'is_penalty_box_right', CASE WHEN is_penalty_box_right = 1 THEN coalesce(held, 0.0) ELSE 0.0 END FROM h
  UNION ALL SELECT match_id, 'is_goal_left', CASE WHEN is_goal_left = 1 THEN coalesce(held, 0.0) ELSE 0.0 END FROM h
  UNION ALL SELECT match_id, 'is_goal_right', CASE WHEN is_goal_right = 1 THEN coalesce(held, 0.0) ELSE 0.0 END FROM h)
GROUP BY match_id, zone
