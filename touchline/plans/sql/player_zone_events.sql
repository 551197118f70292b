WITH f AS (
  SELECT f.* FROM flagged f JOIN roster r ON r.match_id = f.match_id AND r.object_id = f.object_id
  WHERE r.object_type IN (1, 2)),
l AS (
  SELECT *, lag(is_on_pitch, 1, 0) OVER w AS p0, lag(is_pitch_left, 1, -1) OVER w AS p1,
         lag(is_penalty_box_left, 1, 0) OVER w AS p2, lag(is_penalty_box_right, 1, 0) OVER w AS p3,
         lag(is_goal_left, 1, 0) OVER w AS p4, lag(is_goal_right, 1, 0) OVER w AS p5
  FROM f WINDOW w AS (PARTITION BY match_id, object_id ORDER BY ts, seq))
SELECT match_id, object_id, ts, seq, event_type, event_state FROM (
  SELECT match_id, object_id, ts, seq, 'ISONPITCH' AS event_type, is_on_pitch AS event_state, p0 AS b FROM l
  UNION ALL SELECT match_id, object_id, ts, seq, 'ISPITCHLEFT', is_pitch_left, p1 FROM l
  UNION ALL SELECT match_id, object_id, ts, seq, 'ISPENALTYBOXLEFT', is_penalty_box_left, p2 FROM l
  UNION ALL SELECT match_id, object_id, ts, seq, 'ISPENALTYBOXRIGHT', is_penalty_box_right, p3 FROM l
  UNION ALL SELECT match_id, object_id, ts, seq, 'ISGOALLEFT', is_goal_left, p4 FROM l
  UNION ALL SELECT match_id, object_id, ts, seq, 'ISGOALRIGHT', is_goal_right, p5 FROM l)
WHERE event_state <> b
