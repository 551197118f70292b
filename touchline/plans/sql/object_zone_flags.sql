SELECT match_id, object_id, ts, seq, x, y, is_on_pitch, is_pitch_left, is_penalty_box_left,
       is_penalty_box_right, is_goal_left, is_goal_right
FROM flagged
