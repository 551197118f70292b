SELECT f.match_id, f.object_id, f.ts, f.seq, f.x, f.y, r.name, f.is_on_pitch, f.is_pitch_left,
       f.is_penalty_box_left, f.is_penalty_box_right, f.is_goal_left, f.is_goal_right
FROM flagged f JOIN roster r ON r.match_id = f.match_id AND r.object_id = f.object_id AND r.object_type = 0
