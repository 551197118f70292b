SELECT DISTINCT s.match_id, s.object_id, s.seq, s.offset_ms, m.kickoff + to_milliseconds(s.offset_ms) AS ts,
       s.x, s.y, s.z
FROM tracking_samples s JOIN matches m ON m.match_id = s.match_id
