SELECT match_id, speed AS max_speed, ts
FROM (SELECT s.*, row_number() OVER (PARTITION BY s.match_id ORDER BY s.speed DESC, s.ts, s.seq) AS k
      FROM speeds s JOIN roster r ON r.match_id = s.match_id AND r.object_id = s.object_id
      WHERE r.object_type = 0 AND s.dt > 0 AND s.dt <= 1 AND s.speed <= 45)
WHERE k = 1
