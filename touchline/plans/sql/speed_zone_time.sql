WITH s AS (
  SELECT s.*, CASE WHEN speed < 2 THEN 'walk' WHEN speed < 4 THEN 'jog' WHEN speed < 5.5 THEN 'run'
                   WHEN speed < 7 THEN 'high' ELSE 'sprint' END AS band
  FROM speeds s JOIN roster r ON r.match_id = s.match_id AND r.object_id = s.object_id
  WHERE r.object_type IN (1, 2) AND s.dt > 0 AND s.dt <= 1 AND s.speed <= 12)
SELECT match_id, object_id, band, sum(dt) AS seconds FROM s GROUP BY ALL HAVING sum(dt) > 0
