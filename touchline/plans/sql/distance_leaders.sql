WITH d AS (
  SELECT s.match_id, s.object_id,
         coalesce(sum(CASE WHEN dt > 0 AND dt <= 1 AND speed <= 12 THEN distance END), 0.0) AS metres
  FROM speeds s JOIN roster r ON r.match_id = s.match_id AND r.object_id = s.object_id
  WHERE r.object_type IN (1, 2) GROUP BY ALL)
SELECT match_id, CAST(k AS INTEGER) AS rank, object_id, metres
FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY metres DESC, object_id) AS k FROM d)
WHERE k <= 3
