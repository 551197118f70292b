WITH c AS (
  SELECT c.match_id, c.object_id, r.object_type,
         lag(c.object_id) OVER w AS from_id, lag(r.object_type) OVER w AS from_type
  FROM changes c LEFT JOIN roster r ON r.match_id = c.match_id AND r.object_id = c.object_id
  WINDOW w AS (PARTITION BY c.match_id ORDER BY c.batch_id))
SELECT match_id, from_id, object_id AS to_id, count(*) AS passes
FROM c WHERE from_type = object_type AND object_type IN (1, 2) GROUP BY ALL
