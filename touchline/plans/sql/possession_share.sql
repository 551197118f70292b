WITH w AS (
  SELECT w.match_id, CASE WHEN r.object_type IN (1, 2) THEN r.object_type END AS team
  FROM winners w LEFT JOIN roster r ON r.match_id = w.match_id AND r.object_id = w.object_id),
c AS (SELECT match_id, team, count(*) AS batches FROM w GROUP BY ALL)
SELECT match_id, team, batches, batches / sum(batches) OVER (PARTITION BY match_id) AS share FROM c
