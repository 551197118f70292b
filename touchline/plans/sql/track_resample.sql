WITH o AS (
  SELECT match_id, object_id, offset_ms, arg_max(x, seq) AS x, arg_max(y, seq) AS y, arg_max(z, seq) AS z
  FROM positions GROUP BY match_id, object_id, offset_ms),
l AS (
  SELECT *, lag(offset_ms) OVER w AS po, lag(x) OVER w AS px, lag(y) OVER w AS py, lag(z) OVER w AS pz
  FROM o WINDOW w AS (PARTITION BY match_id, object_id ORDER BY offset_ms)),
g AS (
  SELECT l.*, unnest(range((po // 40 + 1) * 40, offset_ms, 40)) AS gp
  FROM l WHERE po IS NOT NULL AND offset_ms - po <= 200)
SELECT match_id, object_id, offset_ms, x, y, z, false AS filled FROM o WHERE offset_ms % 40 = 0
UNION ALL
SELECT match_id, object_id, gp AS offset_ms,
       px + (x - px) * (gp - po) / (offset_ms - po), py + (y - py) * (gp - po) / (offset_ms - po),
       pz + (z - pz) * (gp - po) / (offset_ms - po), true
FROM g
