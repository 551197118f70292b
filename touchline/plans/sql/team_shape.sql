WITH l AS (
  SELECT match_id, object_type, object_id, epoch_us(ts) // 1000000 AS sec, x, y,
         row_number() OVER (PARTITION BY match_id, object_id, epoch_us(ts) // 1000000 ORDER BY ts DESC, seq DESC) AS k
  FROM players),
c AS (SELECT match_id, object_type AS team, sec, count(*) AS players, avg(x) AS cx, avg(y) AS cy
      FROM l WHERE k = 1 GROUP BY ALL)
SELECT c.match_id, c.team, make_timestamptz(c.sec * 1000000) AS second_start, c.players, c.cx, c.cy,
       sqrt(avg((l.x - c.cx) * (l.x - c.cx) + (l.y - c.cy) * (l.y - c.cy))) AS spread
FROM c JOIN l ON l.match_id = c.match_id AND l.object_type = c.team AND l.sec = c.sec AND l.k = 1
GROUP BY c.match_id, c.team, c.sec, c.players, c.cx, c.cy
