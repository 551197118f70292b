WITH b AS (
  SELECT *, (row_number() OVER (PARTITION BY match_id ORDER BY ball_ts, ball_seq) - 1) // 25 AS batch_id
  FROM nearest),
b2 AS (
  SELECT *, row_number() OVER (PARTITION BY match_id, batch_id ORDER BY ball_ts, ball_seq) AS pos,
         count(*) OVER (PARTITION BY match_id, batch_id) AS n FROM b),
c AS (SELECT match_id, batch_id, object_id, count(*) AS records, min(pos) AS first_pos
      FROM b2 GROUP BY match_id, batch_id, object_id),
l AS (SELECT match_id, batch_id, ts AS last_ts FROM b2 WHERE pos = n),
win AS (
  SELECT c.match_id, c.batch_id, c.object_id, l.last_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY match_id, batch_id ORDER BY records DESC, first_pos DESC) AS rn
        FROM c) c JOIN l ON l.match_id = c.match_id AND l.batch_id = c.batch_id
  WHERE c.rn = 1 AND c.records / 25.0 >= 0.5),
ch AS (
  SELECT * FROM (SELECT *, lag(object_id) OVER (PARTITION BY match_id ORDER BY batch_id) AS prev FROM win)
  WHERE prev IS NULL OR prev <> object_id)
SELECT ch.match_id, ch.last_ts AS ts, 'BallPossessionChange' AS event_type, ch.object_id,
       CAST(ch.match_id AS VARCHAR) || '.' || CAST(ch.object_id AS VARCHAR) AS object_key,
       r.name, r.alias, r.object_type
FROM ch JOIN roster r ON r.match_id = ch.match_id AND r.object_id = ch.object_id
