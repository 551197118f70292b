WITH s AS (
  SELECT s.*, (s.dt > 0 AND s.dt <= 1 AND s.speed >= 7 AND s.speed <= 12) AS fast
  FROM speeds s JOIN roster r ON r.match_id = s.match_id AND r.object_id = s.object_id
  WHERE r.object_type IN (1, 2) AND s.prev_ts IS NOT NULL),
g AS (
  SELECT *, sum(CASE WHEN fast THEN 0 ELSE 1 END) OVER (PARTITION BY match_id, object_id ORDER BY ts, seq
                                                       ROWS UNBOUNDED PRECEDING) AS grp
  FROM s),
runs AS (
  SELECT match_id, object_id, grp, arg_min(prev_ts, ts) AS start_ts, max(ts) AS end_ts,
         sum(distance) AS metres, max(speed) AS max_speed
  FROM g WHERE fast GROUP BY match_id, object_id, grp)
SELECT match_id, object_id, start_ts, end_ts, metres, max_speed
FROM runs WHERE epoch_us(end_ts) - epoch_us(start_ts) >= 1000000
