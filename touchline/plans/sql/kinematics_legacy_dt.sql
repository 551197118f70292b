WITH s AS (
  SELECT *, ((epoch_us(ts) - epoch_us(prev_ts)) % 1000000 + 1000000) % 1000000 / 1e6 AS ldt FROM track_steps),
w AS (
  SELECT *, lag(ldt) OVER t AS pdt, lag(distance) OVER t AS pdist
  FROM s WINDOW t AS (PARTITION BY match_id, object_id ORDER BY ts, seq))
SELECT match_id, object_id, ts, seq, x - px AS dx, y - py AS dy, z - pz AS dz, distance,
       CASE WHEN ldt <> 0 THEN distance / ldt END AS velocity,
       CASE WHEN ldt <> 0 AND pdt <> 0 THEN (distance / ldt - pdist / pdt) / ldt END AS acceleration
FROM w WHERE rn >= 3
