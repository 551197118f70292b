WITH w AS (
  SELECT *, lag(dt) OVER t AS pdt, lag(distance) OVER t AS pdist
  FROM track_steps WINDOW t AS (PARTITION BY match_id, object_id ORDER BY ts, seq))
SELECT match_id, object_id, ts, seq, x - px AS dx, y - py AS dy, z - pz AS dz, distance,
       CASE WHEN dt > 0 THEN distance / dt END AS velocity,
       CASE WHEN dt > 0 AND pdt > 0 THEN (distance / dt - pdist / pdt) / dt END AS acceleration
FROM w WHERE rn >= 3
