WITH d AS (SELECT DISTINCT match_id, object_id, seq, offset_ms, x, y, z FROM tracking_samples),
o AS (SELECT *, count(*) OVER (PARTITION BY match_id, object_id, offset_ms) AS n FROM d),
r AS (SELECT match_id, object_id, count(*) AS rows FROM tracking_samples GROUP BY ALL)
SELECT o.match_id, o.object_id, any_value(r.rows) AS rows, any_value(r.rows) - count(*) AS repeats,
       count(*) AS samples, count(CASE WHEN n > 1 THEN 1 END) AS repeated_offsets,
       count(CASE WHEN x IS NULL OR y IS NULL THEN 1 END) AS null_xy,
       count(CASE WHEN z IS NULL THEN 1 END) AS null_z,
       count(CASE WHEN offset_ms % 40 <> 0 THEN 1 END) AS off_grid,
       count(CASE WHEN abs(x) > 200 OR abs(y) > 200 THEN 1 END) AS glitches
FROM o JOIN r ON r.match_id = o.match_id AND r.object_id = o.object_id
GROUP BY o.match_id, o.object_id
