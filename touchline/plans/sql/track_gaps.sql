WITH d AS (SELECT DISTINCT match_id, object_id, seq, offset_ms FROM tracking_samples),
l AS (SELECT *, lag(offset_ms) OVER (PARTITION BY match_id, object_id ORDER BY offset_ms, seq) AS prev FROM d)
SELECT match_id, object_id, prev AS from_offset_ms, offset_ms AS to_offset_ms,
       CAST(round((offset_ms - prev) / 40.0) - 1 AS BIGINT) AS missing
FROM l WHERE offset_ms - prev > 60
