WITH d AS (SELECT DISTINCT match_id, seq, offset_ms FROM tracking_samples),
l AS (SELECT *, max(offset_ms) OVER (PARTITION BY match_id ORDER BY seq
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - offset_ms AS lag_ms
      FROM d)
SELECT match_id, count(*) AS rows, count(CASE WHEN lag_ms > 1000 THEN 1 END) AS late,
       max(CASE WHEN lag_ms > 1000 THEN lag_ms END) AS max_lag_ms
FROM l GROUP BY match_id
