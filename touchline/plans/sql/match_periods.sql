WITH b AS (SELECT match_id, ts, seq, lag(ts) OVER (PARTITION BY match_id ORDER BY ts, seq) AS prev FROM balls),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 60000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY match_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS period FROM b)
SELECT match_id, CAST(period AS INTEGER) AS period, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS ball_samples
FROM s GROUP BY match_id, period
