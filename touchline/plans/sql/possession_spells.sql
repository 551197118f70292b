WITH c AS (SELECT match_id, object_id, ts,
                  lead(ts) OVER (PARTITION BY match_id ORDER BY ts, batch_id) AS next_ts FROM changes),
l AS (SELECT match_id, max(ts) AS last_ball FROM balls GROUP BY match_id)
SELECT c.match_id, c.object_id, c.ts AS start_ts, coalesce(c.next_ts, l.last_ball) AS end_ts,
       (epoch_us(coalesce(c.next_ts, l.last_ball)) - epoch_us(c.ts)) / 1e6 AS seconds
FROM c LEFT JOIN l ON l.match_id = c.match_id
