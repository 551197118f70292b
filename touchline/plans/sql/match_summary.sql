WITH b AS (SELECT match_id, count(*) AS samples, count(DISTINCT object_id) AS objects,
                  min(ts) AS first_ts, max(ts) AS last_ts FROM positions GROUP BY match_id),
z AS (SELECT match_id, count(*) AS n FROM zone_events GROUP BY match_id),
p AS (SELECT match_id, count(*) AS n FROM possession_events GROUP BY match_id)
SELECT b.*, coalesce(z.n, 0) AS zone_events, coalesce(p.n, 0) AS possession_changes
FROM b LEFT JOIN z ON z.match_id = b.match_id LEFT JOIN p ON p.match_id = b.match_id
