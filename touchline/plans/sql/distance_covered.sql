SELECT match_id, object_id, CASE WHEN offset_ms < 3600000 THEN 1 ELSE 2 END AS half,
       coalesce(sum(CASE WHEN dt > 0 AND dt <= 1 AND speed <= 12 THEN distance END), 0.0) AS metres,
       count(CASE WHEN dt > 0 AND dt <= 1 AND speed <= 12 THEN 1 END) AS steps
FROM speeds GROUP BY ALL
