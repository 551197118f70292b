SELECT match_id, event_type, count(CASE WHEN event_state = 1 THEN 1 END) AS entries,
       count(CASE WHEN event_state = 0 THEN 1 END) AS exits
FROM zone_events GROUP BY ALL
