SELECT match_id, object_id, CAST(floor(x / 5) AS INTEGER) AS cell_x, CAST(floor(y / 5) AS INTEGER) AS cell_y,
       count(*) AS samples
FROM positions GROUP BY ALL
