SELECT match_id, -pitch_length / 2 AS x_min, pitch_length / 2 AS x_max,
       -pitch_width / 2 AS y_min, pitch_width / 2 AS y_max
FROM matches
