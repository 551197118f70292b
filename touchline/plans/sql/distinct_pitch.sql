SELECT pitch_length, pitch_width, count(*) AS matches FROM matches GROUP BY pitch_length, pitch_width
