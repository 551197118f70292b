SELECT match_id,
  struct_pack(xmin := -pitch_length / 2, xmax := pitch_length / 2, ymin := -pitch_width / 2, ymax := pitch_width / 2) AS pitch,
  struct_pack(xmin := -pitch_length / 2, xmax := CAST(0 AS DOUBLE), ymin := -pitch_width / 2, ymax := pitch_width / 2) AS pitch_left,
  struct_pack(xmin := CAST(0 AS DOUBLE), xmax := pitch_length / 2, ymin := -pitch_width / 2, ymax := pitch_width / 2) AS pitch_right,
  struct_pack(xmin := -pitch_length / 2, xmax := -pitch_length / 2 + CAST(16.5 AS DOUBLE),
              ymin := -CAST(20.16 AS DOUBLE), ymax := CAST(20.16 AS DOUBLE)) AS penalty_box_left,
  struct_pack(xmin := pitch_length / 2 - CAST(16.5 AS DOUBLE), xmax := pitch_length / 2,
              ymin := -CAST(20.16 AS DOUBLE), ymax := CAST(20.16 AS DOUBLE)) AS penalty_box_right,
  struct_pack(xmin := -pitch_length / 2 - 2, xmax := -pitch_length / 2,
              ymin := -CAST(3.66 AS DOUBLE), ymax := CAST(3.66 AS DOUBLE)) AS goal_left,
  struct_pack(xmin := pitch_length / 2, xmax := pitch_length / 2 + 2,
              ymin := -CAST(3.66 AS DOUBLE), ymax := CAST(3.66 AS DOUBLE)) AS goal_right
FROM matches
