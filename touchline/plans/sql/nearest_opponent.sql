WITH pl AS (
  SELECT p.match_id, p.ball_seq, p.object_id, p.x, p.y, r.object_type
  FROM pairs p JOIN roster r ON r.match_id = p.match_id AND r.object_id = p.object_id
  WHERE r.object_type IN (1, 2)),
d AS (
  SELECT a.ball_seq, a.match_id, a.object_id, b.object_id AS opponent_id,
         sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
  FROM pl a JOIN pl b ON a.match_id = b.match_id AND a.ball_seq = b.ball_seq AND a.object_type <> b.object_type)
SELECT ball_seq, match_id, object_id, opponent_id, distance
FROM (SELECT *, row_number() OVER (PARTITION BY ball_seq, object_id ORDER BY distance, opponent_id) AS k FROM d)
WHERE k = 1
