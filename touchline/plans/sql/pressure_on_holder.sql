WITH h AS (
  SELECT n.match_id, n.ball_seq, n.object_id, n.x, n.y, r.object_type
  FROM nearest n JOIN roster r ON r.match_id = n.match_id AND r.object_id = n.object_id
  WHERE r.object_type IN (1, 2)),
o AS (
  SELECT p.match_id, p.ball_seq, p.x, p.y, r.object_type
  FROM pairs p JOIN roster r ON r.match_id = p.match_id AND r.object_id = p.object_id
  WHERE r.object_type IN (1, 2)),
d AS (
  SELECT h.ball_seq, h.match_id, h.object_id,
         sqrt((h.x - o.x) * (h.x - o.x) + (h.y - o.y) * (h.y - o.y)) AS dist
  FROM h LEFT JOIN o ON o.match_id = h.match_id AND o.ball_seq = h.ball_seq AND o.object_type <> h.object_type)
SELECT ball_seq, match_id, object_id, count(CASE WHEN dist < 5.0 THEN 1 END) AS opponents, min(dist) AS nearest
FROM d GROUP BY ball_seq, match_id, object_id
