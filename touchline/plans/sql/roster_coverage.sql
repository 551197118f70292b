WITH t AS (SELECT match_id, object_id, count(DISTINCT seq) AS samples FROM tracking_samples GROUP BY ALL),
j AS (
  SELECT coalesce(t.match_id, r.match_id) AS match_id, coalesce(t.object_id, r.object_id) AS object_id,
         t.match_id IS NOT NULL AS tracked, r.match_id IS NOT NULL AS rostered, coalesce(t.samples, 0) AS samples
  FROM t FULL OUTER JOIN roster r ON r.match_id = t.match_id AND r.object_id = t.object_id)
SELECT * FROM j WHERE match_id IN (SELECT match_id FROM tracking_samples)
