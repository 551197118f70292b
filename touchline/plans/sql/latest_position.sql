SELECT match_id, object_id, ts, seq, x, y, z
FROM (SELECT *, row_number() OVER (PARTITION BY match_id, object_id ORDER BY ts DESC, seq DESC) AS rn
      FROM positions)
WHERE rn = 1
