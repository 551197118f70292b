WITH p AS (
  SELECT path, string_split_regex(path, '[/\\]') AS parts FROM archive_files),
q AS (
  SELECT parts[len(parts)] AS last, parts[len(parts) - 1] AS parent, parts[len(parts) - 2] AS grand
  FROM p WHERE len(parts) >= 3),
t AS (
  SELECT CAST(substr(grand, 2) AS BIGINT) AS match_id, parent AS file_group FROM q
  WHERE regexp_full_match(last, '[0-9]+\.[cC][sS][vV]') AND parent IN ('home', 'away', 'ball', 'other')
    AND regexp_full_match(grand, 'm[0-9]+'))
SELECT match_id, file_group, count(*) AS files FROM t GROUP BY match_id, file_group
UNION ALL
SELECT match_id, CAST(NULL AS VARCHAR), count(*) FROM t GROUP BY match_id
