WITH p AS (
  SELECT path, size_bytes, string_split_regex(path, '[/\\]') AS parts FROM archive_files),
q AS (
  SELECT path, size_bytes, parts[len(parts)] AS last, parts[len(parts) - 1] AS parent,
         parts[len(parts) - 2] AS grand FROM p WHERE len(parts) >= 3)
SELECT path, CAST(substr(grand, 2) AS BIGINT) AS match_id, parent AS file_group,
       CAST(regexp_extract(last, '^([0-9]+)\.', 1) AS INTEGER) AS object_id, size_bytes
FROM q
WHERE regexp_full_match(last, '[0-9]+\.[cC][sS][vV]') AND parent IN ('home', 'away', 'ball', 'other')
  AND regexp_full_match(grand, 'm[0-9]+')
