WITH d AS (SELECT DISTINCT seq, match_id, object_id, file_path, string_split_regex(file_path, '[/\\]') AS parts
           FROM tracking_samples),
p AS (
  SELECT seq, match_id, object_id,
         CASE WHEN len(parts) >= 3 AND regexp_full_match(parts[len(parts) - 2], 'm[0-9]+')
              THEN CAST(substr(parts[len(parts) - 2], 2) AS BIGINT) END AS path_match,
         CASE WHEN len(parts) >= 2 THEN parts[len(parts) - 1] END AS path_group,
         CASE WHEN regexp_full_match(parts[len(parts)], '[0-9]+\.[cC][sS][vV]')
              THEN CAST(regexp_extract(parts[len(parts)], '^([0-9]+)\.', 1) AS INTEGER) END AS path_object
  FROM d)
SELECT seq, path_match, path_group, path_object,
       coalesce(path_match = match_id AND path_object = object_id AND path_group =
         CASE WHEN object_id = 200 THEN 'ball' WHEN object_id BETWEEN 1 AND 99 THEN 'home'
              WHEN object_id BETWEEN 101 AND 199 THEN 'away' ELSE 'other' END, false) AS ok
FROM p
