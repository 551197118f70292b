WITH l AS (
  SELECT file_path, i, line
  FROM (SELECT file_path, unnest(string_split_regex(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n')) AS line,
               generate_subscripts(string_split_regex(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n'), 1) AS i
        FROM match_properties)),
kv AS (
  SELECT file_path, i, trim(split_part(line, '=', 1)) AS k,
         regexp_replace(trim(substr(line, strpos(line, '=') + 1)), '^"(.*)"$', '\1') AS v
  FROM l WHERE NOT starts_with(line, '#') AND strpos(line, '=') > 0),
f AS (
  SELECT file_path, k, arg_min(v, i) AS v FROM kv GROUP BY file_path, k),
p AS (
  SELECT m.file_path,
         max(CASE WHEN k = 'TrackMeta.match.iId' THEN v END) AS iid,
         max(CASE WHEN k = 'TrackMeta.match.dtDate' THEN v END) AS d,
         max(CASE WHEN k = 'TrackMeta.match.dtTime' THEN v END) AS t,
         max(CASE WHEN k = 'TrackMeta.match.fPitchXSizeMeters' THEN v END) AS px,
         max(CASE WHEN k = 'TrackMeta.match.fPitchYSizeMeters' THEN v END) AS py
  FROM match_properties m LEFT JOIN f ON f.file_path = m.file_path GROUP BY m.file_path)
SELECT file_path, TRY_CAST(iid AS BIGINT) AS match_id,
       CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}') AND regexp_full_match(t, '\d{2}:\d{2}:\d{2}')
            THEN TRY_CAST(d || ' ' || t || '+00' AS TIMESTAMPTZ) END AS kickoff,
       TRY_CAST(px AS DOUBLE) AS pitch_length, TRY_CAST(py AS DOUBLE) AS pitch_width
FROM p
