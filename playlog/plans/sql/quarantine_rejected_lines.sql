-- Every raw line validating ingest rejects, with reason field_count or bad_time.
WITH split AS (
  SELECT line_id, file_name, line,
         string_split(regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', ''), chr(9)) AS f
  FROM play_lines
), parsed AS (
  SELECT line_id, file_name, line, len(f) = 6 AS six,
         CASE WHEN len(f) = 6 AND regexp_full_match(f[2], '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(\d{2})?)') THEN
           try_strptime(substr(f[2], 1, 19), '%Y-%m-%dT%H:%M:%S')
         END AS local_time
  FROM split
)
SELECT line_id, file_name, line, CASE WHEN NOT six THEN 'field_count' ELSE 'bad_time' END AS reason
FROM parsed WHERE NOT six OR local_time IS NULL
