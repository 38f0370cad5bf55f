-- Distinct songs per user among the lines validating ingest keeps.
WITH split AS (
  SELECT line_id, string_split(regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', ''), chr(9)) AS f
  FROM play_lines
), kept AS (
  SELECT f[1] AS user_id, f[4] AS artist_name, f[6] AS track_name FROM split
  WHERE len(f) = 6 AND regexp_full_match(f[2], '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(\d{2})?)')
    AND try_strptime(substr(f[2], 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
)
SELECT user_id, CAST(count(DISTINCT (artist_name, track_name)) AS BIGINT) AS distinct_songs FROM kept GROUP BY user_id
