-- Lines with exactly six tab-separated fields after the trailing CR and tabs go.
WITH split AS (
  SELECT line_id, string_split(regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', ''), chr(9)) AS f
  FROM play_lines
)
SELECT line_id, f[1] AS user_id, f[2] AS played_on_text, f[3] AS artist_id, f[4] AS artist_name, f[5] AS track_id, f[6] AS track_name
FROM split WHERE len(f) = 6
