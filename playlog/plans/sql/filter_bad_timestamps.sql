-- Six-field lines whose time is yyyy-MM-ddTHH:mm:ss with Z, +HH or +HHMM, strictly parsed to UTC.
WITH split AS (
  SELECT line_id, string_split(regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', ''), chr(9)) AS f
  FROM play_lines
), six AS (SELECT line_id, f[2] AS t FROM split WHERE len(f) = 6),
parsed AS (
  SELECT line_id, t,
         CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(\d{2})?)') THEN
           try_strptime(substr(t, 1, 19), '%Y-%m-%dT%H:%M:%S')
           - (CASE WHEN substr(t, 20, 1) = 'Z' THEN INTERVAL 0 MINUTE
                   ELSE (CASE WHEN substr(t, 20, 1) = '-' THEN -1 ELSE 1 END)
                        * (CAST(substr(t, 21, 2) AS INTEGER) * INTERVAL 1 HOUR
                           + coalesce(TRY_CAST(nullif(substr(t, 23, 2), '') AS INTEGER), 0) * INTERVAL 1 MINUTE) END)
         END AS local_utc
  FROM six
)
SELECT line_id, t AS played_on_text, timezone('UTC', local_utc) AS played_on
FROM parsed WHERE local_utc IS NOT NULL
