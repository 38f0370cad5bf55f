-- Per landed file: lines, lines validating ingest keeps, and lines it rejects.
WITH split AS (
  SELECT file_name, string_split(regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', ''), chr(9)) AS f
  FROM play_lines
), marked AS (
  SELECT file_name,
         len(f) = 6 AND regexp_full_match(f[2], '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(\d{2})?)')
           AND try_strptime(substr(f[2], 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL AS ok
  FROM split
)
SELECT file_name, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS rejected
FROM marked GROUP BY file_name
