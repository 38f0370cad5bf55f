-- Failing rows and their share for each of the seven checks.
WITH total AS (SELECT count(*) AS n FROM play_log),
groups AS (SELECT count(*) AS copies FROM play_log GROUP BY user_id, played_on, artist_id, artist_name, track_id, track_name),
checks AS (
  SELECT 'null_played_on' AS "check", count(*) FILTER (WHERE played_on IS NULL) AS rows FROM play_log
  UNION ALL SELECT 'null_artist_name', count(*) FILTER (WHERE artist_name IS NULL) FROM play_log
  UNION ALL SELECT 'null_track_name', count(*) FILTER (WHERE track_name IS NULL) FROM play_log
  UNION ALL SELECT 'null_artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM play_log
  UNION ALL SELECT 'null_track_id', count(*) FILTER (WHERE track_id IS NULL) FROM play_log
  UNION ALL SELECT 'repeated_row', coalesce(sum(copies - 1), 0) FROM groups
  UNION ALL SELECT 'before_2002', count(*) FILTER (WHERE played_on < TIMESTAMPTZ '2002-01-01 00:00:00+00') FROM play_log
)
SELECT "check", CAST(rows AS BIGINT) AS rows, CAST(CASE WHEN n > 0 THEN rows / n ELSE 0 END AS DOUBLE) AS share
FROM checks, total
