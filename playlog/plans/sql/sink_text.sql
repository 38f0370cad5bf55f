-- The play log as plain comma-joined lines; times like 2009-05-04 13:32:44.0 in UTC.
WITH rendered AS (
  SELECT user_id, artist_id, artist_name, track_id, track_name,
         CASE WHEN played_on IS NULL THEN '' ELSE
           strftime(played_on AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '.' ||
           coalesce(nullif(rtrim(lpad(CAST(microsecond(played_on AT TIME ZONE 'UTC') % 1000000 AS VARCHAR), 6, '0'), '0'), ''), '0')
         END AS t
  FROM play_log
)
SELECT coalesce(user_id, '') || ',' || t || ',' || coalesce(artist_id, '') || ',' || coalesce(artist_name, '') || ','
       || coalesce(track_id, '') || ',' || coalesce(track_name, '') AS line
FROM rendered
