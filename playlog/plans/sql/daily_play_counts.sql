-- Plays, active users and distinct songs per UTC day.
SELECT CAST(played_on AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS plays,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
       CAST(count(DISTINCT (artist_name, track_name)) AS BIGINT) AS distinct_songs
FROM play_log WHERE played_on IS NOT NULL GROUP BY 1
