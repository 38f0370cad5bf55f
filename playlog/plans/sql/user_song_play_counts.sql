-- Per user and song: plays and first and last non-null play time.
SELECT user_id, artist_name, track_name, CAST(count(*) AS BIGINT) AS play_count,
       min(played_on) AS first_played, max(played_on) AS last_played
FROM play_log GROUP BY user_id, artist_name, track_name
