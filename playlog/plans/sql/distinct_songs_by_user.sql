-- Number of different (artist_name, track_name) songs per user; nulls are values.
SELECT user_id, CAST(count(*) AS BIGINT) AS distinct_songs
FROM (SELECT DISTINCT user_id, artist_name, track_name FROM play_log)
GROUP BY user_id
