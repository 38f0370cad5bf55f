-- Per song: distinct listeners and plays.
SELECT artist_name, track_name, CAST(count(DISTINCT user_id) AS BIGINT) AS listeners, CAST(count(*) AS BIGINT) AS play_count
FROM play_log GROUP BY artist_name, track_name
