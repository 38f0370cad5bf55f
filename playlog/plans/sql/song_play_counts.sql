-- Plays per song over all rows.
SELECT artist_name, track_name, CAST(count(*) AS BIGINT) AS play_count
FROM play_log
GROUP BY artist_name, track_name
