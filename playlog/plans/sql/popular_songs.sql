-- The 100 most played songs, ties by artist then track, nulls first.
SELECT artist_name, track_name, CAST(count(*) AS BIGINT) AS play_count
FROM play_log
GROUP BY artist_name, track_name
ORDER BY play_count DESC, artist_name ASC NULLS FIRST, track_name ASC NULLS FIRST
LIMIT 100
