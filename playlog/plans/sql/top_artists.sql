-- The 100 most played artists with their distinct listeners.
SELECT artist_name, CAST(count(*) AS BIGINT) AS play_count, CAST(count(DISTINCT user_id) AS BIGINT) AS listeners
FROM play_log GROUP BY artist_name
ORDER BY play_count DESC, artist_name ASC NULLS FIRST
LIMIT 100
