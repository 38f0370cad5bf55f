-- Songs that appear under two or more distinct track IDs.
SELECT artist_name, track_name, list_sort(list(DISTINCT track_id) FILTER (WHERE track_id IS NOT NULL)) AS track_ids,
       CAST(count(*) AS BIGINT) AS play_count
FROM play_log GROUP BY artist_name, track_name
HAVING count(DISTINCT track_id) >= 2
