-- The log, and each streamed play (user, second, artist, track) that it lacks.
WITH streamed AS (
  SELECT user_id, date_trunc('second', played_on) AS played_on, artist_name, track_name,
         arg_min(struct_pack(a := artist_id, t := track_id), (arrived_at, event_id)) AS ids
  FROM play_stream GROUP BY ALL
)
SELECT user_id, played_on, artist_id, artist_name, track_id, track_name FROM play_log
UNION ALL
SELECT user_id, played_on, ids.a, artist_name, ids.t, track_name FROM streamed AS s
WHERE NOT EXISTS (
  SELECT 1 FROM play_log AS l
  WHERE l.user_id IS NOT DISTINCT FROM s.user_id AND l.played_on IS NOT DISTINCT FROM s.played_on
    AND l.artist_name IS NOT DISTINCT FROM s.artist_name AND l.track_name IS NOT DISTINCT FROM s.track_name
)
