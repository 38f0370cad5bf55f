-- The 10 longest sessions that span some time, with their songs.
WITH marked AS (
  SELECT user_id, played_on, artist_name, track_name,
         CASE WHEN epoch_us(played_on) - lag(epoch_us(played_on)) OVER w <= 1200000000 THEN 0 ELSE 1 END AS is_new
  FROM play_log WHERE played_on IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY played_on)
), numbered AS (
  SELECT *, CAST(sum(is_new) OVER (PARTITION BY user_id ORDER BY played_on) AS BIGINT) AS session_no
  FROM marked
), sessions AS (
  SELECT user_id, min(played_on) AS session_start, max(played_on) AS session_end,
         epoch_us(max(played_on)) // 1000 - epoch_us(min(played_on)) // 1000 AS duration_ms,
         '(' || string_agg('[' || coalesce(artist_name, 'null') || ',' || coalesce(track_name, 'null') || ']', ', '
                           ORDER BY played_on, artist_name NULLS FIRST, track_name NULLS FIRST) || ')' AS tracks
  FROM numbered GROUP BY user_id, session_no
)
SELECT user_id, session_start, session_end, tracks
FROM sessions
WHERE session_end > session_start
ORDER BY duration_ms DESC, user_id, session_start
LIMIT 10
