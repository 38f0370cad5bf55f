-- One row per session with its bounds and its songs in play order.
WITH marked AS (
  SELECT user_id, played_on, artist_name, track_name,
         CASE WHEN epoch_us(played_on) - lag(epoch_us(played_on)) OVER w <= 1200000000 THEN 0 ELSE 1 END AS is_new
  FROM play_log WHERE played_on IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY played_on)
), numbered AS (
  SELECT *, sum(is_new) OVER (PARTITION BY user_id ORDER BY played_on) AS session_no FROM marked
)
SELECT user_id, min(played_on) AS session_start, max(played_on) AS session_end,
       list({'artist_name': artist_name, 'track_name': track_name}
            ORDER BY played_on, artist_name NULLS FIRST, track_name NULLS FIRST) AS tracks
FROM numbered GROUP BY user_id, session_no
