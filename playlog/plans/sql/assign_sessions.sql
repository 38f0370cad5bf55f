-- Session number of every timed play: a new session after a gap above 20 minutes.
WITH marked AS (
  SELECT user_id, played_on, artist_name, track_name,
         CASE WHEN epoch_us(played_on) - lag(epoch_us(played_on)) OVER w <= 1200000000 THEN 0 ELSE 1 END AS is_new
  FROM play_log WHERE played_on IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY played_on)
)
SELECT user_id, played_on, artist_name, track_name,
       CAST(sum(is_new) OVER (PARTITION BY user_id ORDER BY played_on) AS BIGINT) AS session_no
FROM marked
