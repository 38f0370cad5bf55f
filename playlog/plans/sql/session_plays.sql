-- Every play with its session's number and its place in the session.
WITH marked AS (
  SELECT user_id, played_on, artist_name, track_name,
         CASE WHEN epoch_us(played_on) - lag(epoch_us(played_on)) OVER w <= 1200000000 THEN 0 ELSE 1 END AS is_new
  FROM play_log WHERE played_on IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY played_on)
), numbered AS (
  SELECT *, CAST(sum(is_new) OVER (PARTITION BY user_id ORDER BY played_on) AS BIGINT) AS session_no FROM marked
)
SELECT user_id, session_no,
       row_number() OVER (PARTITION BY user_id, session_no
                          ORDER BY played_on, artist_name NULLS FIRST, track_name NULLS FIRST) AS position,
       played_on, artist_name, track_name
FROM numbered
