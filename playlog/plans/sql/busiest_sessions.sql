-- The 10 sessions with the most plays.
WITH marked AS (
  SELECT user_id, played_on,
         CASE WHEN epoch_us(played_on) - lag(epoch_us(played_on)) OVER w <= 1200000000 THEN 0 ELSE 1 END AS is_new
  FROM play_log WHERE played_on IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY played_on)
), numbered AS (
  SELECT user_id, played_on, sum(is_new) OVER (PARTITION BY user_id ORDER BY played_on) AS session_no
  FROM marked
), sessions AS (
  SELECT user_id, min(played_on) AS session_start, max(played_on) AS session_end,
         CAST(count(*) AS BIGINT) AS play_count,
         CAST(epoch_us(max(played_on)) // 1000 - epoch_us(min(played_on)) // 1000 AS BIGINT) AS duration_ms
  FROM numbered GROUP BY user_id, session_no
)
SELECT * FROM sessions ORDER BY play_count DESC, duration_ms DESC, user_id, session_start LIMIT 10
