-- Sessions and plays per ten-minute band of elapsed time.
WITH marked AS (
  SELECT user_id, played_on,
         CASE WHEN epoch_us(played_on) - lag(epoch_us(played_on)) OVER w <= 1200000000 THEN 0 ELSE 1 END AS is_new
  FROM play_log WHERE played_on IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY played_on)
), numbered AS (
  SELECT user_id, played_on, sum(is_new) OVER (PARTITION BY user_id ORDER BY played_on) AS session_no
  FROM marked
), sessions AS (
  SELECT count(*) AS play_count,
         epoch_us(max(played_on)) // 1000 - epoch_us(min(played_on)) // 1000 AS duration_ms
  FROM numbered GROUP BY user_id, session_no
)
SELECT CAST(10 * (duration_ms // 600000) AS BIGINT) AS bucket_start_minutes,
       CAST(count(*) AS BIGINT) AS sessions, CAST(sum(play_count) AS BIGINT) AS plays
FROM sessions GROUP BY 1
