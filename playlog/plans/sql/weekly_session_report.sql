-- Per ISO week of session start (Monday, UTC): sessions, plays and the share of single-play sessions.
WITH marked AS (
  SELECT user_id, played_on,
         CASE WHEN epoch_us(played_on) - lag(epoch_us(played_on)) OVER w <= 1200000000 THEN 0 ELSE 1 END AS is_new
  FROM play_log WHERE played_on IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY played_on)
), numbered AS (
  SELECT user_id, played_on, sum(is_new) OVER (PARTITION BY user_id ORDER BY played_on) AS session_no FROM marked
), sessions AS (
  SELECT min(played_on) AS session_start, count(*) AS play_count FROM numbered GROUP BY user_id, session_no
)
SELECT CAST(date_trunc('week', session_start AT TIME ZONE 'UTC') AS DATE) AS week_start,
       CAST(count(*) AS BIGINT) AS sessions, CAST(sum(play_count) AS BIGINT) AS plays,
       CAST(count(*) FILTER (WHERE play_count = 1) AS DOUBLE) / count(*) AS single_play_share
FROM sessions GROUP BY 1
