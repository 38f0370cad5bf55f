-- Session statistics for inactivity gaps of 5, 20, 60 and 360 minutes.
WITH gaps AS (SELECT * FROM (VALUES (5), (20), (60), (360)) AS g(gap_minutes)),
marked AS (
  SELECT g.gap_minutes, p.user_id, p.played_on,
         CASE WHEN epoch_us(p.played_on) - lag(epoch_us(p.played_on)) OVER w <= CAST(g.gap_minutes AS BIGINT) * 60000000 THEN 0 ELSE 1 END AS is_new
  FROM play_log p, gaps g WHERE p.played_on IS NOT NULL
  WINDOW w AS (PARTITION BY g.gap_minutes, p.user_id ORDER BY p.played_on)
), numbered AS (
  SELECT *, sum(is_new) OVER (PARTITION BY gap_minutes, user_id ORDER BY played_on) AS session_no FROM marked
), sessions AS (
  SELECT gap_minutes, count(*) AS play_count,
         epoch_us(max(played_on)) // 1000 - epoch_us(min(played_on)) // 1000 AS duration_ms
  FROM numbered GROUP BY gap_minutes, user_id, session_no
)
SELECT CAST(gap_minutes AS INTEGER) AS gap_minutes, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE play_count = 1) AS BIGINT) AS single_play_sessions,
       CAST(max(play_count) AS BIGINT) AS max_plays, CAST(max(duration_ms) AS BIGINT) AS max_duration_ms
FROM sessions GROUP BY gap_minutes
