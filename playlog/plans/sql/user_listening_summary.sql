-- One profile row per user with play, song, artist and session totals.
WITH marked AS (
  SELECT user_id, played_on,
         CASE WHEN epoch_us(played_on) - lag(epoch_us(played_on)) OVER w <= 1200000000 THEN 0 ELSE 1 END AS is_new
  FROM play_log WHERE played_on IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY played_on)
), numbered AS (
  SELECT user_id, played_on, sum(is_new) OVER (PARTITION BY user_id ORDER BY played_on) AS session_no FROM marked
), sessions AS (
  SELECT user_id, epoch_us(max(played_on)) // 1000 - epoch_us(min(played_on)) // 1000 AS duration_ms
  FROM numbered GROUP BY user_id, session_no
), per_user_sessions AS (
  SELECT user_id, count(*) AS sessions, max(duration_ms) AS longest, sum(duration_ms) AS total FROM sessions GROUP BY user_id
), basics AS (
  SELECT user_id, count(*) AS plays, min(played_on) AS first_play, max(played_on) AS last_play FROM play_log GROUP BY user_id
), songs AS (
  SELECT user_id, count(*) AS distinct_songs FROM (SELECT DISTINCT user_id, artist_name, track_name FROM play_log) GROUP BY user_id
), artists AS (
  SELECT user_id, count(*) AS distinct_artists FROM (SELECT DISTINCT user_id, artist_name FROM play_log) GROUP BY user_id
)
SELECT b.user_id, CAST(b.plays AS BIGINT) AS plays, CAST(s.distinct_songs AS BIGINT) AS distinct_songs,
       CAST(a.distinct_artists AS BIGINT) AS distinct_artists, b.first_play, b.last_play,
       CAST(coalesce(p.sessions, 0) AS BIGINT) AS sessions,
       CAST(coalesce(p.longest, 0) AS BIGINT) AS longest_session_ms,
       CAST(coalesce(p.total, 0) AS BIGINT) AS total_session_ms
FROM basics b JOIN songs s USING (user_id) JOIN artists a USING (user_id) LEFT JOIN per_user_sessions p USING (user_id)
