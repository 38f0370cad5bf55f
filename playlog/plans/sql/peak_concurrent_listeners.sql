-- Per UTC day: the most sessions open at one instant, and the earliest such instant.
WITH marked AS (
  SELECT user_id, played_on,
         CASE WHEN epoch_us(played_on) - lag(epoch_us(played_on)) OVER w <= 1200000000 THEN 0 ELSE 1 END AS is_new
  FROM play_log WHERE played_on IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY played_on)
), numbered AS (
  SELECT user_id, played_on, sum(is_new) OVER (PARTITION BY user_id ORDER BY played_on) AS session_no FROM marked
), sessions AS (
  SELECT epoch_us(min(played_on)) AS first, epoch_us(max(played_on)) AS last FROM numbered GROUP BY user_id, session_no
), instants AS (
  -- A day's peak is reached when a session starts or when the day does.
  SELECT first AS moment FROM sessions
  UNION SELECT unnest(range(first // 86400000000, last // 86400000000 + 1)) * 86400000000 FROM sessions
), levels AS (
  SELECT moment, count(*) AS listeners FROM instants JOIN sessions ON moment BETWEEN first AND last GROUP BY moment
)
SELECT CAST(to_timestamp(moment // 86400000000 * 86400) AT TIME ZONE 'UTC' AS DATE) AS day, CAST(max(listeners) AS BIGINT) AS peak_listeners,
       make_timestamptz(arg_min(moment, (-listeners, moment))) AS peak_at
FROM levels GROUP BY day
