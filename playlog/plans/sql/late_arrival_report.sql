-- Per user: submissions at their earliest arrival, those over an hour late, those ahead, largest delay in seconds.
WITH firsts AS (
  SELECT event_id, min(arrived_at) AS arrived_at, arg_min(user_id, arrived_at) AS user_id,
         arg_min(played_on, arrived_at) AS played_on
  FROM play_stream GROUP BY event_id
), delays AS (
  SELECT user_id, epoch_us(arrived_at) - epoch_us(played_on) AS delay_us FROM firsts
)
SELECT user_id, CAST(count(*) AS BIGINT) AS submissions,
       CAST(count(*) FILTER (WHERE delay_us > 3600000000) AS BIGINT) AS late_over_1h,
       CAST(count(*) FILTER (WHERE delay_us < 0) AS BIGINT) AS ahead,
       CAST(floor(max(delay_us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM delays GROUP BY user_id
